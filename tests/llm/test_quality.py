import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from hayari.llm.quality import fit_quality, extract_text_features
from hayari.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
    write_corpus,
)
from tests.support.compare import get_physical_plan, collect_rows
from tests.support.tables import read_rows

LABEL_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    labels = read_rows(data_dir, "labels")
    result = {row.doc_id: row for row in quality_scores(spark, str(data_dir)).collect()}
    assert all(row.held_out == is_held_out(n) for n, row in result.items())
    assert all(row.predicted == (row.score >= 0.5) for row in result.values())
    for quality in (0, 1):
        doc_ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            mean(result[n].predicted == quality for n in filter(is_held_out, doc_ids))
            >= 0.95
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    masked_rows = [
        row | {"lang": None, "source": None} for row in read_rows(data_dir, "documents")
    ]
    rescored = quality_scores(
        spark, write_corpus(tmp_path, masked_rows, flipped_labels)
    )
    assert get_physical_plan(rescored).count(") ArrowEvalPython") == 1
    scores = {n: row.score for n, row in result.items()}
    assert dict(collect_rows(rescored.select("doc_id", "score"))) == pytest.approx(
        scores
    )


def test_distributed_fit_matches_reference_log_odds(spark, documents):
    rows = documents[:120]
    is_positive = np.arange(len(rows)) % 3 > 0
    labels = [(row["doc_id"], int(label)) for row, label in zip(rows, is_positive)]
    invalid_labels = [(None, 1), (150, None), (151, 0), (151, 1), (152, 7), (10**9, 0)]
    labels_df = spark.createDataFrame(
        [*labels, *labels[:9], *invalid_labels], LABEL_SCHEMA
    )
    model = fit_quality(
        create_documents_df(spark, documents), labels_df, pooling=0.3, shrinkage=0.2
    )

    features = np.array([extract_text_features(row["text"].encode()) for row in rows])
    classes = [features[~is_positive], features[is_positive]]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(features)
    log_densities = []
    for samples in classes:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * features.var(axis=0) + 1e-4)
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    expected = 1 / (1 + np.exp(log_densities[0] - log_densities[1]))
    assert model.probabilities(features) == pytest.approx(expected, abs=1e-6)


def test_scores_all_edge_case_rows_using_full_text(spark, corpus_dir, documents):
    docs = create_noisy_documents_df(spark, documents)
    model = fit_quality(docs, spark.read.parquet(f"{corpus_dir}/labels.parquet"))
    scored = collect_rows(docs.select("text", model.score(col("text"))))
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert scores[None] == scores[""] == scores["\n\n"] == 0

    high_quality_text = max((text for text, score in scored if score > 0.99), key=len)
    spam_docs = create_documents_df(
        spark, make_documents([high_quality_text + " BUY!!" * len(high_quality_text)])
    )
    assert spam_docs.select(model.score(col("text"))).first()[0] < 0.5


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_non_blank_texts_get_constant_score_when_a_class_is_missing(
    spark, labels, score
):
    rows = [row for row in EDGE_CASE_ROWS if (row["text"] or "").encode().split()]
    docs = create_documents_df(spark, rows)
    model = fit_quality(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row[0] for row in docs.select(model.score(col("text"))).collect()]
    assert scores == pytest.approx([score] * len(rows)) and min(scores) >= 0.5
