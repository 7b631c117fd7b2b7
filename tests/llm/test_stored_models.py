"""Write/read round-trip tests for models and indexes. All texts are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from hayari.llm.inverted_index import InvertedIndex, build_index
from hayari.llm.language import LanguageModel, fit_language
from hayari.llm.quality import QualityModel
from hayari.llm.queries import quality_model
from hayari.llm.search import search
from hayari.workspace import scratch_scope
from tests.llm.corpora import create_documents_df, make_documents, generate_text
from tests.support.compare import collect_rows


def test_quality_model_round_trip_preserves_scores(
    spark, corpus_dir, documents, tmp_path
):
    path = str(tmp_path / "model")
    model = quality_model(spark, corpus_dir)
    model.write(spark, path)
    score_cols = (m.score(col("text")) for m in (model, QualityModel.read(spark, path)))
    original, reloaded = zip(
        *create_documents_df(spark, documents).select(*score_cols).collect()
    )
    assert original == reloaded and min(original) < 0.5 < max(original)


def test_language_model_round_trip_preserves_predictions(spark, documents, tmp_path):
    path = str(tmp_path / "model")
    docs = create_documents_df(spark, documents)
    model = fit_language(docs, steps=5)
    model.write(spark, path)
    prediction_cols = (
        m.identify(col("text")) for m in (model, LanguageModel.read(spark, path))
    )
    original, reloaded = zip(*docs.select(*prediction_cols).collect())
    assert original == reloaded


def test_empty_language_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "model")
    model = LanguageModel((), None)
    model.write(spark, path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.write(spark, path)
    assert LanguageModel.read(spark, path) == model


def test_saved_index_is_readable_after_scratch_cleanup(spark, tmp_path):
    rows = make_documents([generate_text(random.Random(n), 30) for n in range(40)])
    with scratch_scope():
        build_index(create_documents_df(spark, rows), path=str(tmp_path))
    index = InvertedIndex.read(spark, str(tmp_path))
    queries = create_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")
    top_hits = search(index, queries, k=1).select("query_id", "doc_id")
    assert (index.documents, index.words) == (40, 1200)
    assert sorted(collect_rows(top_hits)) == [(n, n) for n in range(40)]
