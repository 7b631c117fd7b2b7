import random
from collections import Counter

import pytest

import corpus_pipeline
from hayari.llm import queries
from tests.llm.corpora import create_noisy_documents_df, write_corpus
from tests.support.compare import collect_rows
from tests.support.tables import read_rows

JOBS = [
    queries.repeated_lines,
    queries.related_documents,
    queries.quality_scores,
    queries.document_languages,
    queries.repeated_passages,
    queries.document_licenses,
    corpus_pipeline.run,
]


def ids_of(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))


def test_each_stage_consumes_previous_stage_output(
    spark, data_root, tmp_path, monkeypatch
):
    rows, labels = (
        read_rows(data_root / "sf0.001", name) for name in ("documents", "labels")
    )
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    original = max(
        (row for row in rows if row["doc_id"] in high_quality_ids),
        key=lambda row: len(row["text"]),
    )
    # Inject synthetic rows: spam, a duplicate with one space removed and a near-duplicate.
    injected = {
        900: " ".join(random.Random(1).choices(["WIN!!", "NOW!!"], k=300)),
        901: original["text"].replace(" ", "", 1),
        902: f"{original['text']} The end.",
    }
    rows += [
        original | {"doc_id": doc_id, "text": text} for doc_id, text in injected.items()
    ]
    data_dir = write_corpus(tmp_path, rows, labels)
    work_dir = f"{tmp_path}/work"
    stages = corpus_pipeline.STAGES
    # The first run stops after two stages. The second must resume, as rerunning them would fail.
    for run_stages in (
        stages[:2],
        [(name, None) for name, _ in stages[:2]] + stages[2:],
    ):
        monkeypatch.setattr(corpus_pipeline, "STAGES", run_stages)
        packed = corpus_pipeline.run(spark, data_dir, work_dir)
    outputs = [spark.read.parquet(f"{work_dir}/{name}") for name, _ in stages]
    assert all(docs.columns == list(original) for docs in outputs[:-1])
    filtered, exact_deduped, near_deduped, mixed = map(ids_of, outputs[:-1])
    assert high_quality_ids <= filtered.keys()
    assert [
        ids.keys() & injected for ids in (filtered, exact_deduped, near_deduped)
    ] == [
        {901, 902},
        {902},
        set(),
    ]
    assert filtered.keys() > exact_deduped.keys() > near_deduped.keys() > mixed.keys()
    assert set(mixed.values()) == {1, 2, 3}
    assert ids_of(packed.filter("piece = 0")) == mixed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_filters_edge_case_rows_without_modifying_them(
    spark, corpus_dir, documents, name, stage
):
    docs = create_noisy_documents_df(spark, documents[150:])
    result = stage(spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    output_rows = collect_rows(result)
    assert set() < set(output_rows) < set(collect_rows(docs))
    if name.endswith("dedup"):
        ids = [row[docs.columns.index("doc_id")] for row in output_rows]
        assert None not in ids and len(ids) == len(set(ids))


def test_packing_stage_includes_all_edge_case_rows(spark, corpus_dir, documents):
    docs = create_noisy_documents_df(spark, documents[190:])
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert ids_of(packed.filter("piece = 0")) == ids_of(docs)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_corpus(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
