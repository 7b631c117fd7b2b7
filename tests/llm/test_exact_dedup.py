from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hayari.llm import exact_dedup
from hayari.llm.exact_dedup import find_exact_duplicates
from hayari.llm.queries import exact_copies
from hayari.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql_definition,
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def reference_exact_dedup(rows: list[dict]) -> list[tuple]:
    ids_by_text = {}
    for row in rows:
        ids_by_text.setdefault(row["text"] or "", []).append(row["doc_id"])
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]


def test_exact_copies_matches_sql_definition(spark, corpus_dir, documents):
    assert_matches_sql_definition(
        exact_copies(spark, corpus_dir), "exact_copies", documents
    )


def test_keeps_min_id_with_duplicate_rows_and_conflicting_columns(
    spark, without_broadcasts
):
    result = find_exact_duplicates(create_noisy_documents_df(spark, EDGE_CASE_ROWS))
    assert_same_rows(result.drop("digest"), reference_exact_dedup(EDGE_CASE_ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = make_documents([f"text {n % 7}" for n in range(200)] + ["alone", None])
    result = find_exact_duplicates(create_documents_df(spark, rows), hash_bytes=0)
    assert_same_rows(result.drop("digest"), reference_exact_dedup(rows))


def test_skewed_group_is_compared_across_partitions_without_python_udfs(
    spark, monkeypatch
):
    plans, window_partitions = [], []

    def materialize_spy(rows):
        plans.append(get_physical_plan(rows))
        if "Window" in plans[-1]:
            window_partitions.extend(
                rows.groupBy(spark_partition_id()).agg(F.max("key")).collect()
            )
        return materialize(rows)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result = find_exact_duplicates(
            create_documents_df(spark, make_documents(["the same"] * 2000))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert result.filter("keep_id = 0 and group_size = 2000").count() == 2000
    assert len(window_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert not any(
        "Python" in plan or "InArrow" in plan
        for plan in [*plans, get_physical_plan(result)]
    )
