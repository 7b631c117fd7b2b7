import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, sha2

from hayari.llm.corpus import select_texts
from hayari.llm.line_dedup import (
    drop_repeated_lines,
    merge_filters,
    find_candidate_lines,
)
from hayari.llm.queries import repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql_definition,
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def test_repeated_lines_matches_sql_definition(spark, corpus_dir, documents):
    assert_matches_sql_definition(
        repeated_lines(spark, corpus_dir), "repeated_lines", documents
    )


def test_saturated_bloom_filter_and_noisy_rows_do_not_affect_result(
    spark, without_broadcasts
):
    docs = create_noisy_documents_df(spark, EDGE_CASE_ROWS)
    cleaned = drop_repeated_lines(
        docs, min_documents=3, keep_last=True, bits_per_line=0
    )
    digests = cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")
    assert_matches_sql_definition(digests, "repeated_lines", EDGE_CASE_ROWS)


def test_keeps_all_occurrences_in_first_document_by_default(spark):
    rows = make_documents(
        ["Home\nfirst\nHOME", " home\r\nsecond\n", "home", "ok\nok", "ok"]
    )
    assert_same_rows(
        drop_repeated_lines(create_documents_df(spark, rows), min_length=4),
        [
            (0, "Home\nfirst\nHOME", 3, 0),
            (1, "second\n", 3, 1),
            (2, "", 1, 1),
            (3, "ok\nok", 2, 0),
            (4, "ok", 1, 0),
        ],
    )


def test_deduplicates_large_documents_in_linear_time(spark):
    large_text = "\n".join(f"this is line number {n}" for n in range(100_000))
    result = drop_repeated_lines(
        create_documents_df(spark, make_documents([large_text] * 3), partitions=1)
    )
    expected = [(0, len(large_text), 0), (1, 0, 100_000), (2, 0, 100_000)]
    assert_same_rows(result.select("doc_id", length("text"), "n_dropped"), expected)


def test_bloom_filters_flag_all_duplicates_with_few_false_positives(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(["a shared line", *(generate_text(rng, 4) for _ in range(20))])
        for _ in range(200)
    ]
    candidates = find_candidate_lines(
        select_texts(create_documents_df(spark, make_documents(texts))),
        5,
        bits_per_line=24,
    )
    counts = Counter(positions == (0,) for _, positions in collect_rows(candidates))
    assert counts[True] == 200 and counts[False] < 0.01 * 4000


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 255))), st.integers(0, 20))
def test_merge_filters_tracks_bits_set_at_least_once_and_twice(keys, split_index):
    rows = np.array([(word, mask, 0) for word, mask in keys], np.int64).reshape(-1, 3)
    merged = merge_filters(
        [merge_filters([rows[:split_index]]), merge_filters([rows[split_index:]])]
    )
    bit_counts = Counter(
        (word, bit) for word, mask in keys for bit in range(8) if mask >> bit & 1
    )
    assert merged.tolist() == [
        [
            word,
            *(
                sum(1 << bit for bit in range(8) if bit_counts[word, bit] >= n)
                for n in (1, 2)
            ),
        ]
        for word in sorted(dict(keys))
    ]


def test_does_not_shuffle_text_when_corpus_is_bucketed_by_id(
    spark, tmp_path, without_broadcasts
):
    create_documents_df(spark, EDGE_CASE_ROWS).write.bucketBy(8, "doc_id").saveAsTable(
        "bucketed", path=str(tmp_path)
    )
    plan = get_physical_plan(drop_repeated_lines(spark.table("bucketed")))
    shuffles = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffles and not any("text#" in shuffle for shuffle in shuffles)
