import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from hayari.llm.mixing import apply_mix, plan_mix, weights_by_name, weights_round_robin
from hayari.llm.prefix_sums import add_prefix_sum
from hayari.llm.queries import source_mix
from tests.llm.corpora import (
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
)
from tests.support.compare import assert_same_rows, collect_rows


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Compute weighted targets, capping each at 3x its source size and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, corpus_dir, documents):
    doc_sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for row in documents
    }
    sizes_by_source = defaultdict(list)
    for row in documents:
        sizes_by_source[row["source"]].append(doc_sizes[row["doc_id"]])
    sorted_sources = sorted(
        sizes_by_source, key=lambda source: (source is None, source)
    )
    totals = {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    targets = compute_capped_targets(
        totals, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )
    assert any(targets[source] == 3 * totals[source] for source in totals)

    result = source_mix(spark, corpus_dir).collect()
    sampled_sizes = Counter()
    assert {row.doc_id: row.size for row in result} == doc_sizes and len(result) == len(
        doc_sizes
    )
    for row in result:
        assert row.source_size == totals[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / row.source_size) < 1
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) < max(sizes_by_source[source])
        for source in sizes_by_source
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    rows = make_documents(["a b"] * 90, source="big") + make_documents(
        ["a b"] * 30, 100, source="small"
    )

    def get_copy_counts(partitions, seed):
        plan = plan_mix(
            create_documents_df(spark, rows, partitions),
            weights_round_robin([1, 1.5]),
            seed=seed,
        )
        return dict(collect_rows(plan.select("doc_id", "copies")))

    baseline = get_copy_counts(1, seed=0)
    assert baseline == get_copy_counts(7, seed=0) != get_copy_counts(1, seed=1)
    assert sum(baseline[doc_id] for doc_id in range(90)) == 48


def test_mix_upsamples_full_rows_and_skips_unweighted_or_empty_sources(spark):
    rows = [
        *make_documents(["a b c", "d"], source=None),
        *make_documents(["e f g h"] * 9, 10, source="unwanted"),
        *make_documents([None, " "], 20, source="wordless"),
    ]
    docs = create_noisy_documents_df(spark, rows)
    mixed = apply_mix(docs, plan_mix(docs, weights_by_name({None: 1, "wordless": 5})))
    assert mixed.dtypes == docs.dtypes
    expected = [(0, "a b c", "copies"), (1, "d", "copies")] * 3
    assert_same_rows(mixed.select("doc_id", "text", "copies"), expected)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(
            create_documents_df(spark, make_documents(["a"])),
            weights_by_name({None: -1}),
        )


def test_prefix_sum_carries_across_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    values_by_group = {
        "hot": [rng.randrange(9) for _ in range(500)],
        None: [4, 5],
        "lone": [7],
    }
    rows = [
        (group, n, value)
        for group, values in values_by_group.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "group string, n int, value long")
    result = add_prefix_sum(df, "before", col("value"), ["n"], within=["group"])
    prefix_sums = {
        group: [0, *accumulate(values)] for group, values in values_by_group.items()
    }
    assert_same_rows(
        result, [(group, n, value, prefix_sums[group][n]) for group, n, value in rows]
    )
