from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hayari.llm.sampling import sample_by_hash, sample_stratified, compute_stratum_quota


@pytest.fixture(scope="module")
def rows(spark):
    kind_expr = (
        "case when id < 3 then 'rare' when id < 900 then 'usual' else 'hot' end as kind"
    )
    return spark.range(30_000).selectExpr("xxhash64(id) as lot", kind_expr)


def test_samples_rows_with_smallest_hashes(rows):
    assert sample_by_hash(rows, 30_000, 50) == sorted(rows.collect())[:50]


def test_redistributes_unused_quota_to_larger_strata(rows):
    by_kind = defaultdict(list)
    for row in sorted(rows.collect()):
        by_kind[row.kind].append(row)
    expected = sorted(row for stratum in by_kind.values() for row in stratum[:48])
    assert sample_stratified(rows, "kind", 100) == expected


def test_raises_when_sample_size_cannot_cover_all_strata(rows):
    with pytest.raises(ValueError, match="every value of kind"):
        sample_stratified(rows, "kind", 2)


@given(st.lists(st.integers(1, 50), max_size=8), st.integers(8, 200))
def test_quota_is_maximal_within_sample_size(counts, size):
    quota = compute_stratum_quota(counts, size)
    total, next_total = (
        sum(min(count, q) for count in counts) for q in (quota, quota + 1)
    )
    assert total <= size and (next_total > size or total == sum(counts))
