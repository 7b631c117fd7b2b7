"""Test sliding windows and rankings against brute-force results on generated data with many ties."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from hayari.operators.ranking import exact_ratio, order_by_count_desc, rank_all, top_k
from hayari.operators.windows import SlidingWindows, explode_ticks, build_tick_grid
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at

WIDTHS = (1, 5, 60, 700)


@pytest.fixture(scope="module")
def minute_counts() -> Counter:
    """Generate skewed term counts over negative and positive ticks, with a long gap in the data."""
    rng = random.Random(7)
    ticks = [*range(-70, 130), *range(260, 300)]
    terms = rng.choices(range(1, 90), [n**-1.3 for n in range(1, 90)], k=4000)
    return Counter((rng.choice(ticks), f"t{term}") for term in terms)


@pytest.fixture(scope="module")
def expected(minute_counts) -> dict[tuple[int, int], Counter]:
    window_counts = defaultdict(Counter)
    for (tick, term), count in minute_counts.items():
        for width in WIDTHS:
            for offset in range(width):
                window_counts[width, tick + offset][term] += count
    return window_counts


@pytest.fixture(scope="module")
def windows(spark, minute_counts) -> SlidingWindows:
    rows = [(*key, count) for key, count in minute_counts.items()]
    counts_df = spark.createDataFrame(rows, "tick bigint, term string, cnt bigint")
    return SlidingWindows.of_counts(counts_df, WIDTHS)


def test_spans_match_term_counts_for_every_window(windows, expected):
    df = explode_ticks(windows.spans()).select("width_minutes", "tick", "term", "cnt")
    assert_same_rows(
        df, [(*key, *item) for key in expected for item in expected[key].items()]
    )


@pytest.mark.parametrize("k", [-1, 0, 1, 3, 10, 2**31 - 1])
def test_pruned_top_k_matches_brute_force(windows, expected, k):
    ranked_df = windows.top(k).select("width_minutes", "tick", "rank", "term", "cnt")
    ranks = {
        key: enumerate(plain.top(counts, k), 1) for key, counts in expected.items()
    }
    assert_same_rows(
        ranked_df, [(*key, rank, *item) for key in ranks for rank, item in ranks[key]]
    )


@pytest.mark.parametrize("k", [-1, 1, 10, 2**31 - 1])
def test_lists_returns_top_k_and_distinct_term_count(spark, windows, expected, k):
    window_keys = [(width, tick) for width in WIDTHS for tick in range(-80, 280)]
    df = windows.lists(
        spark.createDataFrame(window_keys, "width_minutes int, tick bigint"), k
    )
    assert sorted(collect_rows(df)) == [
        (
            *key,
            len(counts),
            tuple({"term": term, "cnt": n} for term, n in plain.top(counts, k)),
        )
        for key in window_keys
        for counts in [expected.get(key, Counter())]
    ]


def test_totals_counts_distinct_terms_and_mentions(windows, expected):
    df = windows.totals().select("width_minutes", "tick", "distinct_terms", "cnt")
    assert_same_rows(
        df, [(*key, len(terms), terms.total()) for key, terms in expected.items()]
    )


def test_multi_day_tick_grid_has_no_gaps_or_duplicates(spark):
    df = spark.createDataFrame([(at(0),), (at(4000, -1),)], "received_at timestamp")
    start = int(at(1).timestamp()) // 60
    assert_same_rows(
        build_tick_grid(df), [(tick,) for tick in range(start, start + 4000)]
    )


def test_top_k_is_exact_above_window_group_limit_threshold(spark):
    df = spark.range(5000).selectExpr(
        "id % 2 as side", "id % 7 as cnt", "string(id) as term"
    )
    group_counts = [
        Counter({str(n): n % 7 for n in range(side, 5000, 2)}) for side in (0, 1)
    ]
    top_terms = [plain.top(counts, 1200) for counts in group_counts]
    assert_same_rows(
        top_k(df, ["side"], order_by_count_desc(), 1200).select(
            "side", "rank", "term", "cnt"
        ),
        [
            (side, rank, *item)
            for side in (0, 1)
            for rank, item in enumerate(top_terms[side], 1)
        ],
    )


def test_rank_all_assigns_consecutive_ranks_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr("id % 3 as cnt", "string(id) as term")
    expected_order = plain.top(Counter({str(n): n % 3 for n in range(3000)}), 3000)
    ranked_df = rank_all(df, order_by_count_desc()).select("rank", "term", "cnt")
    assert_same_rows(
        ranked_df, [(rank, *item) for rank, item in enumerate(expected_order, 1)]
    )


def test_exact_ratio_orders_fractions_beyond_double_precision(spark):
    base = 10**11
    fractions = [(base + 1, base + 2), (base - 1, base), (base, base + 1)]
    assert len({numerator / denominator for numerator, denominator in fractions}) == 1
    df = spark.createDataFrame(fractions, "above bigint, below bigint")
    sorted_df = df.orderBy(exact_ratio(col("above"), col("below")))
    assert collect_rows(sorted_df) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
