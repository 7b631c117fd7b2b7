"""Compare estimates with exact results at cardinalities that exceed every sketch's capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from hayari.definitions import load_sql_definition
from hayari.plans import estimates
from tests.support import plain
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import (
    TABLES,
    analyzed_post,
    at,
    post,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def busy_dir(odd_dir, tmp_path_factory) -> str:
    """Extend the edge-case tables with many synthetic authors and bursts of unique terms."""
    rng = random.Random(11)
    tables = {name: read_rows(odd_dir, name) for name in TABLES}
    for n in range(1000, 1600):
        common = (
            [f"常{int(rng.paretovariate(0.7))}" for _ in range(20)] if n < 1400 else []
        )
        rare = [f"稀{n}-{i}" for i in range(50)]
        tables["analyzed_posts"].append(
            analyzed_post(n, at(200 if common else 400), *common, *rare)
        )
    for n in range(1000, 31_000):
        minute = rng.choice([0, 24 * 60])
        author = rng.randrange(40_000)
        event_time = at(minute - rng.expovariate(0.2))
        tables["posts"].append(
            post(n, at(minute), "星空の夜", user_id=author, ts=event_time)
        )
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


@pytest.fixture(scope="module")
def nouns(busy_dir) -> list[tuple]:
    return collect_rows(
        run_sql(
            busy_dir, f"SELECT time, term FROM ({load_sql_definition('noun_mentions')})"
        )
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_top_terms_and_counts_are_within_error_bounds(spark, busy_dir, nouns):
    windows = plain.compute_window_counts(nouns, 60)
    rankings = defaultdict(list)
    for tick, *item in sorted(
        collect_rows(estimates.approx_top_terms(spark, busy_dir))
    ):
        rankings[tick].append(item)
    assert rankings.keys() == windows.keys()
    for tick, counts in windows.items():
        ranks, terms, estimated = zip(*rankings[tick])
        assert ranks == tuple(range(1, min(10, len(counts)) + 1))
        assert len(counts.keys() & terms) == len(terms)
        assert list(estimated) == sorted(estimated, reverse=True)
        assert estimated == pytest.approx(
            [counts[term] for term in terms], abs=counts.total() / 1000
        )
        max_omitted_count = max(
            (counts[term] for term in counts.keys() - terms), default=0
        )
        assert (
            max_omitted_count - min(counts[term] for term in terms)
            <= counts.total() / 500
        )


def test_distinct_terms_are_within_five_percent(spark, busy_dir, nouns):
    result = collect_rows(estimates.approx_distinct_terms(spark, busy_dir))
    assert {row[:2]: row[2:] for row in result} == {
        (window_minutes, tick): (counts.total(), approx_count(len(counts)))
        for window_minutes in (5, 60)
        for tick, counts in plain.compute_window_counts(nouns, window_minutes).items()
    }


def test_reach_deduplicates_authors_across_days(spark, busy_dir, tmp_path):
    mentions_sql = load_sql_definition("dictionary_mentions")
    with_author_sql = f"SELECT * FROM ({mentions_sql}) WHERE user_id IS NOT NULL"
    sql = (
        f"SELECT term, time::DATE, list(user_id) FROM ({with_author_sql}) GROUP BY ALL"
    )
    expected, seen_authors = {}, defaultdict(set)
    for term, day, authors in sorted(collect_rows(run_sql(busy_dir, sql))):
        seen_authors[term].update(authors)
        expected[term, day] = (
            approx_count(len(set(authors))),
            approx_count(len(seen_authors[term])),
        )
    result = collect_rows(
        estimates.approx_term_reach(spark, busy_dir, work_dir=str(tmp_path))
    )
    assert {row[:2]: row[2:] for row in result} == expected
    sketches = spark.read.parquet(f"{tmp_path}/author_sketches")
    assert sorted(
        collect_rows(estimates.estimate_reach_from_sketches(sketches))
    ) == sorted(result)


def test_frequencies_never_undercount_and_rarely_exceed_error_bound(
    spark, busy_dir, nouns
):
    exact = defaultdict(Counter)
    for time, term in nouns:
        exact[time.date()][term] += 1
    tracked_terms = plain.entries(read_rows(busy_dir, "dictionary_lines"), "season_3")
    result = collect_rows(estimates.approx_term_frequencies(spark, busy_dir))
    totals = [
        (day, term, exact[day].total()) for day in exact for term in tracked_terms
    ]
    assert sorted(row[:3] for row in result) == sorted(totals)
    assert all(
        exact[day][term] <= approx <= total for day, term, total, approx in result
    )
    overcounts = sum(
        approx - exact[day][term] > total / 10_000
        for day, term, total, approx in result
    )
    assert overcounts <= len(result) / 100


def test_delay_quantiles_are_within_rank_error_bound(spark, busy_dir):
    sql = (
        "SELECT date_trunc('hour', received_at),"
        " list_sort(list(epoch_us(received_at) - epoch_us(ts)))"
        " FROM posts WHERE ts NOTNULL GROUP BY ALL"
    )
    delays_by_hour = dict(collect_rows(run_sql(busy_dir, sql)))
    result = collect_rows(estimates.approx_arrival_delay(spark, busy_dir))
    assert sorted(row[0] for row in result) == sorted(delays_by_hour)
    for hour, count, late_count, max_delay, *quantiles in result:
        delays = delays_by_hour[hour]
        assert (count, max_delay) == (len(delays), delays[-1])
        assert late_count == sum(delay > 600_000_000 for delay in delays)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
