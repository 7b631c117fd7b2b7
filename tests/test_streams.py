"""Test that streaming output is consistent across input batching, restarts and crashes."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hayari.operators import search
from hayari.operators.top_lists import format_messages
from hayari.plans.posts import clean_text
from hayari.sinks.publishing import MessageFiles
from hayari.sinks.tables import UpsertTable
from hayari.sources.kafka import parse_kafka_records
from hayari.sources.tables import SCHEMAS, read_stream
from hayari.streaming import bursts, ingest, rankings, trending, upserts
from hayari.streaming.runner import Intake
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.tables import (
    NOUN,
    PARTICLE,
    add_file,
    analyzed_post,
    at,
    dictionary,
    entry,
    feed_line,
    lexicon,
    post,
    read_rows,
    settings_row,
)

ONE_FILE_AT_A_TIME = Intake(max_files_per_batch=1)

STREAMS = [
    (trending.trending_titles_stream, "posts"),
    (trending.trending_nouns_with_english_stream, "analyzed_posts"),
    (trending.trending_from_raw_feed, "feed_lines"),
    (ingest.feed_ingest, "feed_lines"),
    (rankings.stream_event_time_top_terms, "analyzed_posts"),
    (rankings.stream_first_delivery_counts, "posts"),
    (rankings.stream_top_entry_alerts, "analyzed_posts"),
    (bursts.stream_term_bursts, "analyzed_posts"),
]
UPSERTS = [
    (upserts.stream_running_totals, "analyzed_posts"),
    (upserts.latest_ranking_upsert, "topic_messages"),
]


class Crash(Exception):
    """Simulated node failure."""


@pytest.fixture
def small_dir(make_tables):
    """Create a synthetic job with three post files and an idle hour between the last two."""
    lines = dictionary(entry("星空"), "only,three,fields", entry("海風"))
    data_dir = make_tables(dictionary_lines=lines, job_settings=[settings_row()])
    add_file(
        data_dir, "posts", [post(1, at(0), "星空と海風"), post(2, at(2), "星空だ")]
    )
    add_file(
        data_dir, "posts", [post(3, at(2), "海風の海風"), post(4, at(3.5), "星空だ")]
    )
    add_file(data_dir, "posts", [post(5, at(70), None)])
    return data_dir


@pytest.mark.parametrize(
    ("job", "table"), UPSERTS, ids=[job.__name__ for job, _ in UPSERTS]
)
def test_upsert_handles_out_of_order_rows_and_replayed_batch(
    spark, odd_dir, make_tables, tmp_path, monkeypatch, job, table
):
    rows = read_rows(odd_dir, table)
    data_dir = make_tables(**{table: rows[::-2]})
    original_merge = UpsertTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(UpsertTable, "merge", merge_and_crash)
        job(spark, data_dir, work_dir=str(tmp_path))
    add_file(data_dir, table, rows[-2::-2])
    assert_matches_sql_definition(
        job(spark, data_dir, work_dir=str(tmp_path)), job.__name__, odd_dir
    )


def test_ingest_feeds_downstream_jobs_and_quarantines_malformed_lines(
    spark, make_tables, tmp_path
):
    # A synthetic status, a keep-alive and a deliberately truncated line.
    payloads = ['{"id":7,"text":"星空だｗ"}', "", '{"id":8,"te']
    lines = [feed_line(n, at(n), payload) for n, payload in enumerate(payloads)]
    ingest.feed_ingest(spark, make_tables(feed_lines=lines), str(tmp_path))
    assert collect_rows(
        clean_text(spark, str(tmp_path)).select("post_id", "cleaned")
    ) == [(7, "星空だ")]
    assert [path.name for path in tmp_path.glob("posts.parquet/*/day=*")] == [
        "day=2025-07-01"
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_rows(quarantine_df.select("line_id", "payload")) == [
        (2, payloads[2])
    ]


def test_micro_batches_clean_up_temporary_tables(spark, make_tables, tmp_path):
    data_dir = make_tables(analyzed_posts=[analyzed_post(1, at(0), "星空")])
    add_file(data_dir, "analyzed_posts", [analyzed_post(2, at(1), "星空")])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    totals_df = upserts.stream_running_totals(
        spark, data_dir, str(tmp_path), ONE_FILE_AT_A_TIME
    )
    assert collect_rows(totals_df) == [("星空", 2, at(0), at(1))]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_stream_accepts_custom_source_and_writes_side_outputs(
    spark, small_dir, tmp_path
):
    source_df = read_stream(spark, small_dir, "posts").filter("post_id < 3")
    options = {"work_dir": str(tmp_path), "intake": Intake(source=lambda *_: source_df)}
    sinks = [MessageFiles(f"{tmp_path}/sent")]
    messages_df = trending.trending_titles_stream(
        spark, small_dir, sinks=sinks, **options
    )
    topics = ("trends", "trends.view")
    expected = [(topic, at(n), "星空:1,海風:1,", 2) for topic in topics for n in (1, 2)]
    assert_same_rows(messages_df, expected)
    [report_file] = tmp_path.glob("report/*/*.txt")
    assert report_file.read_text(encoding="utf-8").splitlines()[:4] == [
        "Popular topics in last 60*60 seconds (2 words):",
        "星空 (1 tweets)",
        "海風 (1 tweets)",
        "Popular topics in last short (2 words):",
    ]
    malformed_df = spark.read.parquet(f"{tmp_path}/malformed")
    assert collect_rows(malformed_df) == [("season_2", 2, "only,three,fields", 1)]


def test_service_publishes_while_source_is_idle_by_default(spark, make_tables):
    last_received_at = datetime.now(UTC) - timedelta(minutes=8)
    data_dir = make_tables(
        posts=[post(1, last_received_at, "星空だ")],
        dictionary_lines=dictionary(entry("星空")),
        job_settings=[settings_row()],
    )
    published = []

    def capture_and_crash(lists, batch):
        published.extend(collect_rows(format_messages(lists)))
        raise Crash

    with pytest.raises(StreamingQueryException, match="Crash"):
        trending.serve_trends(spark, data_dir, "titles", sinks=[capture_and_crash])
    short_window_values = [
        value for topic, _, value in sorted(published) if topic == "trends.view"
    ]
    assert short_window_values[:7] == ["星空:1,"] * 5 + [""] * 2


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ("posts", {"post_id": 7, "text": "星空だ"}),
        ("analyzed_posts", {"post_id": 7, "tokens": None}),
        (
            "feed_lines",
            {"line_id": 2 * 2**16 + 1, "payload": '{"post_id":7,"text":"星空だ"}'},
        ),
        (
            "topic_messages",
            {"message_id": 2 * 2**16 + 1, "topic": "trends", "sent_at": at(0)},
        ),
    ],
)
def test_parses_kafka_records_into_input_table_schemas(spark, table, expected):
    record = ("trends", 1, 2, at(0), '{"post_id":7,"text":"星空だ"}'.encode())
    kafka_schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    parsed_df = parse_kafka_records(
        spark.createDataFrame([record], kafka_schema), table
    )
    assert parsed_df.dtypes == spark.createDataFrame([], SCHEMAS[table]).dtypes
    assert parsed_df.select(*expected).toArrow().to_pylist() == [expected]


@pytest.mark.parametrize("limits", [(10, 10, 10), (1, 1, 1), (10, 1, 10)])
def test_late_post_counts_are_consistent_across_broadcast_limits_and_restarts(
    spark, make_tables, tmp_path, monkeypatch, caplog, limits
):
    lines = dictionary(entry("星空"), entry("海風"))
    data_dir = make_tables(dictionary_lines=lines, job_settings=[settings_row()])
    batches = [
        [post(1, at(0), "星空だ"), post(2, at(2), "星空だ")],
        [post(3, at(0.5), "海風だ")],
        [post(4, at(3), None)],
    ]
    for limit, rows in zip(limits, batches):
        monkeypatch.setattr(search, "MAX_BROADCAST_WORDS", limit)
        add_file(data_dir, "posts", rows)
        result = trending.trending_titles_stream(
            spark, data_dir, work_dir=str(tmp_path)
        )
    hourly_df = result.filter("topic = 'trends'").select("window_end", "value")
    assert_same_rows(
        hourly_df, [(at(1), "星空:1,"), (at(2), "星空:1,"), (at(3), "星空:2,海風:1,")]
    )
    assert "1 mentions came after their first tick" in caplog.text


def test_running_stream_reloads_updated_dictionary(spark, make_tables, tmp_path):
    data_dir = make_tables(
        posts=[post(1, at(0), "星空と海風")],
        dictionary_lines=dictionary(entry("星空")),
        job_settings=[settings_row()],
    )

    def update_inputs(query):
        query.processAllAvailable()
        add_file(
            data_dir,
            "dictionary_lines",
            dictionary(entry("海風"), "broken", first_line=2),
        )
        add_file(
            data_dir, "posts", [post(2, at(0.5), "星空と海風"), post(3, at(1), None)]
        )
        while not list(tmp_path.glob("report/batch=*")):
            query.processAllAvailable()

    options = Intake(poll_interval="1 second", clock=None, supervise=update_inputs)
    result = trending.trending_titles_stream(
        spark, data_dir, work_dir=str(tmp_path), intake=options
    )
    assert_same_rows(result.select("value"), [("星空:2,海風:1,",)] * 2)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/malformed")) == [
        ("season_2", 3, "broken", 2)
    ]


def test_noun_counts_from_raw_text_match_reference_across_restart(
    spark, odd_dir, make_tables, tmp_path
):
    static_tables = {
        name: read_rows(odd_dir, name)
        for name in ("dictionary_lines", "job_settings", "lexicon")
    }
    rows = sorted(read_rows(odd_dir, "posts"), key=lambda row: row["received_at"])
    data_dir = make_tables(**static_tables)
    for batch in (rows[:700], rows[700:]):
        add_file(data_dir, "posts", batch)
        result = trending.trending_open_vocabulary_stream(
            spark, data_dir, work_dir=str(tmp_path)
        )

    ticks = plain.build_tick_grid(rows)[:-1]
    expected = []
    for job in static_tables["job_settings"]:
        if job["job"] in ("nouns", "nouns_english"):
            entries = plain.entries(static_tables["dictionary_lines"], job["dict"])
            tokenizer = plain.Tokenizer(
                static_tables["lexicon"], entries, guess_names=True
            )
            expected += [
                (job["job"], *row)
                for row in plain.build_noun_messages(rows, job, tokenizer, ticks)
            ]
    assert_same_rows(result, expected)


def test_out_of_vocabulary_name_can_trend(spark, make_tables):
    data_dir = make_tables(
        posts=[
            post(1, at(0), "モノレールのバスのLineのモノレール"),
            post(2, at(1), None),
        ],
        lexicon=lexicon(("バス", NOUN, 3000), ("の", PARTICLE, 1000)),
        dictionary_lines=dictionary(""),
        job_settings=[settings_row("own", profile="nouns")],
    )
    result = trending.trending_open_vocabulary_stream(
        spark, data_dir, jobs=["own", "absent"]
    )
    assert_same_rows(
        result.select("job", "value"), [("own", "モノレール:2,バス:1,")] * 2
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [settings_row(take_rank_num="ten")],
        [settings_row(dict="lost")],
        [settings_row(profile="x")],
    ],
)
def test_stream_with_invalid_settings_does_not_start(
    spark, make_tables, tmp_path, caplog, rows
):
    posts = [post(n, at(n), "星空だ") for n in range(3)]
    data_dir = make_tables(
        posts=posts, dictionary_lines=dictionary(entry("星空")), job_settings=rows
    )
    assert (
        trending.trending_titles_stream(
            spark, data_dir, work_dir=str(tmp_path)
        ).collect()
        == []
    )
    assert "no valid settings" in caplog.text
    assert list(tmp_path.iterdir()) == []


def test_dictionary_update_applies_to_new_posts_only(spark, make_tables, tmp_path):
    lines = dictionary(entry("星空"))
    data_dir = make_tables(posts=[post(1, at(0), "星空と海風")], dictionary_lines=lines)
    rankings.stream_dictionary_reload(spark, data_dir, work_dir=str(tmp_path))
    add_file(data_dir, "dictionary_lines", dictionary(entry("海風"), first_line=2))
    add_file(data_dir, "posts", [post(2, at(0.5), "星空と海風"), post(3, at(1), None)])
    result = rankings.stream_dictionary_reload(spark, data_dir, work_dir=str(tmp_path))
    assert_same_rows(result, [(at(1), 1, "星空", 2), (at(1), 2, "海風", 1)])


def test_counts_posts_within_allowed_lateness_and_evicts_state(
    spark, make_tables, tmp_path, caplog
):
    data_dir = make_tables(analyzed_posts=[analyzed_post(1, at(3), "星空")])
    late_posts = [
        analyzed_post(2, at(3), "海風", ts=at(0)),
        analyzed_post(3, at(3), "遅刻", ts=at(0, -1)),
    ]
    add_file(data_dir, "analyzed_posts", [*late_posts, analyzed_post(4, at(7))])
    add_file(data_dir, "analyzed_posts", [analyzed_post(5, at(7))])
    add_file(data_dir, "analyzed_posts", [analyzed_post(6, at(0), "乱順")])
    result = rankings.stream_event_time_top_terms(
        spark,
        data_dir,
        lateness_minutes=3,
        work_dir=str(tmp_path),
        intake=ONE_FILE_AT_A_TIME,
    )
    early_rankings = [(at(n), 1, "海風", 1) for n in (1, 2, 3)]
    assert_same_rows(
        result, [*early_rankings, (at(4), 1, "星空", 1), (at(4), 2, "海風", 1)]
    )
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert state_df.filter("key.term is not null").isEmpty()
    assert "rows were dropped as too late" in caplog.text


def test_burst_ends_only_when_gap_is_exceeded_at_microsecond_precision(
    spark, make_tables
):
    first_batch = [
        analyzed_post(1, at(0, 7), "星空", "海風"),
        analyzed_post(2, at(5, 7)),
    ]
    data_dir = make_tables(analyzed_posts=first_batch)
    second_batch = [
        analyzed_post(3, at(5, 7), "星空"),
        analyzed_post(4, at(5, 8), "海風"),
        analyzed_post(5, at(10, 8)),
    ]
    add_file(data_dir, "analyzed_posts", second_batch)
    assert_same_rows(
        bursts.stream_term_bursts(spark, data_dir, intake=ONE_FILE_AT_A_TIME),
        [("星空", at(0, 7), at(5, 7), 2), ("海風", at(0, 7), at(0, 7), 1)],
    )
