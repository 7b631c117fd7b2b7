"""Tests for the sinks and the CLI, using a synthetic job with three posts."""

import io
from datetime import UTC, date, datetime

import pytest

from hayari import cli
from hayari.jobs import get_all_jobs
from hayari.plans.topics import decode_messages
from hayari.plans.trending import trending_all_settings, trending_titles
from hayari.sinks.publishing import ConsoleReportSink, KafkaSink, MessageFiles
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, dictionary, entry, message, post, settings_row

MESSAGES = [
    (topic, at(minute), value)
    for topic in ("trends", "trends.view")
    for minute, value in ((1, ""), (2, "海風:1,"), (3, "星空:2,海風:1,"))
]


@pytest.fixture
def data_dir(make_tables):
    return make_tables(
        posts=[
            post(n, at(n), text)
            for n, text in enumerate(["しずか", "海風だ", "星空と星空"])
        ],
        dictionary_lines=dictionary(entry("星空"), entry("海風")),
        job_settings=[
            settings_row(),
            settings_row("sea", search_keywords="海"),
            settings_row("bad", dict=None),
        ],
    )


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(args)


def test_publishes_all_top_lists_to_every_sink(spark, data_dir, tmp_path):
    console = io.StringIO()
    # Write the Kafka records to Parquet because the tests have no broker.
    kafka_sink = KafkaSink(
        "broker.example:9092", {"path": f"{tmp_path}/kafka"}, "parquet"
    )
    sinks = [kafka_sink, MessageFiles(f"{tmp_path}/files"), ConsoleReportSink(console)]
    assert_same_rows(trending_titles(spark, data_dir, sinks=sinks), MESSAGES)

    assert_same_rows(spark.read.parquet(f"{tmp_path}/files").drop("batch"), MESSAGES)
    records_df = spark.read.parquet(f"{tmp_path}/kafka")
    assert records_df.columns == ["topic", "value", "headers"]
    assert collect_rows(records_df.filter("topic = 'trends'")) == [
        (
            topic,
            value,
            ({"key": "window_end", "value": b"%d" % window_end.timestamp()},),
        )
        for topic, window_end, value in MESSAGES[:3]
    ]
    assert console.getvalue().splitlines()[:4] == [
        "Popular topics in last 60*60 seconds (0 words):",
        "Popular topics in last short (0 words):",
        "Popular topics in last 60*60 seconds (1 words):",
        "海風 (1 tweets)",
    ]


def test_retry_after_sink_failure_writes_no_duplicates_to_other_sinks(
    spark, data_dir, tmp_path
):
    def failing_sink(lists, batch):
        raise ConnectionError

    file_sink = MessageFiles(f"{tmp_path}/files")
    work_dir = f"{tmp_path}/work"
    with pytest.raises(ConnectionError):
        trending_titles(
            spark, data_dir, work_dir=work_dir, sinks=[file_sink, failing_sink]
        )
    trending_titles(spark, data_dir, work_dir=work_dir, sinks=[file_sink])
    assert_same_rows(spark.read.parquet(file_sink.path).drop("batch"), MESSAGES)


def test_decodes_top_lists_and_quarantines_malformed_messages(
    spark, make_tables, tmp_path
):
    # The last value is deliberately truncated.
    values = [value for _, _, value in MESSAGES[:3]] + ["星空:2,海"]
    messages = [message(n, at(n), value) for n, value in enumerate(values)]
    decoded_df = decode_messages(
        spark, make_tables(topic_messages=messages * 2), str(tmp_path)
    )
    expected = [(1, 1, "海風", 1), (2, 1, "星空", 2), (2, 2, "海風", 1)]
    assert_same_rows(decoded_df.select("message_id", "rank", "term", "cnt"), expected)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/run=1/quarantine")) == [
        (3, values[3])
    ]


def test_writes_partition_per_valid_job_and_logs_invalid_jobs(
    spark, data_dir, tmp_path, caplog
):
    trending_all_settings(spark, data_dir, str(tmp_path))
    partition_dirs = tmp_path.glob("run=1/messages/job=*")
    assert {path.name for path in partition_dirs} == {"job=titles", "job=sea"}
    assert "'bad' are invalid: missing_dictionary" in caplog.text


def test_cli_runs_job_with_options(spark, run_command, data_dir, tmp_path):
    run_command("daily_top_terms", data_dir, "--k", "1", "--output", f"{tmp_path}/top")
    top_terms_df = spark.read.parquet(f"{tmp_path}/top")
    assert collect_rows(top_terms_df) == [(date(2025, 7, 1), 1, "星空", 2, 2 / 3, None)]


def test_cli_configures_stream_sinks(spark, run_command, data_dir, tmp_path, capsys):
    run_command(
        "trending_titles_stream",
        data_dir,
        "--console",
        "--messages",
        f"{tmp_path}/sent",
    )
    finalized_messages = [message for message in MESSAGES if message[1] <= at(2)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sent").drop("batch"), finalized_messages
    )
    assert "海風 (1 tweets)" in capsys.readouterr().out


def test_cli_parses_timestamps_and_dates_and_lists_all_jobs():
    parser = cli.build_parser()
    switch = parser.parse_args(
        "trending_dictionary_switch in --switch-at 2025-01-02T03:04".split()
    )
    assert switch.switch_at == datetime(2025, 1, 2, 3, 4, tzinfo=UTC)
    backfill = parser.parse_args(
        ["trending_titles_backfill", "in", "--days", "2025-01-02"]
    )
    assert backfill.days == [date(2025, 1, 2)]
    assert get_all_jobs().keys() <= set(parser.format_help().split())
