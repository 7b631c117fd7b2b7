"""Test that stored tables tolerate repeated, partial and failed writes, using synthetic rows."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hayari import workspace
from hayari.plans import (
    dictionaries,
    estimates,
    feed,
    stored_counts,
    tokens,
    topics,
    trending,
)
from hayari.sinks.tables import AppendTable, PartitionedTable, UpsertTable
from hayari.streaming import upserts
from hayari.workspace import Folder, OwnFolder, materialize
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.tables import (
    add_file,
    analyzed_post,
    at,
    dictionary,
    entry,
    feed_line,
    post,
    read_rows,
    settings_row,
)

SCHEMA = "term string, cnt bigint, part int"
MIDNIGHT_OFFSET_MINUTES = 14 * 60


def add_up(rows):
    return rows.groupBy("part", "term").agg(F.sum("cnt").alias("cnt"))


def parquet_bytes(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def get_partition_days(files) -> set[str]:
    return {Path(file).parent.name.removeprefix("day=") for file in files}


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, f"{tmp_path}/table")


def test_append_is_idempotent_and_atomic(folder, frame):
    table = AppendTable(folder, SCHEMA)
    table.append(frame(("a", 1, 0)), 0)
    table.append(frame(("again", 1, 0)), 0)
    failing_df = frame(("b", 1, 0), ("c", 1, 0)).filter(
        "assert_true(term = 'b', 'disk full') is null"
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df, 1)
    assert collect_rows(table.read()) == [("a", 1, 0)]
    table.append(frame(("b", 1, 0)), 1)
    assert_same_rows(table.read(), [("a", 1, 0), ("b", 1, 0)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(folder, frame):
    PartitionedTable(folder, SCHEMA, "part").merge(
        frame(("a", 1, 0), ("b", 1, 1)), (1,), add_up
    )
    table = PartitionedTable(folder, SCHEMA, "part")
    unaffected_files = table.read(["1"]).inputFiles()
    for _ in range(2):
        table.merge(frame(("a", 2, 0), ("c", 1, 2)), (2,), add_up)
    assert_same_rows(table.read(), [("a", 3, 0), ("b", 1, 1), ("c", 1, 2)])
    assert table.read(["1"]).inputFiles() == unaffected_files


def test_run_deletes_own_stale_files_but_only_lists_those_of_earlier_runs(
    folder, frame
):
    PartitionedTable(folder, SCHEMA, "part").replace(frame(("a", 1, 0)), "earlier")
    table = PartitionedTable(folder, SCHEMA, "part")
    for position in range(3):
        table.merge(frame(("a", 1, 0)), (position,), add_up)
    [stale_dir] = table.stale_folders()
    assert stale_dir.endswith("_earlier/part=0") and Path(stale_dir).is_dir()
    assert len(folder.names("load=")) == 2


def test_upserts_are_compacted_into_snapshots_across_restarts(folder, frame):
    UpsertTable(folder, SCHEMA, add_up, compact_every=2).merge(frame(("a", 1, 0)), 0)
    table = UpsertTable(folder, SCHEMA, add_up, compact_every=2)
    for batch_id in (0, 1, 2, 2, 10):
        table.merge(frame(("a", 1, 0), (f"only {batch_id}", 1, 0)), batch_id)
    assert folder.names("") == ["changes=0", "changes=10", "snapshot=2"]
    expected = [("a", 4, 0), *((f"only {n}", 1, 0) for n in (1, 2, 10))]
    assert_same_rows(UpsertTable(folder, SCHEMA, add_up).read(), expected)


def test_batch_writes_only_changed_totals(spark, make_tables, tmp_path):
    data_dir = make_tables(
        analyzed_posts=[analyzed_post(1, at(0), *(f"語{n}" for n in range(500)))]
    )
    upserts.stream_running_totals(spark, data_dir, str(tmp_path))
    add_file(data_dir, "analyzed_posts", [analyzed_post(2, at(1), "語7", "新語")])
    assert upserts.stream_running_totals(spark, data_dir, str(tmp_path)).count() == 501
    changes_df = spark.read.parquet(f"{tmp_path}/totals/changes=1")
    assert_same_rows(changes_df, [("語7", 2, at(0), at(1)), ("新語", 1, at(1), at(1))])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feed.post_archive_merge, "feed_lines"),
        (stored_counts.minute_counts_upsert, "posts"),
    ],
)
def test_incremental_runs_handle_any_input_split(
    spark, odd_dir, make_tables, tmp_path, job, table
):
    data_dir = make_tables(dictionary_lines=read_rows(odd_dir, "dictionary_lines"))
    rows = read_rows(odd_dir, table)
    random.Random(1).shuffle(rows)
    for batch in (rows[::3], rows[1::3], rows[2::3], []):
        add_file(data_dir, table, batch)
        result = job(spark, data_dir, work_dir=str(tmp_path))
    assert_matches_sql_definition(result, job.__name__, odd_dir)


def test_archive_merge_counts_same_timestamp_lines_across_runs_and_crashes(
    spark, make_tables, tmp_path, monkeypatch
):
    data_dir = make_tables(feed_lines=[feed_line(1, at(0), '{"id":7}')])
    feed.post_archive_merge(spark, data_dir, str(tmp_path))
    new_lines = [
        (at(0), '{"delete":{"status":{"id":7}}}'),
        (at(0), '{"id":8}'),
        (at(MIDNIGHT_OFFSET_MINUTES), '{"id":8}'),
    ]
    add_file(
        data_dir,
        "feed_lines",
        [feed_line(n, *line) for n, line in enumerate(new_lines, 2)],
    )
    original_merge = PartitionedTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="machine lost"):
        patch.setattr(PartitionedTable, "merge", merge_and_crash)
        feed.post_archive_merge(spark, data_dir, str(tmp_path))
    archive_df = feed.post_archive_merge(spark, data_dir, str(tmp_path))
    assert collect_rows(archive_df.select("post_id", "deliveries")) == [(8, 2)]


def test_compaction_shrinks_table_and_skips_compacted_partitions(
    spark, make_tables, tmp_path, monkeypatch
):
    rng = random.Random(1)
    terms = [f"語{n}" for n in range(40)]
    posts = [
        analyzed_post(n, at(n), *rng.choices(terms, k=30))
        for n in range(MIDNIGHT_OFFSET_MINUTES + 1)
    ]
    data_dir = make_tables(analyzed_posts=posts)
    original_move_to = OwnFolder.move_to

    def crash_before_hourly_commit(staging_dir, target):
        if target.path.endswith("hours"):
            raise OSError("machine lost")
        original_move_to(staging_dir, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(OwnFolder, "move_to", crash_before_hourly_commit)
        stored_counts.counts_compaction(spark, data_dir, f"{tmp_path}/crashed")
    [minute_counts_dir] = tmp_path.glob("crashed/counts/load=*")
    resumed_df = stored_counts.counts_compaction(spark, data_dir, f"{tmp_path}/crashed")
    assert_matches_sql_definition(resumed_df, "counts_compaction", data_dir)

    first_df = stored_counts.counts_compaction(spark, data_dir, f"{tmp_path}/work")
    assert parquet_bytes(tmp_path / "work") < parquet_bytes(minute_counts_dir) / 2
    add_file(
        data_dir,
        "analyzed_posts",
        [analyzed_post(-1, at(-2000), "遅刻"), analyzed_post(-2, at(3000))],
    )
    second_df = stored_counts.counts_compaction(spark, data_dir, f"{tmp_path}/work")
    assert_matches_sql_definition(second_df, "counts_compaction", data_dir)
    assert get_partition_days(
        set(first_df.inputFiles()) & set(second_df.inputFiles())
    ) == {"2025-07-01"}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (estimates.approx_term_reach, "posts"),
        (estimates.approx_term_frequencies, "analyzed_posts"),
    ],
)
def test_sketches_ingest_new_days_without_rereading_processed_files(
    spark, odd_dir, make_tables, tmp_path, job, table
):
    rows = sorted(read_rows(odd_dir, table), key=lambda row: row["received_at"])
    midpoint = len(rows) // 2
    data_dir = make_tables(
        dictionary_lines=read_rows(odd_dir, "dictionary_lines"),
        **{table: rows[:midpoint]},
    )
    job(spark, data_dir, work_dir=str(tmp_path))
    [processed_file] = Path(data_dir).glob(f"{table}.parquet/*")
    processed_file.write_text("damaged on purpose, so that reading it again would fail")
    add_file(data_dir, table, rows[midpoint:])
    assert_same_rows(
        job(spark, data_dir, work_dir=str(tmp_path)), collect_rows(job(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        dictionaries.dictionary_load,
        tokens.token_rows,
        topics.decode_messages,
        trending.trending_all_settings,
    ],
)
def test_full_refresh_job_can_rerun_in_same_work_dir(spark, odd_dir, tmp_path, job):
    first_df, second_df = (
        job(spark, odd_dir, work_dir=str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, collect_rows(first_df))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["run=1", "run=2"]


def test_backfill_rewrites_only_requested_day_including_windows_spanning_midnight(
    spark, make_tables, tmp_path
):
    posts = [
        post(1, at(MIDNIGHT_OFFSET_MINUTES - 60), "星空だ"),
        post(2, at(MIDNIGHT_OFFSET_MINUTES + 9), "星空だ", ts=None),
    ]
    posts += [
        post(3, at(0), None),
        post(3, at(MIDNIGHT_OFFSET_MINUTES + 1), "書き直した星空"),
    ]
    data_dir = make_tables(
        posts=posts,
        dictionary_lines=dictionary(entry("星空")),
        job_settings=[settings_row()],
    )
    initial_df = trending.trending_titles_backfill(
        spark, data_dir, work_dir=str(tmp_path)
    )
    add_file(
        data_dir,
        "posts",
        [
            post(
                4,
                at(MIDNIGHT_OFFSET_MINUTES + 3000),
                "遅れた星空",
                ts=at(MIDNIGHT_OFFSET_MINUTES + 2),
            )
        ],
    )
    backfilled_df = trending.trending_titles_backfill(
        spark, data_dir, days=[date(2025, 7, 2)], work_dir=str(tmp_path)
    )
    assert_matches_sql_definition(backfilled_df, "trending_titles_backfill", data_dir)
    unchanged_files = set(initial_df.inputFiles()) & set(backfilled_df.inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"day=2025-07-01"}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
