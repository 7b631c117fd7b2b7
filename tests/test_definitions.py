"""Test every job against its SQL definition, using edge-case rows and empty feeds."""

import pytest

from hayari.definitions import list_sql_definitions
from hayari.jobs import get_all_jobs
from tests.support.compare import assert_matches_sql_definition, get_physical_plan
from tests.support.tables import read_rows, write_tables

JOBS = get_all_jobs()
DEFINED_JOBS = [name for name in JOBS if name in list_sql_definitions()]

# These jobs report on manually maintained tables, so they return rows even without posts.
LISTINGS = {
    "alias_resolution",
    "dictionary_conflicts",
    "dictionary_entry_usage",
    "dictionary_load",
    "job_settings_check",
    "keyword_yield",
}


@pytest.fixture(scope="module")
def silent_dir(odd_dir, tmp_path_factory) -> str:
    """Create a data directory with settings and word lists but empty feeds."""
    table_names = ("aliases", "lexicon", "job_settings")
    samples = {name: read_rows(odd_dir, name)[-100:] for name in table_names}
    lines = [
        row
        for row in read_rows(odd_dir, "dictionary_lines")
        if row["dict"] != "catalog"
    ]
    return write_tables(
        tmp_path_factory.mktemp("silent"), dictionary_lines=lines, **samples
    )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    assert assert_matches_sql_definition(result, name, odd_dir) > 0
    plan = get_physical_plan(result)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_feeds(spark, silent_dir, name):
    result = JOBS[name](spark, silent_dir)
    if name in LISTINGS:
        assert_matches_sql_definition(result, name, silent_dir)
    else:
        assert result.collect() == []
