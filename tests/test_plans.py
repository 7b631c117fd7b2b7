"""Test physical plan properties that determine performance at scale."""

import re

import pytest

from hayari.learning.holdout import split_holdout
from hayari.operators.terms import Dictionary
from hayari.plans import dictionaries, posts, sliding, tokens, trending
from hayari.sources import tables
from hayari.sources.dictionaries import read_entries
from hayari.sources.settings import load_phrases
from hayari.streaming import runner, ticks
from hayari.streaming import trending as live_trending
from tests.support.compare import get_physical_plan


@pytest.fixture(autouse=True)
def as_for_large_tables(monkeypatch):
    monkeypatch.setattr(tables, "SPREAD_BELOW_BYTES_PER_CORE", 0)


def steps(plan: str, operator: str) -> list[str]:
    """Return the detail sections of all plan nodes with the given operator name."""
    return re.findall(rf"^\(\d+\) {operator}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "job",
    [posts.keyword_filter, dictionaries.dictionary_terms, tokens.lexicon_tokenize],
)
def test_text_search_runs_once_without_shuffle(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert len(steps(plan, "ArrowEvalPython")) == 1
    assert steps(plan, "Exchange") == []


def test_both_windows_and_term_counts_share_one_search_without_join(spark, odd_dir):
    plan = get_physical_plan(trending.console_report(spark, odd_dir))
    assert len(steps(plan, "ArrowEvalPython")) == 1
    assert "Join" not in plan
    assert "ReadSchema: struct<received_at:timestamp,text:string>" in plan
    shuffles = steps(plan, "Exchange")
    assert "count#" in shuffles[0] and not any(
        "text#" in shuffle for shuffle in shuffles
    )


def test_title_rankings_prune_text_and_features_columns(spark, odd_dir):
    [scan] = steps(
        get_physical_plan(sliding.term_peaks(spark, odd_dir)), "Scan parquet"
    )
    assert (
        "struct<received_at:timestamp,tokens:array<struct<surface:string,pos:string>>>"
        in scan
    )


def test_top_k_limits_before_shuffle_and_avoids_single_partition(spark, odd_dir):
    plan = get_physical_plan(sliding.top_terms_per_window(spark, odd_dir))
    assert any("Partial" in node for node in steps(plan, "WindowGroupLimit"))
    assert "SinglePartition" not in plan


def test_holdout_split_filters_are_pushed_down(spark, odd_dir):
    split = split_holdout(tables.read_table(spark, odd_dir, "analyzed_posts"))
    assert "LessThan(received_at" in get_physical_plan(split.training)
    assert "GreaterThanOrEqual(received_at" in get_physical_plan(split.held_out)


def test_keyword_and_term_matching_share_one_arrow_eval(spark, odd_dir):
    dictionary = Dictionary(read_entries(spark, odd_dir, "season_2"))
    phrases = load_phrases(spark, odd_dir, "titles")
    plan = get_physical_plan(
        dictionary.with_terms(tables.read_posts(spark, odd_dir), phrases)
    )
    assert len(phrases) > 4 and len(steps(plan, "ArrowEvalPython")) == 1


def test_tokens_are_not_buffered_for_keyword_filter(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ticks.TickProcessor,
        "add_batch",
        lambda _, batch, __: plans.append(get_physical_plan(batch)),
    )
    live_trending.trending_nouns_stream(spark, odd_dir)
    assert plans and not any("tokens" in plan for plan in plans)


def test_dictionary_switch_pushes_down_time_filter_per_season(
    spark, odd_dir, monkeypatch, capsys
):
    def await_and_explain(query):
        query.awaitTermination()
        query.explain()

    monkeypatch.setattr(
        live_trending, "CATCH_UP", runner.Intake(supervise=await_and_explain)
    )
    live_trending.trending_dictionary_switch(spark, odd_dir)
    pre_switch, post_switch = re.findall(
        r"PushedFilters: (.*)ReadSchema: .*text:string", capsys.readouterr().out
    )
    assert (
        "LessThan(received_at" in pre_switch
        and "GreaterThanOrEqual(received_at" in post_switch
    )
