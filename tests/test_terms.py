"""Tests for dictionaries and the tokenizer in broadcast and join modes, using synthetic posts."""

import random
from collections import Counter
from itertools import pairwise, product
from math import log

import pytest

from hayari.functions.tokens import is_noun_term
from hayari.operators import coverage, search
from hayari.operators.terms import Dictionary
from hayari.operators.tokenizer import Tokenizer
from hayari.plans import dictionaries, posts, tokens, trending
from hayari.plans.keywords import keyword_selection
from hayari.sources.dictionaries import read_entries
from hayari.sources.tables import read_table
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.tables import (
    NOUN,
    PARTICLE,
    PROPER_NOUN,
    STOP_WORD,
    TERM,
    analyzed_post,
    at,
    dictionary,
    entry,
    lexicon,
    post,
    read_rows,
    token,
)


@pytest.fixture(params=["broadcast", "joined"])
def either_search(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(search, "MAX_BROADCAST_WORDS", 1)


@pytest.fixture(scope="module")
def plain_tokenizer(odd_dir):
    entries = plain.entries(read_rows(odd_dir, "dictionary_lines"), "season_2")
    return plain.Tokenizer(read_rows(odd_dir, "lexicon"), entries)


def test_applies_longest_match_stop_words_and_segmentation(
    spark, make_tables, either_search
):
    lines = dictionary(
        *map(entry, ["星空", "星空列車", "列車旅", "月"]),
        entry("星空部", STOP_WORD),
        entry("星空", STOP_WORD),
        entry("海風号", segmentation="海風 号 SEA"),
    )
    texts = ["星空列車旅と星空部と月と星ｗ空", "海風号に列車旅", "星空列車", None]
    data_dir = make_tables(
        posts=[post(n, at(0), text) for n, text in enumerate(texts)],
        dictionary_lines=lines,
    )
    assert_same_rows(
        dictionaries.dictionary_terms(spark, data_dir).select("post_id", "seq", "term"),
        [
            (0, 0, "星空列車"),
            (0, 1, "星空"),
            (1, 0, "海風"),
            (1, 1, "SEA"),
            (1, 2, "列車旅"),
        ],
    )


def test_empty_dictionary_returns_no_matches(spark, odd_dir):
    assert dictionaries.dictionary_matches(spark, odd_dir, "blank").collect() == []


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_WORDS", "MAX_BROADCAST_BYTES"])
def test_dictionary_is_broadcast_only_within_both_limits(
    spark, odd_dir, monkeypatch, bound
):
    entries_df = read_entries(spark, odd_dir, "season_2")
    assert Dictionary(entries_df).is_broadcast
    monkeypatch.setattr(search, bound, 10)
    assert not Dictionary(entries_df).is_broadcast


@pytest.mark.parametrize(
    "job",
    [
        dictionaries.dictionary_matches,
        dictionaries.dictionary_coverage,
        dictionaries.dictionary_entry_usage,
        posts.keyword_yield,
    ],
)
def test_join_fallback_for_large_word_lists_matches_sql(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(search, "MAX_BROADCAST_WORDS", 1)
    assert_matches_sql_definition(job(spark, odd_dir), job.__name__, odd_dir)


def test_dictionary_load_numbers_and_classifies_lines(spark, tmp_path):
    input_dir = tmp_path / "files"
    work_dir = tmp_path / "work"
    input_dir.mkdir()
    lines = [entry("星空"), "", "a,b,c,d,e", entry("星空", STOP_WORD)]
    (input_dir / "春 v1+2.txt").write_text("\r\n".join(lines), encoding="utf-8")
    (input_dir / "blank.txt").touch()
    loaded_df = dictionaries.dictionary_load(
        spark, "unused", str(input_dir), str(work_dir)
    )
    work_dir /= "run=1"
    statuses = enumerate(["entry", "blank", "malformed", "repeat"], 1)
    assert_same_rows(
        loaded_df.select("dict", "line_no", "status"),
        [("blank", 1, "blank"), *(("春 v1+2", n, status) for n, status in statuses)],
    )
    assert collect_rows(spark.read.parquet(f"{work_dir}/malformed")) == [
        ("春 v1+2", 3, "a,b,c,d,e")
    ]
    expected_entries = [("春 v1+2", 1, "星空", "星空", "ヨミ", TERM)]
    assert collect_rows(spark.read.parquet(f"{work_dir}/entries")) == expected_entries
    assert collect_rows(
        read_entries(spark, str(work_dir), "春 v1+2").select("pos")
    ) == [(TERM,)]


def test_tokenizer_picks_lowest_cost_segmentation(
    spark, odd_dir, plain_tokenizer, either_search
):
    expected = [
        (row["post_id"], row["received_at"], index, surface, pos, entry_id)
        for row in read_rows(odd_dir, "posts")
        for index, (surface, pos, _, entry_id) in enumerate(
            plain_tokenizer.tokens(row["text"])
        )
    ]
    assert_same_rows(tokens.lexicon_tokenize(spark, odd_dir), expected)


def test_each_character_is_unknown_token_without_word_lists(spark, make_tables):
    result = tokens.lexicon_tokenize(
        spark, make_tables(posts=[post(1, at(0), "𠮷 の")])
    )
    expected = [(index, char, "unknown", None) for index, char in enumerate("𠮷 の")]
    assert_same_rows(result.drop("post_id", "received_at"), expected)


def test_noun_messages_from_raw_text_match_reference(spark, odd_dir, plain_tokenizer):
    [job] = (row for row in read_rows(odd_dir, "job_settings") if row["job"] == "nouns")
    rows = read_rows(odd_dir, "posts")
    expected = [
        row[:3]
        for row in plain.build_noun_messages(
            rows, job, plain_tokenizer, plain.build_tick_grid(rows)
        )
    ]
    assert_same_rows(trending.trending_nouns_from_text(spark, odd_dir), expected)


def test_unknown_word_guessing_matches_brute_force(spark, make_tables, either_search):
    rng = random.Random(1)
    surfaces = {
        "".join(rng.choices("アイabの", k=rng.randint(1, 4))) for _ in range(60)
    }
    words = lexicon(
        *((surface, NOUN, 2000 * rng.randint(1, 10)) for surface in sorted(surfaces))
    )
    texts = [
        "の" + "".join(rng.choices("アイアイーab漢の", k=n % 25)) for n in range(600)
    ]
    texts.append("の" + "".join(rng.choices("アイウ", k=1500)))
    lines = dictionary(entry("イーア"))
    data_dir = make_tables(lexicon=words, dictionary_lines=lines)
    tokenizer = Tokenizer(
        read_table(spark, data_dir, "lexicon"),
        read_entries(spark, data_dir, "season_2"),
    )
    finder = tokenizer.noun_finder(is_noun_term, guess_names=True)
    reference = plain.Tokenizer(
        words, plain.entries(lines, "season_2"), guess_names=True
    )
    for text, terms in collect_rows(
        finder.with_terms(spark.createDataFrame(zip(texts), ["text"]))
    ):
        assert sorted(terms) == sorted(
            word for word, *_ in reference.tokens(text) if len(word) > 1
        )


def test_connection_costs_derive_from_pos_bigram_counts(spark, odd_dir, tmp_path):
    deliveries = {
        (r["post_id"], r["received_at"]): r
        for r in read_rows(odd_dir, "analyzed_posts")
    }
    bigrams = Counter()
    for post_tokens in filter(None, (row["tokens"] for row in deliveries.values())):
        tags = [
            "unknown" if (tok or {}).get("pos") is None else tok["pos"]
            for tok in post_tokens
        ]
        bigrams.update(pairwise(["edge", *tags, "edge"]))
    totals = Counter(left for left, _ in bigrams.elements())
    expected = [
        (
            a,
            b,
            bigrams[a, b],
            pytest.approx(log((totals[a] + len(totals)) / (bigrams[a, b] + 1))),
        )
        for a, b in sorted(product(totals, totals))
    ]
    assert (
        sorted(collect_rows(tokens.connection_costs(spark, odd_dir, str(tmp_path))))
        == expected
    )
    assert spark.read.parquet(f"{tmp_path}/run=1/connection_costs").count() == len(
        expected
    )


def test_keyword_selection_matches_naive_greedy_cover(spark, odd_dir, tmp_path):
    entries = plain.entries(read_rows(odd_dir, "dictionary_lines"), "catalog")
    targets, candidates = [], set()
    for row in read_rows(odd_dir, "posts"):
        matched = (
            entries[word]
            for _, word in plain.matches(plain.prepare(row["text"]) or "", entries)
        )
        if terms := [
            s
            for segments, pos in matched
            for s in segments
            if pos == TERM and plain.is_long(s)
        ]:
            targets.append(row["text"].lower())
            candidates.update(map(str.lower, terms))
    covered_ids = {
        word: {n for n, text in enumerate(targets) if word in text}
        for word in candidates
    }
    selected = plain.greedy_cover(covered_ids, 200)
    result = keyword_selection(spark, odd_dir, work_dir=str(tmp_path))
    assert_same_rows(
        result, [(rank, *row, len(targets)) for rank, row in enumerate(selected, 1)]
    )
    keywords_csv = ",".join(word for word, *_ in selected)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/run=1/keywords")) == [
        (keywords_csv,)
    ]


def test_small_shortlist_does_not_change_greedy_cover(spark, monkeypatch):
    monkeypatch.setattr(coverage, "SHORTLIST", 16)
    monkeypatch.setattr(coverage, "MAX_PATTERN_MEMBERS", 40)
    rng = random.Random(2)
    sets = [
        sorted(rng.sample("abcdefghijklmnopq", rng.randint(0, 4))) for _ in range(40)
    ]
    covered_ids = {
        member: {n for n, members in enumerate(sets) if member in members}
        for member in "bcdefghijklmnz"
    }
    sets_df = spark.createDataFrame(
        [(members, 1) for members in sets], "members array<string>, weight long"
    )
    selected = coverage.greedy_cover(
        sets_df, spark.createDataFrame(zip(covered_ids), ["member"]), 99
    )
    assert selected == plain.greedy_cover(covered_ids, 99)


def test_search_mode_splits_compounds_and_keeps_unknown_words_whole(spark, make_tables):
    nouns = [("国際", 3000), ("空港", 3000), ("国際空港", 4000), ("バス", 3000)]
    words = [(surface, NOUN, cost) for surface, cost in nouns]
    data_dir = make_tables(
        posts=[post(1, at(0), "国際空港のモノレールの星空Line2")],
        lexicon=lexicon(*words, ("の", PARTICLE, 1000), ("Acme", PROPER_NOUN, 3000)),
        dictionary_lines=dictionary(entry("星空")),
    )
    tokens_df = tokens.morphological_analysis(spark, data_dir).orderBy("pos_in_post")
    assert collect_rows(tokens_df.select("surface", "pos")) == [
        ("国際", NOUN),
        ("空港", NOUN),
        ("の", PARTICLE),
        ("モノレール", NOUN),
        ("の", PARTICLE),
        ("星空", TERM),
        ("Line2", PROPER_NOUN),
    ]


def test_search_mode_accepts_posts_in_any_script(spark, make_tables):
    texts = ["モノレール", "空港", "Line"]
    data_dir = make_tables(posts=[post(n, at(0), text) for n, text in enumerate(texts)])
    tokens_df = tokens.morphological_analysis(spark, data_dir).select(
        "post_id", "surface"
    )
    assert_same_rows(tokens_df, list(enumerate(texts)))
    assert tokens.lexicon_tokenize(spark, data_dir).isEmpty()


def test_search_mode_tokens_concatenate_to_cleaned_text(spark, odd_dir):
    post_counts = Counter(
        (row["post_id"], row["received_at"], plain.clean(row["text"] or ""))
        for row in read_rows(odd_dir, "posts")
    )
    tokens_df = tokens.morphological_analysis(spark, odd_dir, dictionary="blank")
    texts = {}
    for post_id, time, _, surface, *_ in sorted(set(collect_rows(tokens_df))):
        texts[post_id, time] = texts.get((post_id, time), "") + surface
    assert texts == {
        (post_id, time): text for post_id, time, text in post_counts if text
    }


def test_agreement_counts_nouns_from_both_tokenizers_by_script(spark, make_tables):
    nouns = [token(surface, NOUN) for surface in ["空港", "バス", "バス", "ガイド"]]
    rows = [
        *[analyzed_post(1, at(0), *nouns, None, text="空港のバスのバスのツアーガイド")]
        * 2,
        analyzed_post(2, at(0), *nouns, text="バス、ガイド"),
        analyzed_post(3, at(0), tokens=None, text="空港の"),
    ]
    words = lexicon(("空港", NOUN, 3000), ("バス", NOUN, 3000), ("の", PARTICLE, 1000))
    result = tokens.tokenizer_agreement(
        spark, make_tables(analyzed_posts=rows, lexicon=words)
    )
    assert_same_rows(result, [("C", 3, 2, 2, 1.0, 2 / 3), ("K", 6, 6, 4, 4 / 6, 4 / 6)])
