"""Test column expressions against hand-computed results. All texts and messages are synthetic."""

import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hayari.functions import clock, keywords, messages
from hayari.functions.scripts import script_letters, script_shape
from hayari.functions.text import AS_CODED_RULES, PER_URL_RULES, STANDARD_RULES, folded
from hayari.functions.tokens import PROFILES, filter_token_surfaces
from tests.support import plain
from tests.support.compare import collect_rows
from tests.support.tables import NOUN, PROPER_NOUN, STOP_WORD, VERB, at, token


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression over a list of values."""

    def evaluate(expression, values, sql_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
        return [row[0] for row in collect_rows(df.select(expression(F.col("value"))))]

    return evaluate


def test_script_filter_requires_hiragana_and_mistyped_variant_requires_latin(apply):
    texts = ["こんにちは", "カタカナ漢字", "hello", "あ9", "!! /", "¥", "¦", "", None]
    assert apply(STANDARD_RULES.accepts, texts) == [1, 0, 0, 1, 0, 0, 0, 0, 0]
    assert apply(AS_CODED_RULES.accepts, texts) == [0, 0, 1, 1, 0, 1, 0, 0, 0]


def test_greedy_url_pattern_strips_through_last_slash_of_each_line(apply):
    cases = {
        "a https://x.example/abc これ https://x.example/xyz end": "a xyz end",
        "https://x.example": "https://x.example",
        "http://a/b\nc/d": "b\nc/d",
        "http://a/b\N{LINE SEPARATOR}c/d": "b\N{LINE SEPARATOR}c/d",
        "httpsss://a/b HTTP://c": "c",
        "すごいｗｗwｗ": "すごいw",
        None: None,
    }
    assert apply(STANDARD_RULES.clean, cases) == list(cases.values())


def test_alternative_rules_preserve_text_between_urls_or_fullwidth_w(apply):
    texts = ["a https://x.example/1 これｗ http://y\t¥¥uff57 http:// z"]
    assert apply(PER_URL_RULES.clean, texts) == ["a  これ \t¥¥uff57 http:// z"]
    assert apply(AS_CODED_RULES.clean, ["これｗ¥¥uff57"]) == ["これｗ"]


def test_folding_normalizes_width_case_and_composition_but_not_kana_type(apply):
    terms = ["ＣＡＴ", "ﾊﾟﾝ", "ハ\u309aン", "ぱん"]
    assert apply(folded, terms) == ["cat", "パン", "パン", "ぱん"]


@pytest.mark.parametrize("words_one_by_one", [0, 100])
@pytest.mark.parametrize(
    "setting", [None, " , ", "ΟΔΟΣ,İ", "夜 星空,C++,a.c,,\\E,𠮷 x y"]
)
def test_keyword_filter_requires_all_words_of_any_phrase(
    apply, monkeypatch, setting, words_one_by_one
):
    monkeypatch.setattr(keywords, "MAX_WORDS_ONE_BY_ONE", words_one_by_one)
    texts = [
        "星空\nの夜",
        "星空",
        "c++",
        "abc",
        "A.C",
        "\\e",
        "y𠮷X",
        "𠮷x",
        "οδος",
        "İ",
        "i",
        "",
        None,
    ]
    [phrases] = apply(keywords.parse_phrases, [setting])
    matched = apply(lambda text: keywords.matches_any(text, phrases), texts)
    assert matched == [plain.is_tracked(text, setting) for text in texts]


def test_keyword_filter_handles_thousands_of_keywords(apply):
    rng = random.Random(1)
    setting = ",".join(
        "".join(rng.choices("アイウエオカキクケコ ", k=6)) + "ン" for _ in range(3000)
    )
    texts = ["".join(rng.choices("アイウエオカキクケコン", k=14)) for _ in range(200)]
    [phrases] = apply(keywords.parse_phrases, [setting])
    matched = apply(lambda text: keywords.matches_any(text, phrases), texts)
    assert matched == [plain.is_tracked(text, setting) for text in texts]
    assert 0 < sum(matched) < len(texts)


@pytest.mark.parametrize(
    ("profile", "kept"),
    [
        ("dictionary", ("星空", "SEA", "𠮷")),
        ("nouns", ("星空", "𠮷", "列車", "a1", "ＡＢ", "ab\n")),
        (
            "nouns_with_english",
            ("星空", "SEA", "𠮷", "列車", "cat", "42", "a1", "ＡＢ", "ab\n"),
        ),
    ],
)
def test_filters_tokens_by_profile(apply, profile, kept):
    tokens = [
        *map(token, ["星空", "SEA", "𠮷", "月", None]),
        token("列車", PROPER_NOUN),
        *(token(surface, NOUN) for surface in ["cat", "42", "a1", "ＡＢ", "ab\n", "é"]),
        token("走る", VERB),
        token("星空部", STOP_WORD),
        token("映画館", "固有名詞"),
        token("名無し", NOUN) | {"features": ["名詞"]},
        None,
    ]
    sql_type = "array<struct<surface string, pos string, features array<string>>>"
    assert apply(
        lambda col: filter_token_surfaces(col, PROFILES[profile]), [tokens], sql_type
    ) == [kept]


def test_message_encoding_round_trips(apply):
    rankings = [[("星空", 12), ("re:re", 7), (" a\n", 10**18 - 1)], []]
    encoded = apply(
        messages.encode_items, rankings, "array<struct<term string, cnt bigint>>"
    )
    assert encoded == [f"星空:12,re:re:7, a\n:{10**18 - 1},", ""]
    assert apply(messages.is_readable, encoded) == [True, True]
    decoded = apply(messages.decode_items, encoded)
    assert [[tuple(item.values()) for item in items] for items in decoded] == rankings


def test_is_readable_rejects_malformed_messages_and_accepts_long_ones(apply):
    assert not any(
        apply(messages.is_readable, ["a:1", ":1,", "a:,", "a:-1,", "a:1,\n", ",", None])
    )
    assert apply(messages.is_readable, ["term:1," * 50_000]) == [True]


def test_timestamp_on_minute_boundary_maps_to_next_tick(apply):
    def next_tick(time):
        return clock.tick_to_timestamp(clock.tick_after(time))

    assert apply(next_tick, [at(1, -1), at(1), at(1, 1)], "timestamp") == [
        at(1),
        at(2),
        at(2),
    ]


def test_hour_and_date_truncation_use_utc_even_before_epoch(apply):
    times = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC), at(13 * 60 + 59)]
    assert apply(clock.utc_date, times, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 7, 1),
    ]
    hours = [datetime(1969, 12, 31, 23, tzinfo=UTC), at(13 * 60)]
    assert apply(clock.hour_start, times, "timestamp") == hours


def test_classifies_scripts_per_character_and_per_run(apply):
    assert apply(script_letters, ["𠮷野のパーﾃｨ K2😀"]) == ["CCHKKKKSLDO"]
    assert apply(script_shape, ["𠮷野のパーﾃｨ K2😀"]) == ["CHKSLDO"]
