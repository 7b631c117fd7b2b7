"""Evaluate models on held-out posts and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate
from statistics import mean

import pytest
from pyspark.sql.functions import pmod, when, xxhash64

from hayari.learning import anchors
from hayari.learning.aliases import predict_titles, suggest_aliases
from hayari.learning.boundaries import learn_word_boundaries
from hayari.learning.forecast import forecast_term_counts
from hayari.learning.recommender import recommend_terms
from hayari.learning.tagger import learn_noun_tagger
from hayari.learning.themes import discover_topics
from hayari.operators.aliases import resolve_alias_links
from hayari.operators.terms import title_occurrences
from hayari.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    NOUN,
    PROPER_NOUN,
    TERM,
    VERB,
    analyzed_post,
    at,
    read_rows,
    token,
)

HOUR = timedelta(hours=1)


def hour_of(row: dict):
    return row["received_at"].replace(minute=0, second=0, microsecond=0)


def split(data_dir) -> tuple[list[dict], list[dict]]:
    """Split analyzed posts into training rows and held-out rows (the last 24 hours)."""
    rows = read_rows(data_dir, "analyzed_posts")
    cutoff = max(map(hour_of, rows)) - 23 * HOUR
    return [r for r in rows if hour_of(r) < cutoff], [
        r for r in rows if hour_of(r) >= cutoff
    ]


def words(row: dict) -> list[str]:
    return [tok["surface"] for tok in row["tokens"] or [] if tok and tok["surface"]]


def titles(row: dict) -> list[str]:
    custom_nouns = (
        tok["surface"] for tok in row["tokens"] or [] if tok and tok["pos"] == TERM
    )
    return list(filter(plain.is_long, custom_nouns))


def test_tagger_classifies_unseen_words_without_label_leakage(
    spark, odd_dir, make_tables
):
    training, held_out = split(odd_dir)
    result = learn_noun_tagger(spark, odd_dir).toArrow()
    examples = {
        (
            row["post_id"],
            row["received_at"],
            position,
            tok["surface"],
            plain.is_noun_term(**tok),
        )
        for row in held_out
        for position, tok in enumerate(row["tokens"] or [])
        if tok and plain.is_long(tok["surface"])
    }
    assert_same_rows(result.drop("predicted"), list(examples))
    tagged = [row[3:] for row in collect_rows(result)]
    assert mean(actual == pred for _, actual, pred in tagged) >= 0.9
    vocab = {word for row in training for word in words(row)}
    for label in (True, False):
        oov_preds = [
            pred
            for word, actual, pred in tagged
            if word not in vocab and actual == label
        ]
        assert mean(pred == label for pred in oov_preds) >= 0.75

    all_verbs = [
        row
        | {
            "tokens": [
                tok and token(tok["surface"], VERB) for tok in row["tokens"] or []
            ]
        }
        for row in held_out
    ]
    masked_result = learn_noun_tagger(
        spark, make_tables(analyzed_posts=training + all_verbs)
    )
    assert_same_rows(
        masked_result.drop("is_noun"), collect_rows(result.drop("is_noun"))
    )


def test_segmenter_predicts_word_boundaries_without_label_leakage(
    spark, odd_dir, make_tables
):
    training, held_out = split(odd_dir)
    result = collect_rows(learn_word_boundaries(spark, odd_dir))
    segments = defaultdict(list)
    for post_id, time, position, segment in sorted(result):
        assert segment and position == len(segments[post_id, time])
        segments[post_id, time].append(segment)
    expected = {
        (row["post_id"], row["received_at"]): words(row)
        for row in held_out
        if words(row)
    }
    assert segments.keys() == expected.keys()
    assert all("".join(segments[key]) == "".join(expected[key]) for key in expected)
    predicted, actual = (
        {
            (key, end)
            for key, parts in by_post.items()
            for end in accumulate(map(len, parts[:-1]))
        }
        for by_post in (segments, expected)
    )
    assert 2 * len(predicted & actual) / (len(predicted) + len(actual)) >= 0.9

    unsegmented = [row | {"tokens": [token("".join(words(row)))]} for row in held_out]
    masked_result = learn_word_boundaries(
        spark, make_tables(analyzed_posts=training + unsegmented)
    )
    assert_same_rows(masked_result, result)


def test_models_handle_single_class_or_empty_training_set(spark, make_tables):
    posts = [
        analyzed_post(1, at(0), "星空"),
        analyzed_post(2, at(24 * 60), token("走る", VERB), "海"),
    ]
    data_dir = make_tables(analyzed_posts=posts)
    assert collect_rows(learn_noun_tagger(spark, data_dir)) == [
        (2, at(24 * 60), 0, "走る", False, True)
    ]
    untrained_result = learn_word_boundaries(spark, data_dir, held_out_hours=25)
    assert_same_rows(untrained_result.select("piece"), [("星空",), ("走る海",)])


def test_forecasts_beat_historical_mean_without_lookahead(
    spark, data_root, make_tables
):
    training, held_out = split(data_root / "sf0.01")
    result = collect_rows(forecast_term_counts(spark, str(data_root / "sf0.01")))
    totals = Counter(term for row in training for term in titles(row))
    actual = Counter((term, hour_of(row)) for row in held_out for term in titles(row))
    hours = [max(map(hour_of, held_out)) - n * HOUR for n in reversed(range(24))]
    expected = [(term, hour, actual[term, hour]) for term in totals for hour in hours]
    assert sorted(row[:3] for row in result) == sorted(expected)

    def poisson_loss(forecasts):
        return sum(
            rate - row[2] * math.log(rate) for row, rate in zip(result, forecasts)
        )

    training_hours = (hours[0] - min(map(hour_of, training))) / HOUR
    assert poisson_loss(row[3] for row in result) < poisson_loss(
        totals[row[0]] / training_hours for row in result
    )

    # A synthetic spike in one hour must only affect forecasts for later hours.
    spike = [analyzed_post(n, hours[10], *totals) for n in range(20)]
    with_spike = forecast_term_counts(
        spark, make_tables(analyzed_posts=training + held_out + spike)
    )
    before, after = (
        {row[:2]: row[3] for row in rows if row[1] <= hours[10]}
        for rows in (result, collect_rows(with_spike))
    )
    assert after == pytest.approx(before)


def test_recommendations_exclude_used_terms_and_beat_popularity_baseline(
    spark, data_root
):
    used = defaultdict(set)
    held_out_terms = defaultdict(set)
    recommended = defaultdict(list)
    for rows, terms_by_author in zip(
        split(data_root / "sf0.1"), (used, held_out_terms)
    ):
        for row in rows:
            if row["user_id"] is not None and titles(row):
                terms_by_author[row["user_id"]].update(titles(row))
    for author, rank, term in sorted(
        collect_rows(recommend_terms(spark, str(data_root / "sf0.1")))
    ):
        recommended[author].append(term)
        assert rank == len(recommended[author])
    assert recommended.keys() == used.keys()
    assert all(len(set(recommended[author]) - used[author]) == 10 for author in used)

    popular = plain.top(Counter(term for terms in used.values() for term in terms), 200)
    baseline = {
        author: [t for t, _ in popular if t not in used[author]][:10] for author in used
    }
    hits, baseline_hits = (
        sum(not held_out_terms[author].isdisjoint(rankings[author]) for author in used)
        for rankings in (recommended, baseline)
    )
    assert hits >= 1.05 * baseline_hits


def test_recommends_all_unused_terms_when_few_remain(spark, make_tables):
    posts = [
        analyzed_post(1, at(0), "星空", "海風", "列車"),
        analyzed_post(2, at(0), "星空"),
        analyzed_post(3, at(0), "匿名", user_id=None),
        analyzed_post(4, at(24 * 60), "未来"),
    ]
    result = recommend_terms(spark, make_tables(analyzed_posts=posts))
    assert_same_rows(result.drop("rank"), [(2, "海風"), (2, "列車")])


def test_recovers_held_out_aliases(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    links = resolve_alias_links(read_table(spark, data_dir, "aliases"))
    is_held_out = pmod(xxhash64("alias"), 5) == 0
    mentions = title_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    # Map the titles of held-out aliases to themselves so they remain candidates.
    training = links.withColumn(
        "alias", when(is_held_out, links.title).otherwise(links["alias"])
    )
    preds = predict_titles(mentions, training).filter("probability >= 0.5")
    labels = dict(collect_rows(links.filter(is_held_out)))
    is_correct = [
        labels[name] == title
        for name, title, *_ in collect_rows(preds)
        if name in labels
    ]
    assert len(is_correct) >= 20 and mean(is_correct) >= 0.8


def test_suggests_new_spelling_and_excludes_existing_aliases(
    spark, data_root, make_tables
):
    source_dir = data_root / "sf0.001"
    aliases = [
        *read_rows(source_dir, "aliases"),
        {"alias": "ホシゾラレッシャ", "title": "星空列車"},
    ]
    half_width_post = analyzed_post(1, at(0), token("ﾎｼｿﾞﾗﾚｯｼｬ", PROPER_NOUN))
    posts = [*read_rows(source_dir, "analyzed_posts"), half_width_post]
    result = suggest_aliases(spark, make_tables(aliases=aliases, analyzed_posts=posts))
    suggested = dict(collect_rows(result.select("spelling", "title")))
    assert suggested["ﾎｼｿﾞﾗﾚｯｼｬ"] == "星空列車"
    existing_aliases = {
        row["alias"] for row in aliases if row["title"] not in (None, row["alias"])
    }
    assert existing_aliases.isdisjoint(suggested)


def test_synthetic_topics_are_recovered_and_rank_first_in_their_hours(
    spark, make_tables
):
    # Synthetic posts on three topics, each dominating one hour.
    rng, topics = random.Random(2), "海山空"
    posts = [
        analyzed_post(
            n,
            at(60 * hour),
            *(token(f"{topic}{word_id}", NOUN) for word_id in word_ids),
        )
        for hour, dominant in enumerate(topics)
        for n, topic in enumerate(dominant * 90 + topics * 10, 1000 * hour)
        for word_ids in [rng.sample(range(12), 4)]
    ]
    edge_cases = [
        analyzed_post(-1, at(0), tokens=None),
        analyzed_post(-2, at(0), None, token("走る", VERB)),
    ]
    result = collect_rows(
        discover_topics(spark, make_tables(analyzed_posts=posts + edge_cases), themes=3)
    )
    top_topics = [
        (hour, {term[0] for term in terms.split()}, count, share)
        for hour, rank, _, terms, count, share in sorted(result)
        if rank == 1
    ]
    assert top_topics == [
        (at(60 * n), {topic}, 100, 100 / 120) for n, topic in enumerate(topics)
    ]


def generate_themed_posts(
    rng: random.Random, hour: int, nouns: list[str], count: int
) -> list[dict]:
    """Generate synthetic posts for one hour, each with four terms sampled from `nouns`."""
    return [
        analyzed_post(n, at(60 * hour), *rng.sample(nouns, 4)) for n in range(count)
    ]


def test_rare_noun_topic_ranks_first_in_its_hour_despite_noise(spark, make_tables):
    rng = random.Random(3)
    noise_posts = generate_themed_posts(rng, 0, [f"雑{n}" for n in range(70)], 4000)
    topic_posts = generate_themed_posts(rng, 1, [f"海{n}" for n in range(12)], 300)
    result = discover_topics(
        spark, make_tables(analyzed_posts=noise_posts + topic_posts)
    )
    [(_, _, _, terms, count, _)] = (
        row for row in collect_rows(result) if row[0] == at(60)
    )
    assert {term[0] for term in terms.split()} == {"海"} and count == 300


def test_discovers_100_topics_when_requested(spark, make_tables, monkeypatch):
    monkeypatch.setattr(anchors, "TERMS_PER_PAGE", 300)
    rng = random.Random(4)
    topics = [[f"題{topic}-{n}" for n in range(8)] for topic in range(110)]
    posts = [
        post for nouns in topics for post in generate_themed_posts(rng, 0, nouns, 30)
    ]
    result = discover_topics(spark, make_tables(analyzed_posts=posts), themes=100)
    assert (
        len({row.theme.split("-")[0] for row in result.collect()})
        == result.count()
        == 100
    )


def test_recommends_niche_terms_first_for_small_audience(spark, make_tables):
    rng = random.Random(5)
    mainstream = generate_themed_posts(rng, 0, [f"人気{n}" for n in range(50)], 1500)
    niche = generate_themed_posts(rng, 0, [f"同好{n}" for n in range(10)], 40)
    niche = [post | {"user_id": -1 - n} for n, post in enumerate(niche)]
    data_dir = make_tables(
        analyzed_posts=[*mainstream, *niche, analyzed_post(0, at(24 * 60))]
    )
    recommended = recommend_terms(spark, data_dir).filter("user_id < 0").collect()
    assert len(recommended) == 10 * len(niche)
    assert all(row.term.startswith("同好") == (row.rank <= 6) for row in recommended)
