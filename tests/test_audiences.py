"""Test that audience matching is exact and does not shuffle a row per member-audience pair."""

import math
import random
from collections import Counter, defaultdict

import pytest

from hayari.learning import audiences
from hayari.learning.audiences import AudienceModel
from tests.support.compare import collect_rows


def brute_force_fits(interactions: list[tuple], preferences: list) -> list[tuple]:
    terms_by_member = defaultdict(list)
    log_lifts = defaultdict(dict)
    totals = Counter()
    for member, term in interactions:
        terms_by_member[member].append(term)
    for row in preferences:
        log_lifts[row.anchor][row.term] = math.floor(
            10**6 * math.log(row.liking / row.prior)
        )
        totals[row.anchor] += row.shared
    penalties = {
        anchor: math.floor(10**6 * math.log(1 + n / 100))
        for anchor, n in totals.items()
    }
    fits = []
    for member, terms in sorted(terms_by_member.items()):
        losses = [
            (
                len(terms) * penalties[anchor]
                - sum(weights.get(term, 0) for term in terms),
                anchor,
            )
            for anchor, weights in log_lifts.items()
            if weights.keys() & terms
        ]
        loss, anchor = min(losses, default=(None, None))
        fits.append((member, len(terms), anchor, -loss / 10**6 if losses else None))
    return fits


def count_shuffled_rows(spark) -> int:
    """Sum the shuffle write records of all recent stages in the `fitting` job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("fitting"))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


@pytest.mark.parametrize("limit", [50, 10**6])
def test_best_fits_match_brute_force_for_any_block_size(spark, monkeypatch, limit):
    for name in ("USES_PER_SLICE", "TASTES_PER_PAGE", "CELLS_AT_ONCE"):
        monkeypatch.setattr(audiences, name, limit)
    rng = random.Random(1)
    words = [f"語{n}" for n in range(40)]
    rows = [
        (n, term) for n in range(200) for term in rng.sample(words, rng.randint(1, 6))
    ]
    rows += [
        (-1, "孤独"),
        (-2, "双子乙"),
        (-2, "双子甲"),
        *((-3, term) for term in words),
    ]
    anchors = [*words[:8], words[0], "双子甲", "双子乙"]
    model = AudienceModel(
        spark.createDataFrame(rows, "member long, term string"), anchors
    )
    assert sorted(collect_rows(model.best_fits())) == brute_force_fits(
        rows, model.tastes.collect()
    )


def test_hot_term_does_not_shuffle_every_member_audience_pair(spark):
    interactions = spark.range(3000).selectExpr(
        "id as member", "explode(array('人気', concat('題', id % 150))) as term"
    )
    model = AudienceModel(interactions, [f"題{n}" for n in range(150)])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "fitting")
    try:
        fits = model.best_fits().collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {row.member: row.anchor for row in fits} == {
        n: f"題{n % 150}" for n in range(3000)
    }
    assert 0 < count_shuffled_rows(spark) < 4 * 6000
