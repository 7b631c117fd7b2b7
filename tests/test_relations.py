"""Test term relation jobs that cannot be expressed in SQL against brute-force references."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from hayari.definitions import load_sql_definition
from hayari.operators import cooccurrence, graphs
from hayari.plans import relations, vocabulary
from hayari.workspace import materialize
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.support.tables import analyzed_post, at


def mentions(data_dir: str, sql_name: str) -> list[tuple[int, str]]:
    return collect_rows(
        run_sql(
            data_dir, f"SELECT post_id, term FROM ({load_sql_definition(sql_name)})"
        )
    )


def solve_page_rank(node_sets: list[set]) -> dict:
    """Return each node's degree and PageRank score by solving the linear system directly."""
    weights = Counter(pair for nodes in node_sets for pair in permutations(nodes, 2))
    node_ids = {node: n for n, node in enumerate(sorted({a for a, _ in weights}))}
    matrix = np.zeros((len(node_ids), len(node_ids)))
    for (a, b), weight in weights.items():
        matrix[node_ids[a], node_ids[b]] = weight
    teleport = np.full(len(node_ids), 0.15 / len(node_ids))
    scores = np.linalg.solve(
        np.eye(len(node_ids)) - 0.85 * matrix / matrix.sum(axis=0), teleport
    )
    return {
        node: (np.count_nonzero(matrix[n]), scores[n]) for node, n in node_ids.items()
    }


def test_term_centrality_matches_exact_page_rank(spark, odd_dir):
    terms_by_post = defaultdict(set)
    for post_id, term in mentions(odd_dir, "title_mentions"):
        terms_by_post[post_id].add(term)
    expected = solve_page_rank(list(terms_by_post.values()))
    actual = {
        term: metrics
        for term, *metrics in collect_rows(relations.term_centrality(spark, odd_dir))
    }
    assert actual == {
        term: pytest.approx(metrics, rel=1e-8) for term, metrics in expected.items()
    }


def test_page_rank_works_without_broadcasting_scores(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 0)
    node_sets = [{0, 1, 2}, {2, 3}, {4, 5}]
    rows = [
        (n, len(nodes), 1, node) for n, nodes in enumerate(node_sets) for node in nodes
    ]
    members_df = spark.createDataFrame(
        rows, "set_id long, size long, weight long, node long"
    )
    scores = dict(collect_rows(graphs.page_rank(members_df, tolerance=1e-3)))
    expected = {node: score for node, (_, score) in solve_page_rank(node_sets).items()}
    assert scores == pytest.approx(expected, rel=2e-3)


@pytest.mark.parametrize("job", [relations.related_terms, relations.term_groups])
def test_cooccurrence_is_exact_for_long_and_duplicate_posts(spark, make_tables, job):
    # Synthetic posts: short, long and near-duplicate, with some posted several times.
    rng = random.Random(3)
    terms = [f"語{n}" for n in range(400)]
    term_sets = [rng.sample(terms, rng.choice([1, 2, 3, 3, 5, 8])) for _ in range(150)]
    term_sets += [rng.sample(terms, 90) for _ in range(2)]
    term_sets += [
        [*(f"双{n}" for n in range(size)), *rng.sample(terms, 3)]
        for size in (14, 30, 31)
    ]
    term_sets += rng.choices(term_sets[:40], k=60)
    posts = [analyzed_post(n, at(0), *term_set) for n, term_set in enumerate(term_sets)]
    data_dir = make_tables(analyzed_posts=posts)
    assert (
        assert_matches_sql_definition(job(spark, data_dir), job.__name__, data_dir) > 50
    )


def test_large_near_duplicate_posts_avoid_pair_explosion(spark, monkeypatch):
    pair_counts = []
    original_recurring_pairs = cooccurrence._recurring_pairs

    def spy_recurring_pairs(*args):
        pair_counts.append(original_recurring_pairs(*args).count())
        return original_recurring_pairs(*args)

    monkeypatch.setattr(cooccurrence, "_recurring_pairs", spy_recurring_pairs)
    rows = [(post_id, f"語{post_id + n}") for post_id in range(3) for n in range(2000)]
    term_sets = cooccurrence.TermSets(spark.createDataFrame(rows, ["post_id", "term"]))
    degree_histogram = Counter(
        row.partners for row in term_sets.partner_counts().collect()
    )
    assert degree_histogram == {2001: 1998, 2000: 2, 1999: 2}
    assert term_sets.closest_pairs(10).count() == 20_020
    assert max(pair_counts) < 100


def test_hot_term_triggers_adaptive_skew_join(spark, monkeypatch):
    skew_session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionFactor": 2,
        "adaptive.coalescePartitions.enabled": False,
    }.items():
        skew_session.conf.set(f"spark.sql.{name}", value)
    captured_dfs = []
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    term_expr = "explode(array('hot', string(id))) as term"
    cooccurrence.TermSets(
        skew_session.range(20_000).selectExpr("id as post_id", term_expr)
    )
    captured_dfs[-1].collect()
    assert "skew=true" in get_physical_plan(captured_dfs[-1])


def test_follow_links_resolves_to_terminal_node_or_smallest_node_in_cycle(spark):
    rng = random.Random(5)
    links = {f"n{n:03}": f"n{rng.randrange(210):03}" for n in range(200)}
    links |= {f"chain{n:03}": f"chain{n + 1:03}" for n in range(256)}
    links |= {f"a{n:02}": f"a{n + 1:02}" for n in range(40)} | {
        "a40": "a23",
        "x": "y",
        "y": "x",
    }

    def resolve(node):
        path = []
        while node in links and node not in path:
            path.append(node)
            node = links[node]
        return (
            (min(path[path.index(node) :]), None) if node in path else (node, len(path))
        )

    result = graphs.follow_links(
        spark.createDataFrame(list(links.items()), ["source", "target"])
    )
    assert_same_rows(result, [(node, *resolve(node)) for node in links])


def test_connected_components_finds_long_path_star_and_pair(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 140)),
        (201, 200),
    ]
    members = defaultdict(set)
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    )
    for node, label in collect_rows(components_df):
        members[label].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(61)),
        set(range(100, 140)),
        {200, 201},
    ]


def test_spelling_variants_share_normalized_form(spark, odd_dir):
    spellings_by_form = defaultdict(Counter)
    for _, term in mentions(odd_dir, "noun_mentions"):
        spellings_by_form[unicodedata.normalize("NFKC", term).lower()][term] += 1
    assert spellings_by_form["cat"].keys() == {"cat", "Cat", "ＣＡＴ"}
    expected = [
        (term, form, count, spellings.total(), plain.top(spellings, 1)[0][0])
        for form, spellings in spellings_by_form.items()
        for term, count in spellings.items()
        if len(spellings) > 1
    ]
    assert_same_rows(vocabulary.spelling_variants(spark, odd_dir), expected)
