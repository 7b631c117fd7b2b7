import random
from itertools import combinations

import numpy as np
import pytest

from hayari.llm import near_dedup
from hayari.llm.near_dedup import SimilarityConfig, find_near_duplicates
from hayari.llm.queries import near_copies
from hayari.llm.set_sketch import SetSketch
from tests.llm.corpora import (
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows

SKETCH = SetSketch()


def brute_force_components(rows: list[dict]) -> list[tuple]:
    shingles = {}
    for row in rows:
        tokens = (row["text"] or "").encode().lower().split()
        starts = range(max(len(tokens) - 4, 1)) if tokens else []
        shingles[row["doc_id"]] = {tuple(tokens[start : start + 5]) for start in starts}
    labels = {n: n for n in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            new_label, old_label = sorted([labels[a], labels[b]])
            labels = {
                n: new_label if label == old_label else label
                for n, label in labels.items()
            }
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in shingles]


def random_set(rng, size: int) -> np.ndarray:
    return rng.integers(2**64, size=size, dtype=np.uint64)


def test_components_match_brute_force(spark, corpus_dir, documents):
    assert_same_rows(near_copies(spark, corpus_dir), brute_force_components(documents))


def test_similarity_threshold_is_exact_with_edge_case_rows(spark):
    rng = random.Random(1)
    first, second = words(rng, 104), words(rng, 104)
    texts = [" ".join(tokens) for tokens in (first, first[:79], second, second[:78])]
    rows = make_documents(
        [
            *texts,
            "Too  short",
            "too short",
            "too short too",
            "ÄB",
            "äb",
            None,
            None,
            " ",
        ]
    )
    expected = brute_force_components(rows)
    assert [row[2] for row in expected] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11]
    assert_same_rows(
        find_near_duplicates(create_noisy_documents_df(spark, rows)), expected
    )


def test_tiling_large_buckets_preserves_all_edges(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 16)
    rng = random.Random(2)
    # Build texts from a few shared passages and use coarse LSH bands so that every bucket is large.
    # Most edges then connect two non-pivot documents.
    passages = [generate_text(rng, 40) for _ in range(14)]
    texts = [" ".join(sorted(rng.sample(passages, 9))) for _ in range(70)]
    coarse_config = SimilarityConfig(bands=12, band_registers=1)
    rows, tile_edges = make_documents(texts), []
    links_in_tiles = near_dedup._links_in_tiles

    def links_in_tiles_spy(*args):
        tile_edges.extend(links_in_tiles(*args).collect())
        return spark.createDataFrame(tile_edges, "a long, b long")

    monkeypatch.setattr(near_dedup, "_links_in_tiles", links_in_tiles_spy)
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows), coarse_config),
        brute_force_components(rows),
    )
    assert len(set(tile_edges)) > 10


def test_near_duplicates_and_shared_boilerplate_do_not_require_tiling(
    spark, monkeypatch
):
    monkeypatch.delattr(near_dedup, "_links_in_tiles")
    rng = random.Random(3)
    boilerplate = generate_text(rng, 60)
    original = generate_text(rng, 80)
    texts = [f"{boilerplate} {generate_text(rng, 30)}" for _ in range(300)]
    texts += [f"{original} {generate_text(rng, 1)}" for _ in range(300)]
    result = find_near_duplicates(
        create_documents_df(spark, make_documents(texts))
    ).select("doc_id", "component_id")
    assert_same_rows(result, [(n, min(n, 300)) for n in range(600)])


@pytest.mark.parametrize("size", [0, 1, 7, 50_000])
def test_merged_sketches_equal_sketch_of_union_regardless_of_batch(size):
    rng = np.random.default_rng(size)
    left = random_set(rng, size)
    right = random_set(rng, 30)
    sketches = SKETCH.of_sets([left, random_set(rng, 999), right])
    [union_sketch] = SKETCH.of_sets([np.concatenate([right, left, right])])
    assert (SKETCH.union(sketches[0], sketches[2]) == union_sketch).all()


@pytest.mark.parametrize(
    ("common", "left", "right"), [(3, 1, 0), (300, 50, 50), (100, 20, 280)]
)
def test_collision_rate_and_estimate_match_jaccard_similarity(common, left, right):
    rng, num_pairs = np.random.default_rng(4), 300
    shared_sets = [random_set(rng, common) for _ in range(num_pairs)]
    left_sketches, right_sketches = (
        SKETCH.of_sets(
            [np.concatenate([shared, random_set(rng, size)]) for shared in shared_sets]
        )
        for size in (left, right)
    )
    similarity = common / (common + left + right)
    band_matches = (
        (left_sketches == right_sketches).reshape(num_pairs, -1, 4).all(axis=2)
    )
    assert band_matches.mean() == pytest.approx(similarity**4, abs=0.015)
    likelihood = SKETCH.compare(
        left_sketches,
        right_sketches,
        *(np.full(num_pairs, common + n) for n in (left, right)),
    )
    assert likelihood.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert set(likelihood.may_reach(0.75, risk=1e-7)) == {similarity >= 0.75}
