import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from hayari.llm import block_max_wand, query_batch
from hayari.llm import search as searching
from hayari.llm.block_max_wand import Bm25, QueryBatch, TopK
from hayari.llm.inverted_index import Shard, build_index, build_shard
from hayari.llm.queries import related_documents
from hayari.llm.search import search
from tests.llm.corpora import (
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
)
from tests.support.compare import collect_rows

SEPARATORS = r"[\x00-/:-@\[-`{-~\x80-\xbf\u2000-\u203f\u3000-\u303f]+"


def count_tokens(text: str | None) -> Counter:
    return Counter(filter(None, re.split(SEPARATORS, (text or "").lower())))


def brute_force_search(rows: list[dict], queries: list[dict], k: int) -> list[tuple]:
    docs = {row["doc_id"]: count_tokens(row["text"]) for row in rows}
    doc_freqs = Counter(term for terms in docs.values() for term in terms)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_length = sum(terms.total() for terms in docs.values()) / len(docs)
    length_norms = {
        n: 1.2 * (0.25 + 0.75 * terms.total() / avg_length) for n, terms in docs.items()
    }
    expected = []
    for query in queries:
        query_tf = count_tokens(query["text"])
        scores = {
            n: round(
                sum(
                    query_tf[t] * idf[t] * tf[t] * 2.2 / (tf[t] + length_norms[n])
                    for t in common
                ),
                6,
            )
            for n, tf in docs.items()
            if (common := query_tf.keys() & tf.keys())
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        expected += [
            (query["doc_id"], rank, n, pytest.approx(scores[n]))
            for rank, n in enumerate(top_ids, 1)
        ]
    return sorted(expected, key=lambda row: row[:2])


def generate_zipf_texts(rng: random.Random, count: int, max_words: int) -> list[str]:
    """Generate texts in three synthetic languages with Zipf-like word frequencies."""
    return [
        " ".join(f"{language}{int(rng.paretovariate(0.6))}" for _ in range(size))
        for language in rng.choices("abc", k=count)
        for size in [rng.randint(1, max_words)]
    ]


def test_full_document_queries_match_brute_force(spark, corpus_dir, documents):
    queries = [row for row in documents if row["doc_id"] % 20 == 0]
    actual = sorted(collect_rows(related_documents(spark, corpus_dir)))
    assert actual == brute_force_search(documents, queries, 10)


def test_many_shards_and_passes_merge_exactly_and_break_ties_by_id(spark):
    rng = random.Random(1)
    rows = make_documents(
        [*generate_zipf_texts(rng, 400, 40), *["Tied, Ünïcode—text"] * 30, None, "..."]
    )
    query_rows = make_documents(
        [*generate_zipf_texts(rng, 130, 40), "tied ÜNÏCODE", "unheard", None, ""]
    )
    index = build_index(create_noisy_documents_df(spark, rows), shard_bytes=3000)
    queries = create_noisy_documents_df(spark, query_rows).withColumnRenamed(
        "doc_id", "query_id"
    )
    result = search(index, queries, k=5, shard_bytes=2000)
    passes = {file.split("/")[-2] for file in result.inputFiles()}
    assert index.shards.count() > 6 and len(passes) > 1
    assert sorted(collect_rows(result)) == brute_force_search(rows, query_rows, 5)


def test_most_blocks_are_skipped_without_changing_the_result():
    rng = random.Random(2)
    texts = generate_zipf_texts(rng, 4000, 60)
    query_texts = generate_zipf_texts(rng, 40, 4)
    shard, queries = (
        Shard.of_row(build_shard(np.arange(len(corpus)), pa.array(corpus)), 0)
        for corpus in (texts, query_texts)
    )
    doc_freqs = dict(zip(shard.terms.to_pylist(), shard.list_sizes))
    query_doc_freqs = np.array(
        [doc_freqs.get(term, 0) for term in queries.terms.to_pylist()]
    )
    batch = QueryBatch.of(
        [queries],
        np.log1p((len(texts) - query_doc_freqs + 0.5) / (query_doc_freqs + 0.5)),
    )
    top_k = TopK(batch, Bm25(shard.lengths.mean()), k=3)
    top_k.search(shard)
    query_indices, doc_ids, _ = top_k.results()
    expected = brute_force_search(make_documents(texts), make_documents(query_texts), 3)
    assert sorted(zip(queries.doc_ids[query_indices], doc_ids)) == sorted(
        row[::2] for row in expected
    )
    assert top_k.blocks_skipped > 3 * top_k.blocks_read


def run_sharded_search(
    texts: list[str], query_texts: list[str], k: int, per_shard: int
) -> TopK:
    """Search all `texts` as a single task, with documents and queries in shards of `per_shard`."""
    shards, queries = (
        [
            Shard.of_row(
                build_shard(np.array(ids), pa.array([corpus[n] for n in ids])), 0
            )
            for ids in batched(range(len(corpus)), per_shard)
        ]
        for corpus in (texts, query_texts)
    )
    doc_freqs = Counter(term for text in texts for term in count_tokens(text))
    query_doc_freqs = np.array(
        [doc_freqs[term] for shard in queries for term in shard.terms.to_pylist()]
    )
    batch = QueryBatch.of(
        queries,
        np.log1p((len(texts) - query_doc_freqs + 0.5) / (query_doc_freqs + 0.5)),
    )
    top_k = TopK(
        batch, Bm25(sum(count_tokens(text).total() for text in texts) / len(texts)), k
    )
    for shard in reversed(shards):
        top_k.search(shard)
    return top_k


def assert_matches_brute_force(
    top_k: TopK, texts: list[str], query_texts: list[str]
) -> None:
    query_indices, doc_ids, scores = top_k.results()
    actual = sorted(
        zip(top_k.queries.query_ids[query_indices], doc_ids, scores),
        key=lambda row: row[0],
    )
    assert actual == [
        (query_id, n, pytest.approx(score.expected, abs=1e-9))
        for query_id, _, n, score in brute_force_search(
            make_documents(texts), make_documents(query_texts), top_k.k
        )
    ]


def test_prunes_most_candidates_and_scores_match_to_six_decimals():
    texts = generate_zipf_texts(random.Random(3), 2000, 300)
    top_k = run_sharded_search(texts, texts[::20], k=5, per_shard=1000)
    assert_matches_brute_force(top_k, texts, texts[::20])
    assert top_k.scores_completed < 0.03 * 2000 * 100


@pytest.mark.parametrize("steps", [0, 4, 10**6])
@pytest.mark.parametrize("k", [1, 7, 900])
def test_results_are_independent_of_query_batch_layout(monkeypatch, steps, k):
    monkeypatch.setattr(query_batch, "GROUP", 16)
    monkeypatch.setattr(query_batch, "STEPS_PER_ADDITION", steps)
    monkeypatch.setattr(block_max_wand, "PIVOTS_AT_ONCE", 500)
    monkeypatch.setattr(block_max_wand, "ASKERS_AT_ONCE", 100)
    rng = random.Random(4)
    texts = [*generate_zipf_texts(rng, 400, 60), *["a1 b1 twin"] * 50, *[""] * 120]
    query_texts = [
        *generate_zipf_texts(rng, 70, 60),
        "twin a1",
        "",
        "unheard",
        "a2 " * 700,
    ]
    assert_matches_brute_force(
        run_sharded_search(texts, query_texts, k, per_shard=60), texts, query_texts
    )


def test_empty_queries_return_no_results():
    assert_matches_brute_force(
        run_sharded_search(["one", ""], ["", "..."], k=3, per_shard=1),
        ["one", ""],
        ["", "..."],
    )


def test_merge_input_does_not_grow_with_index_partition_count(spark, monkeypatch):
    merge, list_counts = searching._merge_lists, []
    monkeypatch.setattr(
        searching,
        "_merge_lists",
        lambda rows, k: list_counts.append(rows.count()) or merge(rows, k),
    )
    cores = spark.sparkContext.defaultParallelism
    rows = make_documents([f"common word{n}" for n in range(20 * cores)])
    index = build_index(create_documents_df(spark, rows), shard_bytes=20)
    index = replace(index, shards=index.shards.repartition(4 * cores))
    result = search(
        index,
        create_documents_df(spark, rows[:5]).withColumnRenamed("doc_id", "query_id"),
        k=2,
    )
    assert sorted(collect_rows(result)) == brute_force_search(rows, rows[:5], 2)
    assert sum(list_counts) <= 5 * cores
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != "1"
