import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hayari.llm.bin_evolution import BinPacking
from hayari.llm.packing import (
    EvolutionConfig,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from hayari.llm.queries import packed_pieces
from hayari.llm.token_ids import TextEncoder, WordEncoder, get_encoder
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r.,'sZ1é日😀<\xa0\u2028\u3000\x85\x1c",
    "<|endoftext|>",
    " the",
    "\n\n",
    "'ll",
]
ENCODERS = {"byte_bpe_50k.json": WordEncoder, "word_bpe_49k.json": TextEncoder}


def definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=ENCODERS)
def both_encoders(request):
    encoder = get_encoder(definition(request.param))
    assert isinstance(encoder, ENCODERS[request.param])
    return encoder, Tokenizer.from_str(definition(request.param))


def get_sequence_lengths(packed) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    placements = collect_rows(packed.select(["sequence_id", "offset", "length"]))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def generate_triplet_lengths(rng: random.Random, bins: int) -> list[int]:
    """Generate `bins` length triplets that each sum to 100, a hard case for greedy packing."""
    pairs = [(rng.randint(38, 49), rng.randint(25, 26)) for _ in range(bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 100 - first - second)
    ]


@pytest.mark.parametrize("count", [0, 20_000])
def test_encoders_match_reference_tokenizer(both_encoders, count):
    encoder, tokenizer = both_encoders
    rng = random.Random(1)
    texts = [""] * 9 + ["".join(rng.choices(FRAGMENTS, k=n % 13)) for n in range(count)]
    encoded = encoder.encode([pa.array(batch) for batch in batched(texts, 7)])
    actual = [
        part.tolist()
        for ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoders_handle_very_long_whitespace_run(both_encoders):
    encoder, tokenizer = both_encoders
    text = "\n" * 1_100_000 + "end"
    [(ids, _)] = encoder.encode([pa.array([text])])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once_into_nearly_full_sequences(
    spark, corpus_dir, documents, ids_of
):
    expected = []
    for row in documents:
        ids = np.array(ids_of(row["text"]), "<u4")
        for piece, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = packed_pieces(spark, corpus_dir).toArrow()
    assert_same_rows(packed.drop(["sequence_id", "offset"]), expected)
    sequence_lengths = get_sequence_lengths(packed)
    lower_bound = BinPacking(packed["length"].to_numpy(), 1024).fewest_bins()
    assert (
        max(sequence_lengths) <= 1024
        and lower_bound <= len(sequence_lengths) <= lower_bound + 1
    )


def test_sequences_contain_token_ids_of_all_rows_including_duplicates(spark, ids_of):
    rng = random.Random(1)
    rows = make_documents(
        [None, "", *(generate_text(rng, rng.randrange(6)) for _ in range(40))]
    )
    rows += [*rows[:9], {"doc_id": None, "text": "nameless"}]
    pieces = tokenize_and_split(
        with_conflicting_columns(create_documents_df(spark, rows)), capacity=32
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 as key", "2 as rank", "3 as offset"), capacity=32
    )
    actual = Counter()
    for _, ids, doc_ids, offsets in collect_rows(assemble_sequences(packed)):
        parts = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        actual.update((doc_id, *part.tolist()) for doc_id, part in zip(doc_ids, parts))
    assert actual == Counter((row["doc_id"], *ids_of(row["text"])) for row in rows)


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(random.Random(2), bins=60)
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    config = EvolutionConfig(pool_pieces=100, generations=200)
    first, second = (
        pack_pieces(pieces.repartition(n), 100, config).toArrow() for n in (1, 5)
    )
    assert_same_rows(first, collect_rows(second))
    greedy_bins = (
        BinPacking(np.array(lengths), 100)
        .founder(np.random.default_rng(), noise=0)
        .max()
        + 1
    )
    assert (
        max(get_sequence_lengths(first)) <= 100
        and len(get_sequence_lengths(first)) <= 63 < greedy_bins
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, 8)], ["doc_id", "piece", "length"]
            ),
            8,
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_offspring_pack_all_items_within_capacity_and_respect_lower_bound(
    lengths, seed
):
    problem = BinPacking(np.array(lengths), 20)
    rng = np.random.default_rng(seed)
    child = problem.cross(
        problem.founder(rng, noise=9), problem.founder(rng, noise=0), rng
    )
    for packing in (child, problem.mutate(child, rng)):
        bin_loads = problem.fills(packing)
        assert (
            bin_loads.sum() == sum(lengths)
            and 0 < bin_loads.min() <= bin_loads.max() <= 20
        )
        assert -(-sum(lengths) // 20) <= problem.fewest_bins() <= len(bin_loads)
