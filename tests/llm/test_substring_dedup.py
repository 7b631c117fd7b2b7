import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hayari.llm.anchors import AnchorConfig
from hayari.llm.corpus import select_texts
from hayari.llm.queries import repeated_passages
from hayari.llm.substring_dedup import SortSettings, plan_partitioning, remove_repeats
from hayari.llm.suffix_runs import decode_run, encode_run, merge_runs, build_sorted_run
from tests.llm.corpora import (
    create_noisy_documents_df,
    create_documents_df,
    make_documents,
    generate_text,
)
from tests.support.compare import assert_same_rows

BYTES = st.text("ab\x00", max_size=40).map(str.encode)
ENTRIES = st.lists(
    st.tuples(BYTES, BYTES, st.integers(-9, 9), st.integers(0, 9)), max_size=12
)
PASSAGES = [
    "abcdefghijklmnopqrstuvw",
    "aaaaaaaaaaa",
    "abcabcabc",
    "x",
    "y",
    "0123456789ABCD",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PASSAGES), max_size=8).map("".join), max_size=6
)


def mark_repeated_bytes(texts: dict[int, bytes], length: int) -> dict[int, bytearray]:
    """Count all windows and return a mask per text, set to 1 for bytes in a repeated window."""
    starts = {n: range(len(text) - length + 1) for n, text in texts.items()}
    digest = xxhash.xxh3_128_intdigest
    window_counts = Counter(
        digest(texts[n][pos : pos + length]) for n in texts for pos in starts[n]
    )
    masks = {n: bytearray(len(text)) for n, text in texts.items()}
    for n, text in texts.items():
        for pos in starts[n]:
            if window_counts[digest(text[pos : pos + length])] > 1:
                masks[n][pos : pos + length] = b"\1" * length
    return masks


def reference_substring_dedup(rows: list[dict], length: int) -> list[tuple]:
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    return [
        (
            n,
            len(mask),
            [match.span() for match in re.finditer(b"\1+", mask)],
            bytes(byte for byte, is_repeated in zip(texts[n], mask) if not is_repeated),
        )
        for n, mask in mark_repeated_bytes(texts, length).items()
    ]


def crowd(rng: random.Random, count: int) -> list[str]:
    """Generate texts with random padding around a shared passage just below the minimum length."""
    passage = generate_text(rng, 99)[:90]

    def generate_padding() -> str:
        return "".join(rng.choices("éè", k=12))

    return [f"{generate_padding()}{passage}{generate_padding()}" for _ in range(count)]


def test_removed_bytes_match_brute_force(spark, corpus_dir, documents):
    expected = [
        (
            n,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for n, size, spans, remaining in reference_substring_dedup(documents, 400)
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)


def test_small_runs_tiered_merges_and_hot_key_splits_match_reference(
    spark, without_broadcasts
):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        generate_text(rng, 99) for _ in range(3)
    )
    texts = [
        f"{pad}{passage}{pad}"
        for passage in (at_threshold[:100], below_threshold[:99])
        for pad in "<>"
    ]
    texts += [
        split_text[:60],
        split_text[60:120],
        split_text[:120],
        "z" * 100,
        "y" * 101,
        None,
        "",
    ]
    rows = make_documents([*texts, *crowd(rng, 300), *[generate_text(rng, 60)] * 40])
    sort_settings = SortSettings(
        run_entries=150, hot_entries=8, sample_every=1, fan_in=2
    )
    result = remove_repeats(
        create_noisy_documents_df(spark, rows), min_length=100, settings=sort_settings
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept))
        for r in result
    ]
    assert sorted(actual) == reference_substring_dedup(rows, 100)


def test_passage_shared_by_all_documents_does_not_skew_partitions(spark):
    texts = crowd(random.Random(2), 3000)
    docs = select_texts(create_documents_df(spark, make_documents(texts))).selectExpr(
        "doc_id", "binary(text) as text"
    )
    partitioning = plan_partitioning(
        docs, 100, SortSettings(hot_entries=100, sample_every=4)
    )
    anchor_config = partitioning.anchoring
    entries = (
        entry for text in texts for entry in anchor_config.entries(0, text.encode())
    )
    distinct_entries = {
        (core, entry[:2]) for core, entry in anchor_config.with_cores(entries)
    }
    assert max(Counter(core for core, _ in distinct_entries).values()) < 200
    partition_sizes = Counter(
        partitioning.part_of(core) for core, _ in distinct_entries
    )
    assert (
        max(partition_sizes.values()) < 2 * len(distinct_entries) / partitioning.parts
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(16, 60), st.booleans())
def test_anchored_suffixes_detect_exactly_the_repeated_windows(
    texts, length, split_all
):
    texts = dict(enumerate(map(str.encode, texts)))
    anchor_config = AnchorConfig(length)
    entries = [
        entry for n, text in texts.items() for entry in anchor_config.entries(n, text)
    ]
    if split_all:
        core_hashes = (
            xxhash.xxh3_64_intdigest(core)
            for core, _ in anchor_config.with_cores(entries)
        )
        anchor_config = AnchorConfig(length, frozenset(core_hashes))
    groups = {}
    for core, entry in anchor_config.with_cores(entries):
        groups.setdefault(core, []).append(entry)
    masks = {n: bytearray(len(text)) for n, text in texts.items()}
    for group in groups.values():
        for n, start, end in anchor_config.repeats(build_sorted_run(group)):
            masks[n][start:end] = b"\1" * (end - start)
    assert masks == mark_repeated_bytes(texts, length)


@given(st.lists(ENTRIES, max_size=9))
def test_loser_tree_sorts_and_tracks_common_prefix_lengths(parts):
    merged = list(merge_runs([build_sorted_run(part) for part in parts]))
    assert sorted(entry for _, entry in merged) == sorted(sum(parts, []))
    suffixes = [entry[0] for _, entry in merged]
    assert suffixes == sorted(suffixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert [prefix_length for prefix_length, _ in merged] == expected


def test_loser_tree_skips_known_common_prefixes():
    read_offsets = []

    class BytesSpy(bytes):
        def __getitem__(self, key):
            read_offsets.append(key.start)
            return super().__getitem__(key)

    def make_entry(bytes_cls, number):
        return bytes_cls(b"p" * 300 + b"%03d" % number), b"", 0, number

    runs = [
        build_sorted_run(
            [
                make_entry(bytes, n),
                *(make_entry(BytesSpy, m) for m in range(n + 7, 200, 7)),
            ]
        )
        for n in range(7)
    ]
    read_offsets.clear()
    assert [entry[3] for _, entry in merge_runs(runs)] == list(range(200))
    assert read_offsets and min(read_offsets) >= 300


@given(ENTRIES.filter(len))
def test_front_coding_round_trips(entries):
    assert decode_run(encode_run(build_sorted_run(entries))) == build_sorted_run(
        entries
    )
