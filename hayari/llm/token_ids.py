"""Encode texts as token ids using a `tokenizers` definition."""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hayari.llm.batches import (
    as_binary,
    as_strings,
    flatten_to_bytes,
    sizes_to_offsets,
    iter_text_chunks,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# The concatenated token ids of a chunk of texts, and the offsets of the text boundaries.
Encoded = tuple[np.ndarray, np.ndarray]

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The UTF-8 lead bytes of all whitespace and control characters.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
SPACES = b" \n"
STOPS = b".,"
LETTERS = string.ascii_letters.encode()
# Texts are always split between these two characters, so no word can contain the separator.
WORD_SEPARATOR = "Z."
# tiktoken's regex engine fails on a run of a million spaces.
MAX_WORD_BYTES = 500_000


def get_encoder(definition: str) -> "TextEncoder | WordEncoder":
    """Return the fastest encoder matching `Tokenizer.encode(text, add_special_tokens=False)`."""
    return WordEncoder.of(definition) or TextEncoder(definition)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes whole texts with any type of tokenizer."""

    definition: str

    def encode(self, chunks: list[pa.Array]) -> Iterator[Encoded]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in chunks:
            encodings = tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
            yield np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )


@dataclass(frozen=True)
class WordEncoder:
    """Encodes each distinct word in a batch once, using tiktoken.

    A byte-level BPE never merges across the space before a word, or between a letter and a
    following full stop or comma, so texts can safely be split at those boundaries.
    """

    ranks: dict[bytes, int]
    added: dict[str, int]
    for_giant_words: TextEncoder

    @classmethod
    def of(cls, definition: str) -> "WordEncoder | None":
        """Build an encoder for a definition, or return None if identical ids are not guaranteed."""
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        if not _is_plain_byte_level(config):
            return None
        char_to_byte = _byte_alphabet()
        vocab = config["model"]["vocab"]
        merged = ["".join(pair).replace(" ", "") for pair in config["model"]["merges"]]
        ids = [vocab[token] for token in merged]
        # tiktoken orders merges by the resulting token id instead of using a merge list. The two
        # are equivalent if ids follow the list and each token's bytes merge back into that token.
        if ids != sorted(set(ids)) or not char_to_byte.keys() <= vocab.keys():
            return None
        if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged):
            return None
        return cls(
            {
                bytes(map(char_to_byte.get, token)): vocab[token]
                for token in [*char_to_byte, *merged]
            },
            {token["content"]: token["id"] for token in config["added_tokens"]},
            TextEncoder(definition),
        )

    def encode(self, chunks: list[pa.Array]) -> Iterator[Encoded]:
        words, offsets_by_chunk = zip(*map(self._cut, chunks))
        words = pa.chunked_array(words)
        if (pc.max(pc.binary_length(words)).as_py() or 0) > MAX_WORD_BYTES:
            yield from self.for_giant_words.encode(chunks)
            return
        words = words.dictionary_encode()
        indices = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        packed_ids = self._ids_of(
            words.chunk(0).dictionary if words.chunks else pa.array([""])
        )
        for text_offsets in offsets_by_chunk:
            chunk_indices = indices[: text_offsets[-1]]
            indices = indices[text_offsets[-1] :]
            ids, byte_offsets = flatten_to_bytes(
                packed_ids.take(chunk_indices.combine_chunks())
            )
            yield ids.view(TOKEN_ID_DTYPE), byte_offsets[
                text_offsets
            ] // TOKEN_ID_DTYPE.itemsize

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words. Return the words and the word offsets of the text boundaries."""
        data, offsets = flatten_to_bytes(texts)
        # Whitespace before an added token ends a text segment and is tokenized as a unit.
        starts_word = ~_build_byte_mask(
            WHITESPACE_LEAD_BYTES + bytes(token.encode()[0] for token in self.added)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        spaces = _find_byte_positions(SPACES, data[:-1])
        punctuation = _find_byte_positions(STOPS, data[1:]) + 1
        is_boundary[
            spaces[starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        is_boundary[punctuation[_build_byte_mask(LETTERS)[data[punctuation - 1]]]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        return as_strings(data, boundaries).cast(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes."""
        sep_id = max([*self.ranks.values(), *self.added.values()]) + 1
        encoding = tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.ranks,
            special_tokens=self.added | {WORD_SEPARATOR: sep_id},
        )
        encoded_chunks = [
            encoding.encode_to_numpy(
                flatten_to_bytes(chunk)[0].tobytes().decode(), allowed_special="all"
            )
            for chunk in iter_text_chunks(
                pc.binary_join_element_wise(words, WORD_SEPARATOR, "")
            )
        ]
        ids = np.concatenate([np.array([sep_id], TOKEN_ID_DTYPE), *encoded_chunks])
        return as_binary(
            ids[ids != sep_id],
            np.flatnonzero(ids == sep_id) - np.arange(len(words) + 1),
        )


def _build_byte_mask(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _find_byte_positions(values: bytes, data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.logical_or.reduce([data == value for value in values]))


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level vocabulary alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with no extra options and no added tokens that could be split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    tokens = config["added_tokens"]
    contents = [token["content"] for token in tokens]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not model.get("ignore_merges")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in tokens
        )
        and not set("".join(contents).encode())
        & set(SPACES + STOPS + WORD_SEPARATOR.encode())
        and not any(
            token != other and token in other
            for token in contents
            for other in contents
        )
    )
