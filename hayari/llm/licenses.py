"""License notice detection using MinHash LSH over sliding windows and exact containment checks.

A notice matches when a span of text contains enough of its word shingles. The maximum span length
is the notice's `reach`, a power of two at least 25% longer than the notice. Windows are twice that
length and overlap by 50%, so every span is fully contained in some window. This gives a lower bound
on that window's Jaccard similarity with the notice, which determines the number of LSH bands.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort
from pyspark.sql.pandas.types import from_arrow_schema

from hayari.llm.batches import iter_document_chunks, flatten_to_bytes, sizes_to_offsets
from hayari.llm.corpus import select_texts
from hayari.llm.license_notices import NOTICES
from hayari.llm.punctuation import blank_punctuation
from hayari.llm.shingles import mix64, shingle_hashes, shingles, hash_words

SHINGLE_WIDTH = 3
MAX_NOTICE_CHARACTERS = 8 * 2**20
MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


def _hash_shingles(words: list[bytes]) -> np.ndarray:
    """Return a 32-bit hash per shingle. Collisions are harmless because candidates are verified."""
    return mix64(shingle_hashes(hash_words(words), SHINGLE_WIDTH)).astype(np.uint32)


@dataclass(frozen=True)
class Template:
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    reach: int
    needed: int

    @classmethod
    def of(cls, license: str, notice: str, containment: float) -> "Template":
        words = (
            blank_punctuation(np.frombuffer(notice.encode(), np.uint8))
            .tobytes()
            .split()
        )
        if len(words) < SHINGLE_WIDTH:
            raise ValueError(
                f"a notice of {license} has fewer than {SHINGLE_WIDTH} words"
            )
        shingle_set = frozenset(shingles(words, SHINGLE_WIDTH))
        hashes = _hash_shingles(words)
        reach = 2 ** math.ceil(math.log2(1.25 * len(hashes)))
        return cls(
            license,
            shingle_set,
            hashes,
            reach,
            max(1, math.ceil(containment * len(shingle_set) - 1e-9)),
        )

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity with any window that contains a match."""
        return self.needed / (2 * self.reach + len(self.shingles) - self.needed)

    def best_stretch(
        self, words: list[bytes], hashes: np.ndarray
    ) -> tuple[int, int, int]:
        """Return (distinct shingles matched, first word, last word) for the best span within `reach`."""
        positions = np.flatnonzero(np.isin(hashes, self.hashes)).tolist()
        candidates = (
            (pos, tuple(words[pos : pos + SHINGLE_WIDTH])) for pos in positions
        )
        hits = [
            (pos, shingle) for pos, shingle in candidates if shingle in self.shingles
        ]
        window_counts = Counter()
        left = 0
        best = (0, 0, 0)
        for pos, shingle in hits:
            window_counts[shingle] += 1
            while hits[left][0] <= pos - self.reach or window_counts[hits[left][1]] > 1:
                window_counts -= Counter([hits[left][1]])
                left += 1
            if len(window_counts) > best[0]:
                best = len(window_counts), hits[left][0], pos + SHINGLE_WIDTH - 1
        return best


class LicenseScanner:
    """MinHash LSH index over a list of `(license, notice)` pairs.

    Uses enough bands of `rows` hashes to keep the false negative probability of the weakest possible
    match below `miss_risk`. Windows are larger than notices, so similarities are low and one row
    per band requires by far the fewest hashes.
    """

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        containment: float = 0.8,
        miss_risk: float = 1e-6,
        rows: int = 1,
    ):
        if not 0 < sum(len(notice) for _, notice in notices) <= MAX_NOTICE_CHARACTERS:
            raise ValueError(
                f"the notices must have 1 to {MAX_NOTICE_CHARACTERS} characters"
            )
        self.templates = [
            Template.of(license, notice, containment) for license, notice in notices
        ]
        collision_prob = (
            min(template.least_similarity for template in self.templates) ** rows
        )
        self.bands = math.ceil(math.log(miss_risk) / math.log1p(-collision_prob))
        seeds = mix64(np.arange(1, self.bands * rows + 1, dtype=np.uint64))
        self._multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, rows, 1)
        self._longest_reach = max(template.reach for template in self.templates)
        self._buckets: dict[tuple[int, int], dict[int, list[int]]] = {}
        for template_id, template in enumerate(self.templates):
            signature = (self._multipliers * template.hashes).min(axis=2)
            for band, key in enumerate(
                np.bitwise_xor.reduce(signature, axis=1).tolist()
            ):
                buckets = self._buckets.setdefault((band, template.reach), {})
                buckets.setdefault(key, []).append(template_id)

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text, sorted by position."""
        data, offsets = flatten_to_bytes(texts)
        normalized_bytes = blank_punctuation(data).tobytes()
        normalized_texts = [
            normalized_bytes[start:end] for start, end in zip(offsets, offsets[1:])
        ]
        hashes = [_hash_shingles(text.split()) for text in normalized_texts]
        candidates = self._candidates(hashes)
        return [
            (
                self._matches(text, hashes[row], candidates[row])
                if row in candidates
                else []
            )
            for row, text in enumerate(normalized_texts)
        ]

    def _candidates(self, hashes: list[np.ndarray]) -> dict[int, set[int]]:
        """Map each text's index to the templates that share an LSH bucket with one of its windows.

        Windows slide over the concatenated texts. The minima for each window size are computed
        from those of the previous size.
        """
        offsets = sizes_to_offsets([len(text_hashes) for text_hashes in hashes])
        padding = -offsets[-1] % self._longest_reach + self._longest_reach
        padded_hashes = np.concatenate([*hashes, np.ones(padding, np.uint32)])
        collisions = set()
        for band, multipliers in enumerate(self._multipliers):
            block_mins, reach = multipliers * padded_hashes, 1
            while reach < self._longest_reach:
                block_mins, reach = (
                    np.minimum(block_mins[:, ::2], block_mins[:, 1::2]),
                    2 * reach,
                )
                if buckets := self._buckets.get((band, reach)):
                    keys = np.bitwise_xor.reduce(
                        np.minimum(block_mins[:, :-1], block_mins[:, 1:]), axis=0
                    )
                    hits = np.flatnonzero(
                        np.isin(keys, np.fromiter(buckets, np.uint32))
                    )
                    for window, key in zip(hits.tolist(), keys[hits].tolist()):
                        collisions.update(
                            (window * reach, reach, template_id)
                            for template_id in buckets[key]
                        )
        candidates = defaultdict(set)
        for start, reach, template_id in collisions:
            first_row, last_row = (
                np.searchsorted(offsets, [start, start + 2 * reach - 1], "right") - 1
            )
            for row in range(first_row, last_row + 1):
                candidates[row].add(template_id)
        return candidates

    def _matches(
        self, text: bytes, hashes: np.ndarray, candidates: set[int]
    ) -> list[dict]:
        """Verify candidate templates, resolving overlaps in favor of the best-matching notice."""
        words, verified = text.split(), []
        for template_id in candidates:
            template = self.templates[template_id]
            n_matched, first, last = template.best_stretch(words, hashes)
            if n_matched >= template.needed:
                n_missing = len(template.shingles) - n_matched
                verified.append(
                    (n_missing - n_matched, template_id, n_matched, first, last)
                )
        spans = [word.span() for word in re.finditer(rb"\S+", text)] if verified else []
        matches = []
        is_covered = np.zeros(len(words), bool)
        for _, template_id, n_matched, first, last in sorted(verified):
            if is_covered[first : last + 1].mean() <= 0.5:
                is_covered[first : last + 1] = True
                template = self.templates[template_id]
                containment = n_matched / len(template.shingles)
                values = template.license, containment, spans[first][0], spans[last][1]
                matches.append(dict(zip(MATCH_TYPE.names, values)))
        return sorted(matches, key=lambda match: match["start"])


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return `doc_id`, sorted `licenses` and their `matches` for each row, without a shuffle.

    Each match has the `license`, the fraction of the notice's shingles found, and `start` and `end`
    offsets in UTF-8 bytes. Matching ignores case and punctuation. If a notice occurs more than once,
    the first of its most complete occurrences is reported. Ties between notices go to the one
    listed first.

    Null and empty texts have no matches. Every input row produces an output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    scanner = scanner or LicenseScanner()

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_document_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], scanner.scan(chunk["text"])], SCAN_RESULT_SCHEMA
            )

    licenses = array_sort(array_distinct("matches.license")).alias("licenses")
    scanned = select_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(SCAN_RESULT_SCHEMA)
    )
    return scanned.select("doc_id", licenses, "matches")
