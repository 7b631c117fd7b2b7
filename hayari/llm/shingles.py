"""Word shingles, as tuples for exact comparison and as 64-bit hashes for sketching."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 whose output bits look independent."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    """Return all shingles of `width` consecutive words, in order.

    Input shorter than `width` yields a single shingle, and empty input yields none.
    """
    return list(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle, in the same order as `shingles`."""
    width = max(1, min(width, len(word_hashes)))
    num_shingles = len(word_hashes) - width + 1
    combined = word_hashes[:num_shingles].copy()
    for start in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += word_hashes[start : start + num_shingles]
    return combined


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
