"""Replace punctuation with spaces so that text can be tokenized on whitespace."""

import string

import numpy as np

_BLANKED = string.punctuation + "".join(map(chr, range(0x20)))
_ASCII = bytes.maketrans(
    (string.ascii_uppercase + _BLANKED).encode(),
    (string.ascii_lowercase + " " * len(_BLANKED)).encode(),
)
# UTF-8 prefix and bytes per character for the Latin-1, general and CJK punctuation blocks.
_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


def blank_punctuation(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z and replace punctuation with spaces in UTF-8 data, preserving byte offsets."""
    normalized = np.frombuffer(bytearray(data).translate(_ASCII), np.uint8)
    for prefix, char_bytes in _BLOCKS:
        starts = np.flatnonzero(data[: 1 - char_bytes] == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        normalized[starts[:, None] + np.arange(char_bytes)] = ord(" ")
    return normalized
