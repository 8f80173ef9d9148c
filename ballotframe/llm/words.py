"""Hash every word of many texts at once.

A word's hash is a polynomial of its bytes modulo 2**64, taken from one running
sum over the whole batch, so no Python object is made for a word. Two words get
the same hash only by a 64-bit collision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time, which bounds the memory of the running sums.
SEGMENT = 1 << 18
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_space = np.ones(256, dtype=np.uint8)
_space[[0x20, *range(0x09, 0x0E)]] = 0
#: Class of a byte: 0 white space, 1 anything else.
WORDS = _space
_marks = _space.copy()
_marks[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
#: Class of a byte: 0 white space, 1 letters, digits and non-ASCII bytes, 2 ASCII punctuation.
WORDS_AND_MARKS = _marks

_value = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_lower_value = _value.copy()
_lower_value[65:91] = _value[97:123]
_powers = np.cumprod(np.full(SEGMENT, BASE, dtype=np.uint64))
_inverses = np.cumprod(np.full(SEGMENT, pow(BASE, -1, 1 << 64), dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[str | None], classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    A word is a longest run of bytes of one non-zero class. A-Z count as a-z.
    A null text has no words.
    """
    parts = [(t or "").encode("utf-8") for t in texts]
    buffer = np.frombuffer(b"\n".join(parts), dtype=np.uint8)
    raw: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    open_class, open_length = 0, 0
    for at in range(0, len(buffer), SEGMENT):
        piece = buffer[at : at + SEGMENT]
        kind = classes[piece]
        begin = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
        end = np.append(begin[1:], len(piece))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_lower_value[piece] * _powers[: len(piece)])])
        hashes = (sums[end] - sums[begin]) * _inverses[begin]
        if open_class and kind[0] == open_class:
            # The last word of the piece before goes on here.
            shifted = int(hashes[0]) * pow(BASE, open_length, 1 << 64)
            raw[-1][-1] = np.uint64((int(raw[-1][-1]) + shifted) & _MASK)
            open_length = open_length + int(end[0]) if len(begin) == 1 else int(end[-1] - begin[-1])
            begin, hashes, kinds = begin[1:], hashes[1:], kind[begin[1:]]
        else:
            kinds = kind[begin]
            open_length = int(end[-1] - begin[-1])
        open_class = int(kind[-1])
        if (kinds != 0).any():
            raw.append(hashes[kinds != 0])
            starts.append(begin[kinds != 0] + at)
    offsets = np.cumsum([0, *[len(p) + 1 for p in parts]])
    if not raw:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    counts = np.diff(np.searchsorted(np.concatenate(starts), offsets))
    return mix(np.concatenate(raw)), counts


def slices(texts: list[str | None], characters: int) -> Iterator[slice]:
    """Cut a batch into runs of texts of about so many characters; a longer text is a run of its own."""
    begin = size = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if size and size + n > characters:
            yield slice(begin, i)
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))


def sums_of_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum over each run of ``counts`` successive values; 0 for an empty run."""
    out = np.zeros(len(counts), dtype=values.dtype)
    full = np.flatnonzero(counts)
    if len(full):
        starts = np.cumsum(counts) - counts
        out[full] = np.add.reduceat(values, starts[full])
    return out
