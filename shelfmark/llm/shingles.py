"""Words and word shingles of many texts as arrays of 64-bit hashes.

A word is a run of ASCII letters and digits and of characters beyond ASCII other than punctuation
and spaces; A-Z count as a-z.  In scripts written without spaces, such as Chinese, Japanese and
Thai, every character is a word.  A shingle is ``SIZE`` consecutive words.  A text with fewer words, but at least one, has a
single shingle of all its words; a text without words has none.
"""

from __future__ import annotations

import unicodedata

import numpy as np

from shelfmark.llm.runs import mixed, offsets_of, run_hashes, spans

SIZE = 5

#: Every byte of a word in lower case; 0 for all others.
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b >= 128) for b in range(256)], np.uint8)

#: Characters of scripts without spaces between words: Thai to Lao, Burmese, Khmer, kana and Han.
_ALONE = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
          (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
_BREAK, _OWN = 1, 2
#: What each character beyond ASCII does to a word: nothing, break it, or be one of its own.
_EFFECT = np.zeros(0x110000, np.uint8)
for _first, _last in _ALONE:
    _EFFECT[_first : _last + 1] = _OWN
_EFFECT[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] in "PZ" or chr(c).isspace()]] = _BREAK


def _beyond_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lengths in bytes and effects of the characters beyond ASCII in UTF-8 text."""
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.int64)
    length = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> length)
    for k in (1, 2, 3):
        more = length > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    return at, length, _EFFECT[code]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, starts, ends`` of all words (bounds in bytes) and the words' offsets per text."""
    folded = _FOLDED[data]
    at, length, effect = _beyond_ascii(data)
    broken = effect == _BREAK
    folded[spans(at[broken], length[broken])] = 0
    own = effect == _OWN
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded > 0
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # Texts, and characters that are words, may meet others without a gap.
    for edges in (offsets[1:-1], at[own], at[own] + length[own]):
        met = edges[inside[1:][edges] & inside[:-1][edges]]
        starts[met] = ends[met] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return run_hashes(folded, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of texts given by their words' hashes, in text order, and offsets.

    Shingle ``i`` of a text starts at its word ``i``.
    """
    n = np.diff(offsets)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = spans(offsets[:-1], counts)
    return run_hashes(hashes, at, np.minimum(at + size, np.repeat(offsets[1:], counts))), offsets_of(counts)


def layered(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Give repeated hashes of a text different values: the n-th copy is the same in every text.

    The common values of two texts then number the smaller of both counts of each shingle, which
    turns set similarity into weighted similarity.  Values come sorted by text, not in text order.
    """
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.arange(len(hashes))
    copy = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(copy > 0, mixed(hashes + copy.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), hashes)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two arrays of layered shingles (both empty: 0)."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)
