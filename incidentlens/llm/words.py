"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy.

The texts of a batch are laid end to end as code points, so that splitting
and hashing cost a few array operations instead of a Python object per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Code points handled at a time; a longer text forms a chunk of its own.
CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C13
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def space_table() -> np.ndarray:
    """0 for a space and U+0009 to U+000D, 1 for every other code point."""
    table = np.ones(0x110000, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def alnum_table() -> np.ndarray:
    """0 for ASCII white space, controls and punctuation, 1 for the rest."""
    table = np.ones(0x110000, np.uint8)
    table[:0x80] = [chr(c).isalnum() for c in range(0x80)]
    return table


def symbol_table() -> np.ndarray:
    """0 for white space, 1 for word characters, 2 for ASCII punctuation, so
    that a word and the symbols around it are separate tokens."""
    table = alnum_table()
    table[0x21:0x80][table[0x21:0x80] == 0] = 2
    return table


@lru_cache(maxsize=2)
def letter_table(marks: bool = True) -> np.ndarray:
    """1 for letters and, with ``marks``, what combines with them; 0 for the rest."""
    kinds = "LM" if marks else "L"
    return np.fromiter((unicodedata.category(chr(c))[0] in kinds for c in range(0x110000)), np.uint8, 0x110000)


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[offsets[i]:offsets[i + 1]]`` are
    those of text ``row + i``, found at ``codes[first:last]``."""

    row: int
    codes: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def _fold(codes: np.ndarray) -> np.ndarray:
    return np.where(codes - np.uint32(65) < 26, codes + np.uint32(32), codes)


def ranges_hash(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each range ``codes[first:last]``."""
    size = 1 << max(CHUNK.bit_length(), len(codes).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64) * _STEP)


def _chunk(row: int, texts: list[str], table: np.ndarray) -> Words:
    codes = _fold(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"))
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    kind = table[codes]
    new = np.ones(len(codes) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[bounds] = True
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:]
    inside = kind[first] != 0
    first, last = first[inside], last[inside]
    return Words(row, codes, bounds, first, last, np.searchsorted(first, bounds), ranges_hash(codes, first, last))


def split_words(texts: Iterable[str | None], table: np.ndarray) -> Iterator[Words]:
    """Words of every text (null: none), with A-Z lower-cased, in chunks of
    whole texts.  A word is a run of characters that ``table`` gives the same
    number above 0."""
    row, part, size = 0, [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > CHUNK:
            yield _chunk(row, part, table)
            row, part, size = row + len(part), [], 0
        part.append(text)
        size += len(text)
    if part:
        yield _chunk(row, part, table)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` hashes."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = out * _STEP + hashes[k : k + count]
    return mix(out)
