"""Byte-level BPE input: split texts into pre-tokens with array operations, and encode each distinct one once.

The split is that of the public pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
worked out from character classes: a pre-token is a run of one class with the space before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import regex
import xxhash

EDGE, LETTER, NUMBER, OTHER, BLANK = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe
CHUNK_CHARS = 1_000_000  # characters worked on at once; a longer text is a chunk of its own
LONG_TOKEN = 64  # characters beyond which a pre-token is keyed by its bytes
MEMO_TOKENS = 1_000_000  # distinct pre-tokens that a worker remembers before it starts afresh
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


@cache
def _classes() -> np.ndarray:
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    out = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for m in regex.finditer(pattern, every):
            out[ord(every[m.start()]):ord(every[m.end() - 1]) + 1] = kind
    return out


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of BASE and of its inverse, modulo 2^64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(2**bits, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return tuple(out)


def split_texts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """(joined text, start, end, text number) of the pre-tokens of all texts, in order."""
    joined = "\0".join(["", *texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    kind = _classes()[chars]
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kind[edges] = EDGE
    start = np.ones(len(chars), bool)
    start[1:] = kind[1:] != kind[:-1]
    start[edges] = True
    # The last blank before something else stands alone, or joins it if it is a space.
    after = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & (kind[1:] != EDGE)) + 1
    start[after - 1] = True
    start[after] = chars[after - 1] != 32
    for i in np.flatnonzero((chars[:-1] == 39) & start[:-1] & (kind[1:] == LETTER)):
        for tail in CONTRACTIONS:
            if joined.startswith(tail, i + 1):
                start[i + 1] = False
                start[i + 1 + len(tail)] = True if kind[i + 1 + len(tail)] == LETTER else start[i + 1 + len(tail)]
                break
    first = np.flatnonzero(start)
    last = np.append(first[1:], len(chars))
    real = kind[first] != EDGE
    number = np.cumsum(kind[first] == EDGE) - 1
    return joined, first[real], last[real], number[real]


def token_keys(joined: str, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit key per pre-token: a polynomial in its characters, or a byte hash for very long ones."""
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    power, inverse = _powers(max(20, len(chars).bit_length()))
    value = (chars + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xA0761D6478BD642F)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(value * power[:len(chars)])])
    keys = (sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)
    for i in np.flatnonzero(last - first > LONG_TOKEN):
        keys[i] = xxhash.xxh64_intdigest(joined[first[i]:last[i]].encode("utf-8", "replace"))
    return keys


class PretokenEncoder:
    """Token ids of texts; ``encode`` maps distinct pre-tokens to their ids and sees each one once."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.begin, self.size = (np.zeros(2**16, t) for t in (np.uint32, np.int64, np.int64))
        self.used = 0

    @staticmethod
    def _room(old: np.ndarray, n: int) -> np.ndarray:
        return old if n <= len(old) else np.concatenate([old, np.zeros(max(n, 2 * len(old)) - len(old), old.dtype)])

    def _places(self, joined: str, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Where the table holds each pre-token, after adding those not seen before."""
        keys = token_keys(joined, first, last)
        distinct, at, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.place) > MEMO_TOKENS:
            self.forget()
        known = [self.place.get(k, -1) for k in distinct.tolist()]
        places = np.array(known, np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            begin, end = first[at[new]].tolist(), last[at[new]].tolist()
            found = self.encode([joined[a:b] for a, b in zip(begin, end)])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            n, used, total = len(self.place), self.used, int(sizes.sum())
            self.ids = self._room(self.ids, used + total)
            self.begin, self.size = self._room(self.begin, n + len(new)), self._room(self.size, n + len(new))
            self.ids[used:used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
            self.begin[n:n + len(new)], self.size[n:n + len(new)] = used + np.cumsum(sizes) - sizes, sizes
            places[new] = np.arange(n, n + len(new))
            self.place.update(zip(distinct[new].tolist(), range(n, n + len(new))))
            self.used += total
        return places[back]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers."""
        low = 0
        while low < len(texts):
            high, chars = low + 1, len(texts[low])
            while high < len(texts) and chars + len(texts[high]) <= CHUNK_CHARS:
                chars, high = chars + len(texts[high]), high + 1
            joined, first, last, number = split_texts(texts[low:high])
            places = self._places(joined, first, last)
            sizes = self.size[places]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(self.begin[places] - ends + sizes, sizes) + np.arange(total)]
            per_text = np.bincount(number, sizes, minlength=high - low).astype(np.int64)
            yield from np.split(ids, np.cumsum(per_text)[:-1])
            low = high
