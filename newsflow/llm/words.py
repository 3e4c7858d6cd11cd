"""Words and word-run hashes of many texts at once, computed with numpy inside Spark tasks.

A :class:`Words` covers a slice of a column: the byte range of every word, which text
it belongs to, and a 64-bit hash of it.  Hashes depend on the words alone, so they
agree between tasks, runs and machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 250_000

# Words longer than this many bytes are hashed one by one.
LONG_WORD = 512

_SPACES = [0x20, *range(0x09, 0x0E)]
_UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
_UPPER_TO_LOWER[ord("A"):ord("Z") + 1] += 32


def _table(word_bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(word_bytes)] = True
    return table


# Which bytes belong to words: everything but ASCII white space, or only ASCII letters,
# digits and whatever is not ASCII.
NOT_SPACE = _table(b for b in range(256) if b not in _SPACES)
ALPHANUMERIC = _table(b for b in range(256) if b >= 0x80 or chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _hash_words(buf: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash per byte range; ``buf`` must have 8 spare bytes at its end."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    at_byte = np.ndarray(len(buf) - 7, dtype="<u8", buffer=buf, strides=(1,))
    masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
    h = mix((at_byte[starts] & masks[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) << np.uint64(56)))
    more, done = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD)), 8
    while len(more):
        left = lengths[more] - done
        h[more] = mix(h[more] * np.uint64(3) ^ (at_byte[starts[more] + done] & masks[np.minimum(left, 8)]))
        more, done = more[left > 8], done + 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = buf[starts[i]:starts[i] + lengths[i]].tobytes()
        h[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return h


@dataclass
class Words:
    """The words of consecutive texts ``first_text``, ``first_text + 1``, ... of a column."""

    first_text: int
    buf: np.ndarray      # the texts' bytes, as compared
    offsets: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray   # byte offset of each word
    ends: np.ndarray
    bounds: np.ndarray   # index of each text's first word, and the end
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, k: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
        """The hash of the ``k`` words from each word on; runs that cross a text's end have no meaning."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(0, dtype=np.uint64)
        power = np.cumprod(np.full(n, multiplier, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.hashes * power)])
        inverse = np.cumprod(np.full(n - k + 1, pow(multiplier, -1, 1 << 64), dtype=np.uint64))
        return mix((sums[k:] - sums[:-k]) * inverse)

    def run_starts(self, k: int) -> np.ndarray:
        """Words from which ``k`` words of the same text follow."""
        last = np.repeat(self.bounds[1:], self.counts) - k
        return np.flatnonzero(np.arange(len(self.hashes)) <= last)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def word_slices(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False,
                hashed: bool = True) -> Iterator[Words]:
    """The words of a string column, slice by slice; NULL has none.

    ``lower`` compares A-Z as a-z; other letters stay as they are.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        part = offsets[first:last + 1] - offsets[first]
        buf = np.concatenate([data[offsets[first]:offsets[last]], np.zeros(8, dtype=np.uint8)])
        if lower:
            buf = _UPPER_TO_LOWER[buf]
        yield _words(first, buf, part, word_bytes, hashed)
        first = last


def _words(first: int, buf: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, hashed: bool) -> Words:
    size = int(offsets[-1])
    inside = word_bytes[buf[:size]]
    edge = np.zeros(size + 1, dtype=bool)  # a text begins here, so words do not run across
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if size else inside
    after = np.concatenate([inside[1:], [False]]) if size else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = _hash_words(buf, starts, ends - starts) if hashed else np.zeros(0, dtype=np.uint64)
    return Words(first, buf, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)
