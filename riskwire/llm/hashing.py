"""Vectorised word and shingle hashes of Arrow text columns.

Texts are cut into words and hashed with numpy over the UTF-8 bytes of many
documents at once, so no Python object is made per word. Work goes in blocks
of about ``BLOCK_BYTES`` of text; a longer document is hashed in several
blocks cut between words, which bounds memory for very long texts.

Hashes are 64-bit and the same in every process. Equal words always have equal
hashes; unequal ones collide with a chance of about 1 in 2**64 per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Masks that keep the first 0 to 8 bytes of a little-endian word of memory.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Longer words are hashed one by one.
_LONG = 64

# Words are runs of anything but ASCII whitespace.
PLAIN = np.ones(256, bool)
PLAIN[list(_WHITESPACE)] = False
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True


@dataclass
class Words:
    """Words of consecutive documents.

    ``hashes`` has one entry per word; document ``i`` owns the words from
    ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray


def _hash_block(data: np.ndarray, word: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start bytes of the words of ``data``; no word spans a cut."""
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, sizes = np.flatnonzero(first), np.flatnonzero(last) + 1
    sizes -= starts
    folded = np.zeros(len(data) + 8, np.uint8)
    np.take(_LOWER, data, out=folded[:len(data)])
    # Eight bytes from every position, read without copying.
    eights = np.ndarray((len(data),), "<u8", folded, strides=(1,))
    hashes = mix(sizes)
    hashes ^= eights[starts] & _KEEP[np.minimum(sizes, 8)]
    hashes = mix(hashes)
    left = np.flatnonzero((sizes > 8) & (sizes <= _LONG))
    at = 8
    while len(left):
        more = eights[starts[left] + at] & _KEEP[np.minimum(sizes[left] - at, 8)]
        hashes[left] = mix(hashes[left] * _BASE ^ more)
        at += 8
        left = left[sizes[left] > at]
    for i in np.flatnonzero(sizes > _LONG):
        text = folded[starts[i]:starts[i] + sizes[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
    return hashes, starts


def value_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values in one array, and where each begins and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets.astype(np.int64) - offsets[0]


def hash_words(texts: pa.Array, word: np.ndarray = PLAIN) -> Words:
    """Hash the words of each text, with A-Z as a-z; null counts as empty."""
    data, offsets = value_bytes(texts.fill_null("") if texts.null_count else texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + 4 * BLOCK_BYTES)
        while end < len(data) and word[data[end]] and word[data[end - 1]]:
            gap = np.flatnonzero(~word[data[end:end + BLOCK_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(len(data), end + BLOCK_BYTES)
        h, s = _hash_block(data[at:end], word, offsets - at)
        hashes.append(h)
        starts.append(s + at)
        at = end
    hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``n`` words: (hashes by first word, valid flags).

    A window is valid when all its words belong to one document.
    """
    h = words.hashes
    out = np.zeros(len(h), np.uint64)
    valid = np.zeros(len(h), bool)
    if len(h) >= n:
        total = np.zeros(len(h) - n + 1, np.uint64)
        for j, weight in enumerate(mix(np.arange(n, dtype=np.uint64) + np.uint64(n << 8)) | np.uint64(1)):
            total += h[j:len(h) - n + 1 + j] * weight
        out[:len(total)] = mix(total)
        ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        valid = np.arange(len(h)) + n <= ends
    return out, valid


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``BLOCK_BYTES`` of text, at least a row each."""
    texts = batch.column(column)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as a bigint column."""
    return pa.array(x.view(np.int64))
