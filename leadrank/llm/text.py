"""Words and shingles of whole text batches, computed with NumPy inside Spark tasks.

A batch of strings arrives from Spark as one Arrow buffer.  Finding the words,
hashing them and hashing every run of consecutive words are array operations on
that buffer, so a task spends a few nanoseconds per byte and no Python loop
runs over documents or words.  Hashes have 64 bits and are the same in every
process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Byte classes: True where a byte of UTF-8 text belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower case for A-Z only; every other byte stays.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


_CODE = mix(np.arange(1, 257, dtype=U64))


_tables: dict[int, np.ndarray] = {}


def _powers(n: int, base: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the longest table made so far is kept."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 20), base, U64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table, dtype=U64)
    return table[:n]


@dataclass
class Words:
    """Words of a batch in text order: hashes, byte spans and, per document, the range of its words."""

    data: np.ndarray  # lower-cased bytes of the whole batch
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # words of document i are bounds[i]:bounds[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the byte offset of each text; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, kind: np.ndarray = NOT_SPACE) -> Words:
    """Lower-case A-Z and find the words, maximal runs of bytes of one ``kind``, of every text."""
    raw, offsets = text_bytes(texts)
    data = _LOWER[raw]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # a word ends where its document does, even if the next document starts with one
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    bounds = np.searchsorted(start, offsets)
    # hash of a word: sum of code(byte) * base^(position in the word), from sums over the batch
    power = _powers(len(data) + 1, _BASE)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODE[data] * power[:-1], out=sums[1:])
    back = _powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
    hashes = mix((sums[end] - sums[start]) * back[start] + (end - start).astype(U64))
    return Words(data, hashes, start, end, bounds)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the document of each.

    A document with fewer words, but at least one, has its whole word sequence as its only run.
    """
    n, count = len(w.hashes), np.diff(w.bounds)
    doc = np.repeat(np.arange(len(count)), count)
    place = np.arange(n) - np.repeat(w.bounds[:-1], count)
    left = np.repeat(count, count) - place
    padded = np.concatenate([w.hashes, np.zeros(size, U64)])
    out = np.zeros(n, U64)
    for k in range(size):
        word = np.where(left > k, padded[k : k + n], U64(0))
        out = out * U64(_BASE) + word
        if k % 2:
            out ^= out >> U64(29)
    keep = (left >= size) | ((place == 0) & (left < size))
    return mix(out[keep] + np.minimum(left[keep], size).astype(U64)), doc[keep]


def distinct_sets(hashes: np.ndarray, doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes in ascending order, and the bounds of each document's part.

    The top 52 bits of a hash are kept, so that document and hash sort as one integer.
    """
    out, sizes = [], []
    for low in range(0, n_docs, 4096):
        a, b = np.searchsorted(doc, [low, low + 4096])
        keys = np.sort(((doc[a:b] - low).astype(U64) << U64(52)) | (hashes[a:b] >> U64(12)))
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        out.append((keys & U64((1 << 52) - 1)).astype(np.int64))
        sizes.append(np.bincount((keys >> U64(52)).astype(np.int64), minlength=min(4096, n_docs - low)))
    bounds = np.zeros(n_docs + 1, np.int64)
    if out:
        np.cumsum(np.concatenate(sizes), out=bounds[1:])
    return (np.concatenate(out) if out else np.zeros(0, np.int64)), bounds


def small_batches(batches, rows: int = 256):
    """Cut Arrow batches so that the arrays of one step stay in the processor's cache."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
