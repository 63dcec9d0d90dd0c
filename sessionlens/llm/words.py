"""Hashes of the words and word shingles of whole texts, computed on their bytes.

A word is a run of bytes other than ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.
Everything is array arithmetic over the UTF-8 bytes of many texts at once, so
no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed in one go; bounds the temporary arrays (8 bytes per text byte each).
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_MULTIPLIER, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), BLOCK_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry: the end); NULL is empty."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    width = np.int64 if "large" in str(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[starts[0] : starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``max_bytes`` of text, or one row."""
    if not batch.num_rows:
        return
    _, starts = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(starts, starts[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def _hash_block(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of a block; ``breaks``: text starts within it, where words end as well."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] = inside[breaks]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = breaks[breaks > 0] - 1
    ends[before] = inside[before]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = (_UP, _DOWN) if len(data) <= BLOCK_BYTES else (
        _powers(_MULTIPLIER, len(data) + 1), _powers(pow(_MULTIPLIER, -1, 1 << 64), len(data) + 1))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * down[starts]
    return mix(hashes + (stops - starts).astype(np.uint64)), starts, stops


def hash_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of many texts: hash, start and end of each word, and each text's first word (one more entry: the end)."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            # Blocks end at white space or at a text's end, never inside a word.
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            cut = int(text_starts[np.searchsorted(text_starts, end, side="right") - 1])
            cut = max(cut, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if cut <= at:
                far = np.flatnonzero(_SPACE[data[end:]])
                cut = int(text_starts[np.searchsorted(text_starts, end, side="left")])
                cut = min(cut, end + int(far[0]) + 1) if len(far) else cut
            end = cut
        lo, hi = np.searchsorted(text_starts, (at, end))
        hashes, starts, stops = _hash_block(data[at:end], np.unique(text_starts[lo:hi]) - at)
        parts.append((hashes, starts + at, stops + at))
        at = end
    if not parts:
        empty = np.empty(0, np.int64)
        return np.empty(0, np.uint64), empty, empty, np.zeros(len(text_starts), np.int64)
    hashes, starts, stops = (np.concatenate(x) for x in zip(*parts))
    return hashes, starts, stops, np.searchsorted(starts, text_starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; of all its words if it has fewer; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[i : i + len(total)]
    return np.unique(mix(total + np.uint64(size)))


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows with equal values of a sorted integer column, one table for each value."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(column))
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)
