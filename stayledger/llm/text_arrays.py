"""Words, shingles and their hashes for whole Arrow batches of texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Callers number the texts of a slice with 16 bits.
SLICE_ROWS = 1 << 16

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = 1024
_PLACE_CODES = _random.integers(1, 2**63, _PLACES, dtype=np.uint64) | np.uint64(1)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def slices(batch: pa.RecordBatch, columns: list[str], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` text bytes and at most ``SLICE_ROWS`` rows; a longer text stands alone.

    Keeps the arrays that numpy derives from the bytes small, however many rows Spark sends.
    """
    size = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        size += np.asarray(pc.fill_null(pc.binary_length(batch.column(name)), 0), np.int64)
    piece = np.cumsum(size) // limit
    block = np.arange(batch.num_rows) // SLICE_ROWS
    cuts = [0, *(np.flatnonzero(np.diff(piece) | np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (a null is empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every output bit depends on every input bit."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def run_codes(values: np.ndarray, first: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run of ``values``; ``first`` flags and ``starts`` lists the run starts."""
    place = np.arange(len(values))
    place -= np.maximum.accumulate(np.where(first, place, 0))
    return mixed(np.add.reduceat(values * _PLACE_CODES[place & (_PLACES - 1)], starts))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and each text's first word number.

    A word is a run of letters, digits and non-ASCII characters.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    word = _WORD_BYTE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = run_codes(np.where(word, _BYTE_CODES[data], np.uint64(0)), first, starts)
    return codes, np.searchsorted(starts, offsets)


def shingle_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``width`` words: its text's number, its first word and its end.

    A text of fewer words has one window over all of them; a text without words has none.
    """
    words = np.diff(bounds)
    windows = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    text = np.repeat(np.arange(len(words)), windows)
    first = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    return text, first, np.minimum(first + width, bounds[1:][text])
