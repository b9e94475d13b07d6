"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are maximal runs of characters other than space, TAB, LF, VT, FF and CR;
A to Z count as a to z. Texts are worked on as the UTF-8 bytes of an Arrow
column, whole, in slices of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LETTERS[65:91] = LETTERS[97:123]
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and where each text starts, with a
    last entry for the end. Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``size`` bytes of text, one row at least."""
    lengths = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
    part = (np.cumsum(lengths) // size).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last one."""
    word = ~SPACES[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = ~word[:-1]
    begins[at] = True
    starts = np.flatnonzero(word & begins[:-1])
    ends = np.flatnonzero(word & (begins[1:] | np.append(~word[1:], True))) + 1
    return starts, ends


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of bytes, letters A to Z taken as a to z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start, with a
    last entry for the end."""
    data, at = flat_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    starts, ends = word_spans(data, at)
    return hashes_of(data, starts, ends), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``n`` words.

    A text with fewer words has one run, all of them; one without words none.
    """
    words, at = word_hashes(texts)
    weights = powers(0xD6E8FEB86659FD93, n + 1)[1:]
    runs = max(len(words) - n + 1, 0)
    whole = np.zeros(runs, np.uint64)
    for k in range(n):
        whole += words[k : k + runs] * weights[k]
    whole = mixed(whole)
    out = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - start >= n:
            out.append(np.unique(whole[start : end - n + 1]))
        elif end > start:
            few = (words[start:end] * weights[: end - start]).sum(dtype=np.uint64)
            out.append(mixed(np.array([few + np.uint64(end - start)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
