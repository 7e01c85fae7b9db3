"""Words of many texts as NumPy arrays, taken from an Arrow column without a loop over words.

A word is a run of bytes other than space, tab and line breaks. Texts are read in
slices of bounded size; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once (a longer text goes alone).
SLICE_BYTES = 2_000_000
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Odd multipliers for the rolling hashes.
BYTE_STEP, WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A well spread one-to-one image of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Texts:
    """A slice of texts. Text i has bytes ends[i]:ends[i+1] and words of[i]:of[i+1]."""

    first: int
    data: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    of: np.ndarray

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes per text."""
        return per_text(flags, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each run of ``width`` words that starts at each word, and whether it ends within the text."""
        n = len(self.hashes)
        total, step = np.zeros(n, np.uint64), np.uint64(1)
        for k in range(min(width, n)):
            total[: n - k] += self.hashes[k:] * step
            step = np.uint64((int(step) * int(WORD_STEP)) % 2**64)
        text_end = np.repeat(self.of[1:], np.diff(self.of))
        return mix(total), np.arange(n) + width <= text_end


def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``ends``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[ends])


def read(column: pa.Array, lower: bool) -> Iterator[Texts]:
    """The texts of an Arrow string column, slice by slice; ``lower`` maps A-Z to a-z."""
    column = pc.fill_null(column, "")
    run = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)] if len(run) else []
    for a, b in zip(cuts, cuts[1:]):
        part = pa.concat_arrays([column.slice(a, b - a)]).cast(pa.large_binary())
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        data = LOWER[data] if lower else data
        space = SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        opening = ends[:-1][ends[:-1] < len(data)]
        begins[opening] = ~space[opening]
        starts = np.flatnonzero(begins)
        of = np.searchsorted(starts, ends)
        if len(starts):
            lengths = np.diff(np.append(starts, len(data)))
            place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
            powers = np.cumprod(np.full(int(place.max()) + 1, BYTE_STEP))
            values = np.where(space[starts[0] :], np.uint64(0), (data[starts[0] :] + np.uint64(1)) * powers[place])
            hashes = mix(np.add.reduceat(values, starts - starts[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        yield Texts(a, data, ends, starts, hashes, of)
