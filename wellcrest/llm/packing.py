"""Packing documents into training sequences by bin completion.

Documents become token ids and an end mark; longer ones than a sequence are cut.
The pieces are dealt by hash into blocks of bounded size, and each block is packed
by branch and bound: take the largest piece left, enumerate the fillings of the
room beside it that no other filling dominates, try the one with the least waste
first, and give up a branch once its waste exceeds what a better packing than the
best known could afford. Best-fit decreasing gives the first known packing.
"""

from __future__ import annotations

import bisect
import functools
import zlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows
from wellcrest.llm.byte_pairs import Vocabulary, rank_file

#: The split pattern of the rank file, written so that matching rarely goes back.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Longer texts (in characters) are split into words before they are encoded.
LONG_TEXT = 500_000
#: Pieces packed together, on average; a block of this size wastes about one sequence in thousands.
BLOCK_PIECES = 20_000
#: Fillings tried at one place, and steps of the search per sequence of the best packing known.
BRANCHES, STEPS = 4, 3
#: Most tasks that the blocks are dealt to; more blocks than that share tasks.
BLOCK_TASKS = 20_000


class TextIds:
    """Ids of whole texts, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.merges = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=Vocabulary(path).ranks, special_tokens={})
        self.words = regex.compile(SPLIT)

    def encode(self, text: str) -> bytes:
        # The library fails on runs of a million spaces, unless they stand alone.
        parts = [text] if len(text) <= LONG_TEXT else self.words.findall(text)
        return b"".join([np.array(self.merges.encode_ordinary(p), "<u4").tobytes() for p in parts])


@functools.cache
def text_ids(path: str) -> TextIds:
    return TextIds(path)


def pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document (doc_id, text) into pieces of at most ``capacity`` tokens.

    Only the first piece of a cut document may be shorter. A null or empty text
    is the end mark alone. Returns doc_id, piece, start, length, ids_crc32.
    """

    def run(batches):
        known, end = text_ids(ranks), np.array(end_id, "<u4").tobytes()
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = known.encode(text.as_py() or "") + end
                size = len(ids) // 4
                starts = [0, *range(size % capacity or capacity, size, capacity)]
                for k, (s, e) in enumerate(zip(starts, [*starts[1:], size])):
                    out.append((doc, k, s, e - s, zlib.crc32(ids[4 * s : 4 * e])))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins by best-fit decreasing."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # sorted (room left, bin)
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(room, (length, -1))
        if k < len(room):
            left, b = room.pop(k)
            bins[b].append(length)
        else:
            left, b = capacity, len(bins)
            bins.append([length])
        if left > length:
            bisect.insort(room, (left - length, b))
    return bins


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from pieces with ``counts`` per length, least waste first.

    One piece dominates any set of pieces that would fit in its place, so the
    single candidate is the longest piece that fits, and only pairs longer than
    it count. A pair takes further pieces as long as one fits beside it.
    """
    there = np.flatnonzero(counts[: room + 1]) if room else []
    if not len(there):
        return [()]
    single = int(there[-1])
    found: dict[tuple[int, ...], int] = {(single,): room - single}
    if single < room:
        k = np.searchsorted(there, room - there, side="right") - 1
        other = np.where(k >= 0, there[np.maximum(k, 0)], 0)
        lone = (other == there) & (counts[there] < 2)  # the same piece can't be used twice
        below = np.maximum(k - 1, 0)
        other = np.where(lone, np.where(k > 0, there[below], 0), other)
        sums = np.where((other > 0) & (other <= there), there + other, 0)
        for i in np.argsort(-sums, kind="stable")[:BRANCHES]:
            if sums[i] > single:
                found[(int(there[i]), int(other[i]))] = room - int(sums[i])
    best = []
    for used, left in found.items():
        counts[list(set(used))] -= [used.count(u) for u in set(used)]
        extra = []
        while left and len(more := np.flatnonzero(counts[: left + 1])):
            extra.append(int(more[-1]))
            counts[extra[-1]] -= 1
            left -= extra[-1]
        for u in (*used, *extra):
            counts[u] += 1
        best.append((left, len(used) + len(extra), (*used, *extra)))
    # On equal waste fewer, longer pieces: short ones fill later gaps.
    return [x[2] for x in sorted(best, key=lambda x: (x[0], x[1]))[:BRANCHES]]


def complete_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of ``lengths`` (1 to ``capacity``), as few as the bounded search finds."""
    known = best_fit(lengths, capacity)
    total = sum(lengths)
    least = -(-total // capacity)
    steps = STEPS * len(known)
    counts = np.bincount(np.asarray(lengths, dtype=np.int64), minlength=capacity + 1)
    bins: list[list[int]] = []
    waste, left = 0, len(lengths)
    ways: list[list[tuple[int, ...]]] = []
    top = capacity
    while len(known) > least and steps > 0:
        allowed = (len(known) - 1) * capacity - total
        if left == 0:
            known = [list(b) for b in bins]
        elif len(ways) == len(bins):  # a new place: the largest piece left and what may stand beside it
            while not counts[top]:
                top -= 1
            counts[top] -= 1
            ways.append([(top, *f) for f in fillings(counts, capacity - top)][::-1])
            counts[top] += 1
        if left and ways[-1] and waste + capacity - sum(ways[-1][-1]) <= allowed:
            chosen = ways[-1].pop()
            for x in chosen:
                counts[x] -= 1
            bins.append(chosen)
            waste += capacity - sum(chosen)
            left -= len(chosen)
            steps -= 1
            continue
        if len(ways) > len(bins):
            ways.pop()  # every other filling here wastes more
        if not bins:
            break
        undone = bins.pop()
        for x in undone:
            counts[x] += 1
        waste -= capacity - sum(undone)
        left += len(undone)
        top = capacity
    return known


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """``cut`` (from ``pieces``) with sequence_id and offset. Repeated pieces all get a place."""
    stored = materialise(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    blocks = stored.count() // BLOCK_PIECES + 1

    def run(key, block):
        block = block.sort_values(["length", "row"], ascending=[False, True], kind="stable").reset_index(drop=True)
        lengths = block["length"].to_numpy()
        following = {int(x): i for i, x in reversed(list(enumerate(lengths)))}  # next unplaced row per length
        place, offset = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        for b, members in enumerate(complete_bins(lengths.tolist(), capacity)):
            at = 0
            for length in members:
                i = following[length]
                following[length] = i + 1
                place[i], offset[i] = b, at
                at += length
        return block.assign(sequence_id=(int(key[0]) << 32) + place, offset=offset).drop(columns=["row", "block"])

    # The blocks are small in bytes but take time, so their tasks aren't merged by size.
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).repartition(
        min(blocks, BLOCK_TASKS), "block"
    )
    return dealt.groupBy("block").applyInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed(docs: DataFrame, capacity: int = 2048, ranks: str | None = None) -> DataFrame:
    """Documents (doc_id, text) as pieces placed in sequences of at most ``capacity`` tokens."""
    return pack(pieces(docs, rank_file(ranks), capacity), capacity)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few 2048-token sequences as the search finds."""
    return packed(rows.table(spark, folder, "documents"))
