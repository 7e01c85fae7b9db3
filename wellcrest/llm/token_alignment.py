"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so each token ends at a byte offset. The shorter
list of ends drives a galloping search through the longer one: from a guess, steps
double until they pass the wanted end, and a binary search finishes. Ends found in both
lists cut the tokens into groups, and the ranks of successive common ends give the range
of tokens of either side in each group. All tokens of a group are linked with each other.

How many documents hold a linked pair is counted over the whole table. Tasks gather the
pairs of a chunk of neighbouring documents first, and each chunk gets back the counts of
its own pairs only, so no task holds the pairs of the whole table.

A text that is null, empty or changed by a tokenizer has no tokens. The first tokenizer
is a byte-level BPE given by its ranks, the second a sentencepiece model, which adds a
space before the text; the first gets that space too.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows
from wellcrest.llm.byte_pairs import rank_file
from wellcrest.llm.packing import text_ids

PIECES = "piece_bpe_32k.model"
#: Bytes of text aligned at once, and of the documents that share one table of counts (a longer text goes alone).
SLICE_BYTES, CHUNK_BYTES = 2_000_000, 32_000_000
#: Groups with more links are counted by distinct ids.
LARGE_GROUP = 10_000
#: An id pair is one number: the first id times this, plus the second.
PAIR_BASE = 2**31


class Pieces:
    """Ids and bytes of the pieces of a sentencepiece model."""

    def __init__(self, path: str):
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        self.bytes = [bytes([int(p[1:-1], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


@functools.cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id of a rank file."""
    ranks = text_ids(path).merges._mergeable_ranks
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the ascending ``wanted``, the place of the first of the ascending ``ends`` that isn't less.

    All searches advance together. Each starts at the place in proportion to its own.
    """
    n = len(ends)
    guess = np.arange(len(wanted)) * n // max(len(wanted), 1)
    below = ends[guess] < wanted
    low, high, step = np.where(below, guess, -1), np.where(below, n, guess), 1
    left = np.arange(len(wanted))
    while len(left):  # double the step until the wanted end lies between low and high
        up, at = below[left], guess[left] + np.where(below[left], step, -step)
        inside = (at >= 0) & (at < n)
        less = np.where(inside, ends[np.clip(at, 0, n - 1)] < wanted[left], ~up)
        low[left] = np.where(inside & less, at, low[left])
        high[left] = np.where(inside & ~less, at, high[left])
        left, step = left[inside & (less == up)], step * 2
    while (open_ := high - low > 1).any():
        middle = (low + high) // 2
        less = ends[np.clip(middle, 0, n - 1)] < wanted
        low, high = np.where(open_ & less, middle, low), np.where(open_ & ~less, middle, high)
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both ascending lists hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = gallop(a, b)
    found = np.flatnonzero((at < len(b)) & (b[np.minimum(at, len(b) - 1)] == a))
    return found, at[found]


def links(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Linked id pairs of each text: text, pair and number of links, ordered by text and pair.

    Group g takes the next ``n_a[g]`` ids of ``a`` and ``n_b[g]`` ids of ``b``.
    """
    from_a, from_b, size = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a * n_b
    small = np.flatnonzero(size <= LARGE_GROUP)
    g = np.repeat(small, size[small])
    k = np.arange(len(g)) - np.repeat(np.cumsum(size[small]) - size[small], size[small])
    of, pair, times = [text[g]], [a[from_a[g] + k // n_b[g]] * PAIR_BASE + b[from_b[g] + k % n_b[g]]], [np.ones(len(g), np.int64)]
    for g in np.flatnonzero(size > LARGE_GROUP):
        (x, n_x), (y, n_y) = (np.unique(v[f[g] : f[g] + n[g]], return_counts=True) for v, f, n in ((a, from_a, n_a), (b, from_b, n_b)))
        pair.append((x[:, None] * PAIR_BASE + y).ravel())
        times.append((n_x[:, None] * n_y).ravel())
        of.append(np.full(len(pair[-1]), text[g]))
    of, pair, times = np.concatenate(of), np.concatenate(pair), np.concatenate(times)
    order = np.lexsort((pair, of))
    of, pair, times = of[order], pair[order], times[order]
    begins = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (of[1:] != of[:-1]))[: len(of)])
    return of[begins], pair[begins], np.add.reduceat(times, begins) if len(begins) else times


def slices(texts: list[str], most: int) -> Iterator[range]:
    """Runs of neighbouring texts of about ``most`` characters."""
    places = np.cumsum([len(t) for t in texts]) // most
    for _, run in groupby(range(len(texts)), key=places.__getitem__):
        run = list(run)
        yield range(run[0], run[-1] + 1)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int64()))


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, ranks: str, model: str):
        self.encode, self.pieces = text_ids(ranks).encode, pieces(model)
        self.token_bytes = token_bytes(ranks)
        self.sizes = [np.array([len(x) for x in side]) for side in (self.token_bytes, self.pieces.bytes)]
        # Each id with the mark that follows it in a written alignment: within a side, and at its end.
        self.written = [
            [np.array([f"{i}{mark}" for i in range(len(side))], object) for mark in marks]
            for side, marks in ((self.token_bytes, ",|"), (self.pieces.bytes, ",;"))
        ]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where one side doesn't give back the text."""
        a = [np.frombuffer(self.encode(" " + t), "<u4").astype(np.int64) if t else np.zeros(0, np.int64) for t in texts]
        b = []
        for i, (t, ids) in enumerate(zip(texts, self.pieces.model.encode(texts, num_threads=1))):
            whole = (" " + t).encode() if t else b""
            same = all(b"".join(map(side.__getitem__, x)) == whole for side, x in ((self.pieces.bytes, ids), (self.token_bytes, a[i].tolist())))
            a[i], ids = (a[i], ids) if same else (a[i][:0], [])
            b.append(np.array(ids, np.int64))
        return a, b

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns n_a, n_b, n_groups, n_links, groups, pairs and times of the texts."""
        n, sides = len(texts), self.tokens(texts)
        counts = [np.array([len(x) for x in side]) for side in sides]
        a, b = (np.concatenate(side) for side in sides)
        at_a, at_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        n_a, n_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        text = np.repeat(np.arange(n), counts[0])[at_a]
        of, pair, times = links(a, b, n_a, n_b, text)
        written = np.empty(len(a) + len(b), object)
        for ids, at, mine, others, (inside, closing), shift in ((a, at_a, n_a, n_b, self.written[0], 1), (b, at_b, n_b, n_a, self.written[1], 0)):
            group = np.repeat(np.arange(len(at)), mine)
            place = np.arange(len(ids)) + (np.cumsum(others) - shift * others)[group]
            written[place] = inside[ids]
            written[place[at]] = closing[ids[at]]
        ends = np.cumsum(counts[0] + counts[1])
        groups = ["".join(written[e - k : e].tolist())[:-1] for e, k in zip(ends, counts[0] + counts[1])]
        return {
            "n_a": pa.array(counts[0], pa.int64()), "n_b": pa.array(counts[1], pa.int64()),
            "n_groups": pa.array(np.bincount(text, minlength=n), pa.int64()),
            "n_links": pa.array(np.bincount(of, times, n).astype(np.int64)), "groups": pa.array(groups, pa.string()),
            "pairs": lists(pair, np.bincount(of, minlength=n)), "times": lists(times, np.bincount(of, minlength=n)),
        }


def align(docs: DataFrame, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """The aligned tokens of each document (doc_id, text).

    Returns chunk (the neighbouring documents it belongs to), row (its place), doc_id, the
    numbers n_a, n_b, n_groups and n_links, groups written like ``1,2|7;3|8,9`` (ids of the
    first tokenizer, then of the second), and the linked pairs with the times each occurs.
    """
    ranks, model = rank_file(ranks), model or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)

    def run(batches):
        aligner, read = Aligner(ranks, model), 0
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in slices(texts, SLICE_BYTES):
                columns = aligner.align([texts[i] for i in part])
                own = batch.slice(part.start, len(part))
                chunk = pa.array([first + read // CHUNK_BYTES] * len(part), pa.int64())
                read += sum(len(texts[i]) for i in part)
                yield pa.RecordBatch.from_pydict({"chunk": chunk, "row": own.column("row"), "doc_id": own.column("doc_id"), **columns})

    return rows.keyed(docs).select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text")).mapInArrow(
        run,
        "chunk long, row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "pairs array<long>, times array<long>",
    )


def chunk_pairs(aligned: DataFrame) -> DataFrame:
    """Pairs of each chunk with the number of its documents that hold them: chunk, pair, n. A pair may come in parts."""

    def run(batches):
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for a, b in zip(cuts, cuts[1:]):
                pair, n = np.unique(batch.column("pairs").slice(a, b - a).flatten().to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_pydict({"chunk": np.full(len(pair), chunks[a] if b > a else 0), "pair": pair, "n": n})

    parts = aligned.select("chunk", "pairs").mapInArrow(run, "chunk long, pair long, n long")
    return parts.groupBy("chunk", "pair").agg(F.sum("n").alias("n"))


def score(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of each document of a chunk: n_best and count_sum."""
    counts = counts.sort_by("pair")
    known, n, best = (counts.column(c).to_numpy() for c in ("pair", "n", "best"))
    pairs, times = (documents.column(c).combine_chunks() for c in ("pairs", "times"))
    of = np.repeat(np.arange(len(documents)), pairs.value_lengths().to_numpy())
    at, times = np.searchsorted(known, pairs.flatten().to_numpy()), times.flatten().to_numpy()
    sums = []
    for value in (best.astype(np.int64), n):
        total = np.zeros(len(documents), np.int64)
        if len(of):
            np.add.at(total, of, value[at] * times)
        sums.append(pa.array(total))
    return documents.drop_columns(["chunk", "pairs", "times"]).append_column("n_best", sums[0]).append_column("count_sum", sums[1])


def with_counts(aligned: DataFrame) -> DataFrame:
    """Add how common the links of each aligned document are in the whole table.

    ``n_best`` counts links whose pair stands in the most documents among the pairs of its
    first id, ties included; ``count_sum`` adds up the documents of every link's pair. The
    columns chunk, pairs and times are dropped.
    """
    found = materialise(chunk_pairs(aligned), "chunk_pairs")
    counts = found.groupBy("pair").agg(F.sum("n").alias("n"))
    first_id = F.shiftright("pair", 31)
    # One row per id of the first tokenizer, so its vocabulary bounds the size.
    most = counts.groupBy(first_id.alias("id")).agg(F.max("n").alias("most"))
    counts = materialise(counts.join(F.broadcast(most), first_id == F.col("id")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")
    own = found.select("chunk", "pair").join(counts, "pair").select("chunk", "pair", "n", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("chunk", "pairs", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return aligned.groupBy("chunk").cogroup(own.groupBy("chunk")).applyInArrow(score, f"{schema}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a digest of its alignment and how common its links are."""
    aligned = align(rows.table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.encode("groups", "UTF-8"), 256)).otherwise("")
    stored = materialise(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return with_counts(stored).drop("row")
