"""Removal of passages that stand in an earlier document, by recompression.

Rounds over the words of all texts give one name to every run of equal neighbours and
then to chosen pairs of neighbours. Names are hashes of what they replace, so they are
the same in every text and task without a table of names, and equal passages end up
with equal symbols except near their ends. For each symbol, the words that fix it are
kept. A window of words is known by the longest symbol that it fixes alone, which is
therefore the same wherever the window stands.

Spark then brings equal symbols together. Symbols of a single place are done with.
Where all windows around two places agree, the later one is a copy; where they don't,
hashes of the single windows verify how far the repeat goes.

A word is covered by a repeat when a window over it also starts in a document with a
smaller id. A null text has no words. Documents without an id come after all others,
and documents with the same id never count as earlier than each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows, text_arrays
from wellcrest.llm.text_arrays import WORD_STEP, mix

#: Words of a repeated window, and rounds of naming (a symbol then holds four words on average).
WIDTH, ROUNDS = 50, 5
#: Symbols of at least so many words are equally good to know a window by.
LONG_SYMBOL = 8
RUN, PAIR = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
BACK_STEP = np.uint64(pow(int(WORD_STEP), -1, 2**64))
NO_ID = 2**63 - 1


@dataclass
class Symbols:
    """Neighbouring symbols: each replaces words first to last and is fixed by words low to high."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray

    def same_text(self) -> np.ndarray:
        """Whether each symbol but the last is followed by one of its own text."""
        return self.text[1:] == self.text[:-1]

    def depend(self, on_left: np.ndarray, on_right: np.ndarray) -> None:
        """Let the flagged symbols also be fixed by what fixes their neighbours."""
        low, high = self.low.copy(), self.high.copy()
        for flags, here, there in ((on_left[1:], slice(1, None), slice(None, -1)), (on_right[:-1], slice(None, -1), slice(1, None))):
            low[here] = np.where(flags, np.minimum(low[here], self.low[there]), low[here])
            high[here] = np.where(flags, np.maximum(high[here], self.high[there]), high[here])
        self.low, self.high = low, high


def name_runs(s: Symbols, words: np.ndarray) -> Symbols:
    """One symbol for each longest run of equal symbols."""
    begins = np.flatnonzero(np.append(True, (s.name[1:] != s.name[:-1]) | ~s.same_text()))
    ends = np.append(begins[1:], len(s.name)) - 1
    times = (ends - begins + 1).astype(np.uint64)
    name = np.where(times > 1, mix(s.name[begins] * RUN + times), s.name[begins])
    first, last = s.first[begins], s.last[ends]
    # The word beside a run belongs to what fixes it. At the ends of a text that word lies outside, so no
    # window fixes such a run. If it doesn't tell the neighbour apart, the whole neighbour is needed.
    low = np.minimum(np.minimum.reduceat(s.low, begins), first - 1)
    high = np.maximum(np.maximum.reduceat(s.high, begins), last + 1)
    named = Symbols(name, first, last, low, high, s.text[begins])
    named.depend(words[np.maximum(first - 1, 0)] == words[last], words[np.minimum(last + 1, len(words) - 1)] == words[first])
    return named


def name_pairs(s: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """One symbol for each pair of a left and a right symbol, and which symbols are such pairs.

    A hash makes every symbol left or right, so pairs never overlap.
    """
    right = mix(s.name + np.uint64(step)) & np.uint64(1) == 1
    opens = np.append(~right[:-1] & right[1:] & s.same_text(), False)
    closes = np.append(False, opens[:-1])
    s.depend(right, ~right)
    i = np.flatnonzero(opens)
    name, last = s.name.copy(), s.last.copy()
    name[i], last[i] = mix(s.name[i] * PAIR + s.name[i + 1]), s.last[i + 1]
    left = ~closes
    return Symbols(name[left], s.first[left], last[left], s.low[left], s.high[left], s.text[left]), opens[left]


def window_symbols(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """For each word, the symbol by which the window that starts there is known."""
    n, depth = len(words), int(width).bit_length()
    best = np.full((depth, n), np.uint64(2**64 - 1))
    at = np.arange(n)
    s, made = Symbols(words, at, at, at, at, text), np.ones(n, bool)
    for step in range(ROUNDS + 1):
        if step:
            s, made = name_pairs(name_runs(s, words), step)
        fixed = made & (s.high - s.low < width) & (s.low >= 0) & (s.high < n)
        size = np.minimum(s.last - s.first + 1, LONG_SYMBOL)[fixed].astype(np.uint64)
        value = ((np.uint64(LONG_SYMBOL) - size) << np.uint64(60)) | (mix(s.name[fixed] + RUN) >> np.uint64(4))
        # The symbol serves all windows from high - width + 1 to low: two overlapping powers of two.
        begin, end = np.maximum(s.high[fixed] - width + 1, 0), s.low[fixed] + 1
        power = np.frexp(end - begin)[1] - 1
        np.minimum.at(best, (power, begin), value)
        np.minimum.at(best, (power, end - (1 << power)), value)
    for k in range(depth - 1, 0, -1):
        half = 1 << (k - 1)
        np.minimum(best[k - 1], best[k], out=best[k - 1])
        np.minimum(best[k - 1, half:], best[k, :-half], out=best[k - 1, half:])
    return best[0]


class Ranges:
    """Hashes of any ranges of words."""

    def __init__(self, words: np.ndarray):
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), WORD_STEP)))
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
        self.back = np.cumprod(np.append(np.uint64(1), np.full(len(words), BACK_STEP)))

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin])


def places(texts: DataFrame, width: int) -> DataFrame:
    """Neighbouring windows with the same symbol, as one row: row, doc_id, symbol, around, first, windows.

    ``around`` is a hash of all words of these windows.
    """

    def run(batches):
        for batch in batches:
            ids, docs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "doc_id"))
            for t in text_arrays.read(batch.column("text"), lower=False):
                n = len(t.hashes)
                text = np.repeat(np.arange(len(t.of) - 1), np.diff(t.of))
                within = np.arange(n) + width <= t.of[text + 1]
                if not within.any():
                    continue
                symbol = window_symbols(t.hashes, text, width)
                changes = np.append(True, (symbol[1:] != symbol[:-1]) | (text[1:] != text[:-1]))
                begin = np.flatnonzero(changes & within)
                windows = np.add.reduceat(within, begin, dtype=np.int64)
                around = Ranges(t.hashes).hashes(begin, begin + windows + width - 1)
                of = t.first + text[begin]
                yield pa.RecordBatch.from_pydict({
                    "row": ids[of], "doc_id": docs[of], "symbol": symbol[begin].view(np.int64), "around": around.view(np.int64),
                    "first": begin - t.of[text[begin]], "windows": windows,
                })

    return texts.mapInArrow(run, "row long, doc_id long, symbol long, around long, first long, windows long")


def window_hashes(texts: DataFrame, width: int) -> DataFrame:
    """Each window of the given places (text, places) by itself: row, doc_id, symbol, window, first."""

    def run(batches):
        for batch in batches:
            ids, docs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "doc_id"))
            wanted = batch.column("places")
            for t in text_arrays.read(batch.column("text"), lower=False):
                own = wanted.slice(t.first, len(t.of) - 1)
                flat = own.flatten()
                first, windows, symbol = (flat.field(c).to_numpy() for c in ("first", "windows", "symbol"))
                of = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                each = np.repeat(np.arange(len(first)), windows)
                at = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
                begin = t.of[of[each]] + at
                yield pa.RecordBatch.from_pydict({
                    "row": ids[t.first + of[each]], "doc_id": docs[t.first + of[each]], "symbol": symbol[each],
                    "window": Ranges(t.hashes).hashes(begin, begin + width).view(np.int64), "first": at,
                })

    return texts.mapInArrow(run, "row long, doc_id long, symbol long, window long, first long")


def _with_leader(found: DataFrame, keys: list[str]) -> DataFrame:
    """``found`` rows whose ``keys`` occur again, with the smallest doc_id there as ``leader``."""
    leaders = found.groupBy(*keys).agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("latest"))
    # Stored, so that the join can split the rows of one very common passage.
    leaders = materialise(leaders.where("leader < latest").drop("latest"), "leaders")
    return found.join(leaders, keys, "left")


def repeats(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Places (row, first, windows) in ``texts`` (row, doc_id, text) whose windows stand in an earlier document."""
    found = materialise(places(texts, width), "places")
    symbols = found.groupBy("symbol").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.min("around") != F.max("around")).alias("differs")
    )
    shared = materialise(symbols.where("a < b").select("symbol", "differs"), "symbols")
    met = _with_leader(materialise(found.join(shared, "symbol"), "shared"), ["symbol", "around"])
    met = materialise(met.withColumn("copy", F.coalesce(F.col("doc_id") > F.col("leader"), F.lit(False))), "met")
    open_places = met.where("not copy and differs").groupBy("row").agg(F.collect_list(F.struct("first", "windows", "symbol")).alias("places"))
    single = materialise(window_hashes(texts.join(open_places, "row"), width), "windows")
    again = _with_leader(single, ["symbol", "window"]).where("doc_id > leader")
    return met.where("copy").select("row", "first", "windows").unionByName(again.select("row", "first", F.lit(1).cast("long").alias("windows")))


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents (doc_id, text) without the words of repeated windows of ``width`` words.

    Returns row (the place in the input), doc_id, n_words, n_removed and kept, the words
    left over with one space between them.
    """
    doc_id = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(NO_ID))
    texts = rows.keyed(docs).select("row", doc_id.alias("doc_id"), F.col("doc.text").alias("text"))
    gone = repeats(texts, width).groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("gone"))

    def run(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone")):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                counts.append(len(words))
                if gone.is_valid:
                    first, windows = (gone.values.field(c).to_numpy() for c in ("first", "windows"))
                    change = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + windows + width - 1, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "doc_id", "n_words", "n_removed", "kept"],
            )

    cut = texts.join(gone, "row", "left").select("row", "doc_id", "text", "gone").mapInArrow(
        run, "row long, doc_id long, n_words long, n_removed long, kept string"
    )
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a digest of what is left of it without repeats of 50 words."""
    return without_repeats(rows.table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256")
    )
