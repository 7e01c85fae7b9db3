"""Byte-level BPE encoding and decoding by a file of ranked tokens.

Spark splits the texts into words with its own regular expressions; tasks then
work on the distinct words of each Arrow batch. A word's bytes are folded by
ranked merges once, and every occurrence takes the ids found. Decoding
concatenates the binary pieces behind the ids.

A null text equals the empty one and has no ids. Special tokens are not used:
their strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.llm import rows

#: The split pattern of the rank file, with Unicode white space.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = "byte_bpe_50k.tiktoken"
#: Words remembered between batches; only speed depends on it.
REMEMBERED = 500_000
#: Words of more bytes keep their pairs in a heap.
LONG_WORD = 64
#: Bytes of text that a task turns into ids at once (a longer text goes alone).
SLICE_BYTES = 4_000_000


def rank_file(path: str | None = None) -> str:
    """``path``, or the rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def words(text: Column) -> Column:
    """The pieces of a text that are encoded separately."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))


class Vocabulary:
    """Ranks of byte strings; a token's id is its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            pieces[rank] = token
        self.pieces = pa.array(pieces, pa.binary())
        self.known: dict[str, list[int]] = {}

    def fold(self, word: bytes) -> list[int]:
        """Ids of one word: the adjacent pair of lowest rank merges first, leftmost on ties."""
        ranks, none = self.ranks, len(self.pieces)
        if word in ranks:
            return [ranks[word]]
        if len(word) > LONG_WORD:
            return self.fold_long(word)
        parts = [word[i : i + 1] for i in range(len(word))]
        pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def fold_long(self, word: bytes) -> list[int]:
        """The same with a heap of pairs, so that a word of n bytes takes O(n log n) steps."""
        ranks = self.ranks
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(r, i, 2) for i in range(len(parts) - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if parts[i] is not None else len(parts)
            if j >= len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has merged with another piece since
            parts[i] += parts[j]
            parts[j] = None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts):
                    pair = parts[left] + parts[right]
                    if (r := ranks.get(pair)) is not None:
                        heapq.heappush(heap, (r, left, len(pair)))
        return [ranks[p] for p in parts if p is not None]

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts given as lists of words, and where each text's ids begin and end."""
        coded = texts.flatten().dictionary_encode()
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        found = []
        for word in coded.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.fold(word.encode())
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        used = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[used])]).astype(np.int64)
        total = int(ends[-1])
        source = np.arange(total) + np.repeat(starts[used] - ends[:-1], sizes[used])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False))])
        return flat[source], ends[bounds.astype(np.int64)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of each text, from what ``encode`` returns."""
        return joined(self.pieces, ids, ends, b"")


def joined(names: pa.Array, ids: np.ndarray, ends: np.ndarray, between: str | bytes) -> pa.Array:
    """Per text the names of its ids, joined."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), names.take(pa.array(ids))), between)


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``SLICE_BYTES`` of words each."""
    lists = batch.column(column)
    letters = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(lists.flatten()), 0).to_numpy(zero_copy_only=False))])
    ends = letters[np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)]
    run = ends // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def digests(texts: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode again: ``texts`` (doc_id, text) with n_tokens and the digests of ids and bytes."""

    def run(batches):
        vocab = vocabulary(ranks)
        names = pa.array([str(i) for i in range(len(vocab.pieces))])
        for whole in batches:
            for batch in slices(whole, "words"):
                ids, ends = vocab.encode(batch.column("words"))
                written, decoded = joined(names, ids, ends, " "), vocab.decode(ids, ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                        pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in written]),
                        pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return texts.select("doc_id", words(F.col("text")).alias("words")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    return digests(rows.table(spark, folder, "documents").select("doc_id", "text"), rank_file(ranks))
