"""Self-join of documents on the Jaccard similarity of their word n-grams.

Two documents link when their sets of 5-word shingles have a similarity of at
least 0.8. The join works on distinct sets and on token-group matrices:

1. Each set gets ``BANDS`` pairs of min-hashes. Sets that share a pair with no
   other are done. (Two sets at the threshold share none with a chance of 2 in
   10^11; the chance falls fast above it.)
2. A shingle that only one remaining set holds can't be part of an overlap. A
   set with too many of them for any partner is done.
3. Sets connected by shared pairs of min-hashes form a cluster. Large clusters are
   partitioned into groups of bounded size, sets with equal min-hashes together, and
   the union of each group's shingles is stored.
4. The overlap of a set with a group's union bounds its similarity to any member. A
   set visits only the groups whose bound reaches the threshold; the others stay closed.
5. Within a group, a matrix of sets and tokens gives the overlap of its members and
   of them with their visitors.

So copies of one text never meet, texts that merely share a passage drop out
early, and a task returns one link per set, not all pairs.

Words are runs of characters other than space, tab and line breaks; A-Z count as
a-z. A document of one to four words has its whole sequence as its only shingle.
A null, empty or blank text has none and links with nothing. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows, text_arrays
from wellcrest.llm.components import components

WIDTH = 5
BANDS = 24
#: Shingles in a group, about; each set counts as ``SET_SIZE`` more, which bounds the number of sets too.
GROUP_SIZE, SET_SIZE = 100_000, 500
#: Unions that a set is held against at once, and tokens that a matrix has at once.
UNIONS, COLUMNS = 64, 10_000
_SEEDS = text_arrays.mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: text_arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all texts, and where each text's begin and end."""
    windows, whole = texts.windows(WIDTH)
    count = np.diff(texts.of)
    short = np.flatnonzero((count > 0) & (count < WIDTH))
    for i in short:
        words = texts.hashes[texts.of[i] : texts.of[i + 1]]
        steps = text_arrays.mix(np.arange(len(words), dtype=np.uint64) + np.uint64(16 * len(words))) | np.uint64(1)
        windows[texts.of[i]] = np.sum(words * steps)
    whole[texts.of[short]] = True
    owner = np.repeat(np.arange(len(count)), count)[whole]
    found = [np.unique(x) for x in np.split(windows[whole], np.searchsorted(owner, np.arange(1, len(count))))]
    return np.concatenate(found), np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)


def _bands(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per non-empty set, ``BANDS`` hashes of two min-hashes each."""
    starts = ends[:-1][np.diff(ends) > 0]
    least = [np.minimum.reduceat(tokens * s, starts) for s in _SEEDS]
    return np.column_stack([text_arrays.mix(a * np.uint64(31) + b + np.uint64(k)) for k, (a, b) in enumerate(zip(least[::2], least[1::2]))])


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (row, doc_id, text): n_shingles, a fingerprint of the set and its bands."""

    def run(batches):
        for batch in batches:
            for t in text_arrays.read(batch.column("text"), lower=True):
                tokens, ends = _sets(t)
                n = np.diff(ends)
                prints = text_arrays.per_text(text_arrays.mix(tokens ^ _SEEDS[0]).view(np.int64), ends)
                bands = _bands(tokens, ends).view(np.int64) if len(tokens) else np.zeros((0, BANDS), np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32)
                part = batch.slice(t.first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(n, pa.int64()), pa.array(prints),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))],
                    ["row", "doc_id", "n_shingles", "print", "bands"],
                )

    return docs.mapInArrow(run, "row long, doc_id long, n_shingles long, print long, bands array<long>")


def token_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (row, text) its shingle hashes: (row, tokens)."""

    def run(batches):
        for batch in batches:
            for t in text_arrays.read(batch.column("text"), lower=True):
                tokens, ends = _sets(t)
                part = batch.slice(t.first, len(ends) - 1)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("row"), lists], ["row", "tokens"])

    return docs.select("row", "text").mapInArrow(run, "row long, tokens array<long>")


def _group_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the similar sets (row, tokens) of a task, one per linked set."""
    ids, sizes = block["row"].to_numpy(), block["tokens"].map(len).to_numpy()
    _, token, holders = np.unique(np.concatenate(block["tokens"].to_list()), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    union = holders[token] > 1  # what a set shares with the union of all others
    overlap = np.bincount(owner[union], minlength=len(ids))
    opened = 9 * overlap >= 4 * (sizes + np.maximum(sizes.min(), 0.8 * sizes))
    ids, sizes, place = ids[opened], sizes[opened], np.cumsum(opened) - 1
    wanted = union & opened[owner]
    columns, column = np.unique(token[wanted], return_inverse=True)
    row = place[owner[wanted]]
    both = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, len(columns), COLUMNS):
        inside = (column >= start) & (column < start + COLUMNS)
        matrix = np.zeros((len(ids), COLUMNS), np.float32)
        matrix[row[inside], column[inside] - start] = 1
        both += matrix @ matrix.T
    linked = 9 * both >= 4 * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    head = np.arange(len(ids))
    while len(ids) and (least := np.where(linked, head[None, :], len(ids)).min(1)).tolist() != head.tolist():
        head = least
    far = head != np.arange(len(ids))
    return pd.DataFrame({"a": ids[far], "b": ids[head[far]]})


def _qualifying(block: pd.DataFrame) -> pd.DataFrame:
    """Which of a task's sets can link with a member of which of its groups: (row, grp).

    ``block`` has id, is_union, tokens and least, the size of a group's smallest member.
    """
    union, sizes = block["is_union"].to_numpy(), block["tokens"].map(len).to_numpy()
    tokens, code = np.unique(np.concatenate(block["tokens"].to_list()), return_inverse=True)
    codes = np.split(code, np.cumsum(sizes)[:-1])
    ids, sizes = block["id"].to_numpy(), sizes[~union]
    rows_, owner = ids[~union], np.repeat(np.arange(len(sizes)), sizes)
    of_sets = np.concatenate([codes[i] for i in np.flatnonzero(~union)])
    found = []
    for i in np.flatnonzero(union):
        held = np.zeros(len(tokens), bool)
        held[codes[i]] = True
        overlap = np.bincount(owner[held[of_sets]], minlength=len(sizes))
        fits = 9 * overlap >= 4 * (sizes + np.maximum(block["least"].iloc[i], 0.8 * sizes))
        found.append(pd.DataFrame({"row": rows_[fits], "grp": ids[i]}))
    return pd.concat(found)


def grouped(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Every set of ``clusters`` (node, component) with its group: (row, cluster, grp).

    ``sets`` has row, size and band, a hash that similar sets often share. Whole small
    clusters share a group, with a negative ``cluster``. A large one is dealt by band, and
    sets of a frequent band are dealt on by row.
    """
    placed = materialise(clusters.withColumnRenamed("node", "row").join(sets, "row"), "clustered")
    share = F.greatest(F.lit(1), F.round(F.sum("size") / GROUP_SIZE)).cast("long")
    tasks = (placed.agg(F.sum("size")).first()[0] or 0) // GROUP_SIZE + 1
    dealt = placed.join(placed.groupBy("component").agg(share.alias("buckets")), "component").withColumn(
        "bucket", F.pmod("band", "buckets")
    )
    slices = dealt.groupBy("component", "bucket").agg(share.alias("slices"))
    small = F.col("buckets") == 1
    return dealt.join(slices, ["component", "bucket"]).select(
        "row", F.when(small, -1 - F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")).alias("cluster"),
        F.when(small, 0).otherwise(F.shiftleft("bucket", 20) + F.pmod(F.xxhash64("row"), "slices")).alias("grp"),
    )


def visits(members: DataFrame) -> DataFrame:
    """Sets that may link with members of a later group of their cluster: (row, cluster, home, grp).

    ``members`` has row, tokens, cluster and grp.
    """
    unions = members.groupBy("cluster", "grp").agg(
        F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens"), F.min(F.size("tokens")).alias("least")
    )
    unions = materialise(unions, "unions")
    blocks = unions.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / UNIONS).alias("blocks"))
    unions = unions.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("grp"), "blocks"))
    homes = unions.select("cluster", F.col("grp").alias("home"))
    met = unions.join(homes, "cluster").where("home < grp").select(
        "cluster", "home", "block", F.col("grp").alias("id"), F.lit(True).alias("is_union"), "tokens", "least"
    )
    asking = (
        members.withColumnRenamed("grp", "home")
        .join(met.select("cluster", "home", "block").distinct(), ["cluster", "home"])
        .select("cluster", "home", "block", F.col("row").alias("id"), F.lit(False).alias("is_union"), "tokens", F.lit(0).alias("least"))
    )

    def run(key, block):
        return _qualifying(block).assign(cluster=key[0], home=key[1])

    return asking.unionByName(met).groupBy("cluster", "home", "block").applyInPandas(
        run, "row long, cluster long, home long, grp long"
    )


def similar_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Components of linked distinct sets, as (node, component) for those with any link.

    ``docs`` has row and text; ``sets`` one row per distinct set: row, n, bands.
    """
    banded = sets.select("row", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("row").alias("lo"), F.max("row").alias("hi")).where("lo < hi").select("band")
    candidates = banded.join(shared, "band").select("row").distinct()
    tokens = materialise(token_sets(docs.join(candidates, "row", "left_semi")), "shingles")

    # Shingles that no other candidate holds.
    owners = tokens.select("row", F.explode("tokens").alias("token")).groupBy("token")
    own = owners.agg(F.min("row").alias("row"), F.max("row").alias("hi")).where("row = hi").groupBy("row").agg(F.count(F.lit(1)).alias("own"))
    viable = materialise(
        tokens.withColumn("n", F.size("tokens").cast("long")).join(own, "row", "left")
        .where("10 * (n - coalesce(own, 0)) >= 8 * n").select("row", "tokens"),
        "viable-sets",
    )

    banded = viable.select("row").join(sets, "row").select("row", F.explode("bands").alias("band"))
    near = banded.groupBy("band").agg(F.min("row").alias("b"))
    clusters = components(banded.join(near, "band").select(F.col("row").alias("a"), "b"))
    sized = viable.select("row", (F.size("tokens") + SET_SIZE).alias("size")).join(
        sets.select("row", F.col("bands")[0].alias("band")), "row"
    )
    groups = materialise(grouped(clusters, sized), "groups")
    large = materialise(viable.join(groups.where("cluster >= 0"), "row"), "large-clusters")
    visitors = materialise(visits(large), "visits").select("row", "cluster", F.col("grp").alias("one"), F.col("home").alias("two"))
    opened = visitors.select("cluster", "one", "two").distinct()
    hosts = groups.withColumnRenamed("grp", "one").join(opened, ["cluster", "one"]).select("row", "cluster", "one", "two")
    inside = groups.select("row", "cluster", F.col("grp").alias("one"), F.col("grp").alias("two"))
    placed = inside.unionByName(hosts).unionByName(visitors)
    links = viable.join(placed, "row").groupBy("cluster", "one", "two").applyInPandas(_group_links, "a long, b long")
    return components(links)


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: row, doc_id, n_shingles, component_id and first.

    ``component_id`` is the smallest id that links reach, the own one included,
    and ``first`` marks one row per component: that of the smallest id, the
    earlier one if it repeats. Null ids come last.
    """
    texts = rows.keyed(docs).select("row", F.col(f"doc.{id_col}").alias("doc_id"), F.col(f"doc.{text_col}").alias("text"))
    signed = materialise(signatures(texts), "signatures")
    head = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    sets = materialise(
        signed.where("n_shingles > 0").groupBy("print", "n_shingles")
        .agg(F.min(head).alias("head"), F.min_by("bands", "row").alias("bands"), F.min("row").alias("row")),
        "distinct-sets",
    )
    linked = materialise(similar_sets(texts, sets.select("row", "bands")), "components")
    named = sets.drop("bands").join(linked.withColumnRenamed("node", "row"), "row")
    heads = named.groupBy("component").agg(F.min("head").alias("least"))
    least = materialise(
        sets.select("print", "n_shingles", "head", "row")
        .join(named.join(heads, "component").select("row", "least"), "row", "left")
        .select("print", "n_shingles", F.coalesce("least", "head").alias("least")),
        "set-components",
    )
    return signed.drop("bands").join(least, ["print", "n_shingles"], "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("first"),
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its component of near copies."""
    return join_similar(rows.table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, columns unchanged."""
    return rows.keep_rows(docs, join_similar(docs).where("first"))
