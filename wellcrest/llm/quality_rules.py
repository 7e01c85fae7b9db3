"""Document quality rules, with boilerplate found by line frequency across documents.

Each line is normalised and hashed, and the distinct documents that hold it are
counted per host. A line above the limit is boilerplate and is taken out of its
documents; a document of which too little is left is rejected. The limit is a share
of the host's documents, so that the same boilerplate is found on hosts of any size.
Lines of few words, such as a closing brace or a short heading, are part of ordinary
text however often they stand there, and are never taken out.

Copies of a document repeat its lines without making them boilerplate. So a line
must also stand in many different surroundings: in copies they stay the same. They
are the nearest lines before and after that are not above the limit themselves, so
that all lines of a longer notice are judged by what stands around the notice. A
sketch of these lines is compared, which seldom changes with a single word, so that
near copies stay as well.

Null texts have no words. A null host is a host of its own. Repeated rows are
judged one by one and alike.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows, text_arrays

#: A line in more than this share of one host's documents, and in more than so many, is boilerplate,
HOST_SHARE, MIN_DOCUMENTS = 0.02, 10
#: if at least this share of its surroundings differ, and if it has so many words with a letter.
MIN_CONTEXTS, MIN_LINE_WORDS = 0.5, 3
#: A document is rejected when boilerplate makes up more than this share of its words.
MAX_BOILERPLATE = 0.8
MIN_WORDS, MAX_REPEATED = 50, 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE = pa.struct([("line", pa.int64()), ("sketch", pa.int64()), ("words", pa.int32()), ("notice", pa.bool_()), ("places", pa.list_(pa.int32()))])
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _sketch(line: str) -> int:
    """The smallest hash of three successive words: mostly the same when one word of a line changes."""
    words = line.split(" ")
    if len(words) < 3:
        return zlib.crc32(line.encode())
    return min(zlib.crc32(f"{a} {b} {c}".encode()) for a, b, c in zip(words, words[1:], words[2:]))


def _lines(text: str) -> tuple[int, list[dict]]:
    """Lines equal to an earlier one, and the distinct normalised lines in order, with their words and places."""
    numbered = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip(" \t\n\v\f\r")]
    normal = [" ".join(line.lower().split()) for _, line in numbered]
    out = {}
    for i, line in enumerate(normal):
        if line not in out:
            notice = sum(any(map(str.isalpha, w)) for w in line.split(" ")) >= MIN_LINE_WORDS
            out[line] = {"line": _hash(line), "sketch": _sketch(line), "words": 0, "notice": notice, "places": []}
        out[line]["words"] += line.count(" ") + 1
        out[line]["places"].append(numbered[i][0])
    return len(numbered) - len({line for _, line in numbered}), list(out.values())


@F.arrow_udf(StringType())
def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The texts without the lines at ``places``; null where there are none."""
    out = []
    for text, gone in zip(texts.to_pylist(), places.to_pylist()):
        gone = gone and set(gone)
        out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else None)
    return pa.array(out, pa.string())


def _repeated_words(texts: text_arrays.Texts) -> np.ndarray:
    """Words per text inside a 3-word window that the text holds at least twice."""
    windows, whole = texts.windows(3)
    where = np.flatnonzero(whole)
    owner = np.repeat(np.arange(len(texts.of) - 1), np.diff(texts.of))[where]
    order = np.lexsort((windows[where], owner))
    w, o = windows[where][order], owner[order]
    same = (w[1:] == w[:-1]) & (o[1:] == o[:-1])
    again = np.zeros(len(w), bool)
    again[1:] |= same
    again[:-1] |= same
    covered = np.zeros(len(texts.hashes), bool)
    for k in range(3):
        covered[where[order][again] + k] = True
    return text_arrays.per_text(covered, texts.of)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row of ``docs``: row, doc_id, host, the base counts, and its distinct lines."""

    def run(batches):
        for batch in batches:
            counts = []
            for t in text_arrays.read(batch.column("text"), lower=False):
                letters = ~text_arrays.SPACE[t.data] & ((t.data & 0xC0) != 0x80)
                counts.append((np.diff(t.of), t.count(letters), t.count(SYMBOLS[t.data]), _repeated_words(t)))
            if not counts:
                continue
            n_words, chars, symbols, repeated = map(np.concatenate, zip(*counts))
            dup, lines = zip(*(_lines(x or "") for x in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("host"),
                    *(pa.array(np.asarray(c), pa.int64()) for c in (n_words, chars, symbols, dup, repeated)),
                    pa.array(lines, pa.list_(LINE)),
                ],
                ["row", "doc_id", "host", *BASE, "lines"],
            )

    source = rows.keyed(docs).select(
        "row", F.col(f"doc.{id_col}").alias("doc_id"), F.col(f"doc.{host_col}").cast("string").alias("host"),
        F.col(f"doc.{text_col}").alias("text"),
    )
    return source.mapInArrow(
        run, f"row long, doc_id long, host string, {', '.join(f'{c} long' for c in BASE)}, "
        "lines array<struct<line:long,sketch:long,words:int,notice:boolean,places:array<int>>>"
    )


def _surrounded(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The rows of ``lines`` in ``common``, with the sketches ``before`` and ``after`` of the nearest other lines."""
    known = F.col("common").isNotNull()
    marked = lines.join(common.withColumn("common", F.lit(True)), ["host", "line"], "left").select(
        "row", F.col("places")[0].alias("place"), F.when(~known, F.col("sketch")).alias("sketch"),
        F.when(known, F.struct("host", "line", "words", "notice", "places")).alias("found"),
    )
    down, up = (
        Window.partitionBy("row").orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("place"), F.desc("place"))
    )
    return (
        marked.withColumn("before", F.last("sketch", ignorenulls=True).over(down))
        .withColumn("after", F.last("sketch", ignorenulls=True).over(up))
        .where("found is not null").select("row", "found.*", "before", "after")
    )


def _boilerplate(found: DataFrame) -> DataFrame:
    """Host and line of those in ``found`` whose surroundings differ, on one side or taken together."""
    counts = found.groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("documents"), F.count("before").alias("n_before"), F.count("after").alias("n_after"),
        F.count_distinct("before").alias("before"), F.count_distinct("after").alias("after"),
    )
    one_side = F.greatest("before", "after") >= MIN_CONTEXTS * F.col("documents")
    together = F.col("before") + F.col("after") >= MIN_CONTEXTS * F.greatest("documents", F.col("n_before") + F.col("n_after"))
    return counts.where(one_side | together).select("host", "line")


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: row, doc_id, the base counts, base_failed, boilerplate_words, kept and the places of boilerplate lines."""
    measured = materialise(measure(docs), "line-measures")
    host = F.xxhash64(F.coalesce("host", F.lit("\0"))).alias("host")
    lines = measured.select("row", host, F.inline("lines"))
    common = materialise(
        lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > MIN_DOCUMENTS)
        .join(measured.groupBy(host).agg((HOST_SHARE * F.count(F.lit(1))).alias("share")), "host")
        .where(F.col("documents") > F.col("share")).select("host", "line"),
        "common-lines",
    )
    found = materialise(_surrounded(lines, common), "surrounded-lines")
    frequent = materialise(_boilerplate(found), "frequent-lines")
    removed = found.where("notice").join(frequent, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("boilerplate_words"), F.flatten(F.collect_list("places")).alias("places")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        measured.drop("lines", "host").join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate_words") <= MAX_BOILERPLATE * F.col("n_words")))
    )


def cleaned(docs: DataFrame, judged: DataFrame, text_col: str = "text") -> DataFrame:
    """``judged`` with its rows of ``docs`` as struct ``doc``, whose text lacks the boilerplate lines.

    A column ``n_chars`` of ``docs`` follows the shortened texts.
    """
    text = F.col(f"doc.{text_col}")
    joined = rows.keyed(docs).join(judged, "row").withColumn("less", _without(F.when(F.col("places").isNotNull(), text), "places"))
    doc = F.col("doc").withField(text_col, F.coalesce("less", text))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.coalesce(F.length("less").cast(docs.schema["n_chars"].dataType), "doc.n_chars"))
    return joined.withColumn("doc", doc).drop("less", "places")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts, whether it is kept, and its text without boilerplate lines."""
    docs = rows.table(spark, folder, "documents").select("doc_id", "text", "source")
    return cleaned(docs, judge(docs)).select("doc_id", *BASE, "base_failed", "kept", "boilerplate_words", "doc.text")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines."""
    return cleaned(docs, judge(docs).where("kept").select("row", "places")).select("doc.*")
