"""Readers and writers of files outside the study's Parquet tables.

Writers never delete earlier output. Each run writes into a fresh folder
and, once everything is written, adds a commit marker; readers take the
newest committed run. A stopped run therefore leaves no visible output, and
a rerun yields the outputs of exactly one complete run.
"""

from __future__ import annotations

import csv
import json
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcrest.functions import vocab
from wellcrest.functions.frames import run_concurrently
from wellcrest.sources.tables import CATALOG_SCHEMA, SURVEY_FIELDS

MISSING_TOKENS = ["NA", "None", "null", "nan", ""]
COMMIT_PREFIX, PENDING_PREFIX = "_COMMITTED-", "_PENDING-"
# What stands for null in the CSV outputs. Texts that look like it get one more mark behind them.
NULL_TOKEN, TEXT_MARK = "\\N", "~"
# Rows of one CSV output file. Each file is read back by one task.
FILE_ROWS = 500_000


# ---------------------------------------------------------------- file system

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file (fails if it exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, folder: str) -> list:
    """The status of every file at any depth below ``folder``, or of ``folder`` itself if it is a file.

    Folders are listed one level at a time, all of a level in one call. ``FileSystem.listFiles`` would also
    look up the owner of each file, for which local file systems start a process.
    """
    fs, root = _fs(spark, folder)
    level, files = [fs.getFileStatus(root)], []
    while level:
        files += [status for status in level if status.isFile()]
        folders = [status.getPath() for status in level if status.isDirectory()]
        paths = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(folders))
        for i, path in enumerate(folders):
            paths[i] = path
        level = list(fs.listStatus(paths)) if folders else []
    return files


# --------------------------------------------------------------- run folders

def new_run(out_dir: str) -> tuple[str, str]:
    """(run_id, run folder) for a new run under ``out_dir``; ids sort by start time."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return run_id, f"{out_dir.rstrip('/')}/run-{run_id}"


def commit_run(spark: SparkSession, out_dir: str, run_id: str, manifest: dict) -> None:
    """Publish a completely written run by creating its commit marker.

    The marker gets its name only when it is complete, so readers never see half of it.
    """
    pending, final = (f"{out_dir.rstrip('/')}/{prefix}{run_id}" for prefix in (PENDING_PREFIX, COMMIT_PREFIX))
    write_text(spark, pending, json.dumps(manifest, sort_keys=True))
    fs, source = _fs(spark, pending)
    if not fs.rename(source, _fs(spark, final)[1]):
        raise OSError(f"could not publish {final}")


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest committed run under ``out_dir``, or None."""
    marks = sorted(n for n in list_names(spark, out_dir) if n.startswith(COMMIT_PREFIX))
    if not marks:
        return None
    return f"{out_dir.rstrip('/')}/run-{marks[-1][len(COMMIT_PREFIX):]}"


# -------------------------------------------------------------------- sources

def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], dict[str, int]]:
    """The CSV files under ``path`` by their header, each with the bytes that tasks can share.

    These are 0 for compressed files. Files without a header are left out. Only the start of
    each file is read, many at a time.
    """
    fs, _ = _fs(spark, path)
    jvm, found = spark.sparkContext._jvm, {}
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = [status for status in list_files(spark, path) if status.getPath().getName()[0] not in "_."]

    buffered, decoded = jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader  # found once, as each lookup takes time

    def first_line(status):
        file = status.getPath()
        stream, codec = fs.open(file), codecs.getCodec(file)
        stream = codec.createInputStream(stream) if codec else stream
        try:
            line = buffered(decoded(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return line, file.toString(), 0 if codec else status.getLen()

    for line, file, size in run_concurrently([lambda s=s: first_line(s) for s in statuses], max_workers=32):
        if line:
            found.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]))), {})[file] = size
    return found


def divisible_files(spark: SparkSession, sizes: dict[str, int]) -> list[str]:
    """Those CSV files that are larger than one task's share and can be read by many tasks.

    A file can be divided at any line if no quoted field holds a line break. Such a break
    leaves a line with an odd number of quotes, so large files are searched for these.
    """
    share = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    large = {file for file, size in sizes.items() if size > share}
    if not large:
        return []
    # Quotes behind a backslash are part of the text, but a backslash may also be one itself.
    odd = [F.regexp_count(text, F.lit('"')) % 2 == 1 for text in (F.col("value"), F.regexp_replace("value", r"\\.", ""))]
    lines = spark.read.text(sorted(large)).select(F.col("_metadata.file_path").alias("file"), (odd[0] | odd[1]).alias("odd"))
    whole = lines.groupBy("file").agg(F.bool_or("odd").alias("odd")).where("not odd").collect()
    jvm = spark.sparkContext._jvm
    return sorted(large & {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.file)).toString() for row in whole})  # decoded


def _read_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    return spark.read.options(**{
        "header": True, "inferSchema": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True, **options
    }).csv(path)


def scan_survey_csv(
    spark: SparkSession, path: str, extras: dict[str, str] | None = None, headers: dict[tuple[str, ...], dict[str, int]] | None = None
) -> tuple[DataFrame, int]:
    """Read survey exports from header CSV files into the typed 29-column survey.

    Columns bind by the header of each file, so files may order them
    differently or lack some; the tokens NA, None, null, nan and empty fields
    read as null before casting. Returns the survey and the number of distinct
    source columns. A missing path is an error. ``extras`` names further source
    columns and what they are called in the survey, which follow as text.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    headers = csv_headers(spark, path) if headers is None else headers
    divisible = set(divisible_files(spark, {file: size for files in headers.values() for file, size in files.items()}))
    fields = [(n, n, t) for n, t in SURVEY_FIELDS] + [(n, called, T.StringType()) for n, called in (extras or {}).items()]
    parts = []
    groups = [(header, [f for f in files if (f in divisible) == divided], divided) for header, files in headers.items() for divided in (True, False)]
    for header, files, divided in groups:
        if not files:
            continue
        raw, cols = _read_csv(spark, files, multiLine=not divided), []
        for name, called, dtype in fields:
            c = F.col(f"`{name}`") if name in header else F.lit(None).cast("string")
            clean = F.when(~c.isin(*MISSING_TOKENS), c)
            if isinstance(dtype, T.TimestampType):
                typed = F.to_timestamp(clean)
            elif isinstance(dtype, T.LongType):
                typed = clean.cast("double").cast("bigint")
            else:
                typed = clean.cast(dtype)
            cols.append(typed.alias(called))
        parts.append(raw.select(*cols))
    nothing = T.StructType([T.StructField(called, t) for _, called, t in fields])
    survey = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], nothing)
    return survey, len({c for header in headers for c in header})


def scan_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered catalogue from JSON array files; keep the 12 catalogue columns.

    Extra keys are dropped. A key that some records lack reads as null there; one that no
    record has is left out, so that the check of required columns can name it.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    files = spark.read.option("multiLine", True).option("recursiveFileLookup", True)
    keys = set(files.option("primitivesAsString", True).json(path).columns)
    return files.schema(CATALOG_SCHEMA).json(path).select(*[c for c in vocab.CATALOG_COLUMNS if c in keys])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by :func:`write_csv` back with ``schema`` (by name)."""
    raw = _read_csv(spark, path, nullValue=NULL_TOKEN)
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.TimestampType):
                cols.append(F.to_timestamp(c).alias(f.name))
            elif isinstance(f.dataType, T.StringType):
                marked = c.rlike(rf"^\\N{TEXT_MARK}+$")
                cols.append(F.when(marked, F.substring(c, F.lit(1), F.char_length(c) - 1)).otherwise(c).alias(f.name))
            else:
                cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


# ---------------------------------------------------------------------- sinks

def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV (no index column) into a new folder, as gzip files of at most ``FILE_ROWS`` rows.

    Timestamps are written as ISO-8601 UTC text and nulls as ``NULL_TOKEN``, so
    that they and empty strings read back exactly.
    """
    texts = {
        f.name: F.when(F.col(f"`{f.name}`").rlike(rf"^\\N{TEXT_MARK}*$"), F.concat(F.col(f"`{f.name}`"), F.lit(TEXT_MARK))).otherwise(F.col(f"`{f.name}`"))
        for f in df.schema if isinstance(f.dataType, T.StringType)
    }
    (
        df.withColumns(texts).write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", '""')
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_ROWS)
        .csv(path)
    )


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object file (nulls kept)."""
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
