"""DataFrame-level helpers: dense ordinals, size-checked broadcasts, scratch folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
#: Rows that one task of a shuffle takes on average at most, so that it can sort whole respondents in memory.
TASK_ROWS = 150_000
#: Ranges that a column's profile can tell apart.
PROFILE_RANGES = 2048


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt(df: DataFrame, rows: int, *keys: str, always: bool = False) -> DataFrame:
    """``df`` shuffled by ``keys`` into tasks of about ``TASK_ROWS`` of ``rows`` rows.

    If the session's number of shuffle partitions is large enough, ``df`` is left as it is. The next
    join, window or grouping by ``keys`` then shuffles it as usual, else it takes this shuffle over.
    With ``always``, ``df`` is shuffled in any case, and Spark won't merge its tasks into larger ones.
    """
    tasks = -(-rows // TASK_ROWS)
    if always:
        return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
    return df.repartition(tasks, *keys) if tasks > _partitions(df.sparkSession) else df


def ordinal_within(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "ordinal",
    tie_break: bool = True,
) -> DataFrame:
    """Add a gap-free 1-based ordinal of each row in ``order`` within ``groups``.

    Rows are range-partitioned on (groups, order, input position) so that even
    one group holding most rows is spread over many tasks. Each partition is
    sorted locally; its row index comes from ``monotonically_increasing_id``.
    A small table with one row per partition and group holds the rows of the
    group in earlier partitions and the group's first index in this one, which
    turn the local index into the rank within the group.
    Rows that tie on ``order`` are numbered in input order, which only
    matters when they are otherwise identical. The numbered rows are
    written once to the shared folder, which triggers a job.
    """
    spark = df.sparkSession
    parts = _partitions(spark)
    keyed = df.withColumn("_tie", F.monotonically_increasing_id()) if tie_break else df
    sort_cols = [F.col(g) for g in groups] + [_as_col(o) for o in order]
    if tie_break:
        sort_cols.append(F.col("_tie"))
    numbered = (
        keyed.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The numbering is read twice (counts and rows); writing it once to the
    # shared folder fixes one numbering for both and survives lost executors.
    staged = materialise(numbered, "ordinal").withColumn("_part", F.shiftright(F.col("_pos"), _LOCAL_BITS))
    # Count rows per (group, partition); this table is bounded by
    # partitions + groups because the data is range-sorted by group first.
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = staged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_part").alias("_opart"),
        # rank of the group's first row in this partition, minus its local index
        (F.col("_offset") - F.col("_first")).alias("_offset"),
    )
    # Groups may hold nulls, so they match with null-safe equality. Without groups
    # there is one offset per partition, which is always small enough to broadcast.
    offsets = offsets if groups else F.broadcast(offsets)
    cond = [F.col("_part") == F.col("_opart")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    joined = staged.join(offsets, cond, "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + local + F.lit(1)).alias(name),
    )
    return out


def order_profile(spark: SparkSession, order: str) -> list[Column]:
    """What :func:`ordinal_by_ranges` must know of a column, as aggregates that another scan can observe."""
    ranges = max(PROFILE_RANGES, 4 * _partitions(spark))
    shares = [i / ranges for i in range(1, ranges)]
    return [F.percentile_approx(F.col(order).cast("double"), shares, 4 * ranges).alias("cuts"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(order).isNull()).alias("missing")]


def ordinal_by_ranges(df: DataFrame, order: str, name: str = "ordinal", profile: dict | None = None) -> DataFrame:
    """Add a gap-free 1-based ordinal of each row in the order of a numeric column, nulls first.

    Quantiles of the column fix ranges of about equal size, some for each task. Rows are counted per range, and
    the few counts are broadcast as offsets; each row then needs only its place within its
    range. Nothing is stored: counting reads one column, and one shuffle orders the rows.
    Rows that tie are numbered in input order. If null or one value fills a whole range,
    :func:`ordinal_within` numbers the rows, which spreads ties over many tasks.
    ``profile`` holds the values of :func:`order_profile`, if an earlier scan has found them.
    """
    profile = profile or df.agg(*order_profile(df.sparkSession, order)).first().asDict()
    cuts, rows, missing = profile["cuts"] or [0.0], profile["rows"], profile["missing"]
    wanted = 4 * max(_partitions(df.sparkSession), -(-rows // TASK_ROWS))
    step = max(1, (len(cuts) + 1) // wanted)
    cuts = cuts[step - 1::step]
    ranges = len(cuts) + 1
    if missing * ranges > rows or (rows > ranges and len(set(cuts)) < len(cuts)):
        return ordinal_within(df, [order], name=name)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    keyed = df.withColumns({"_key": F.col(order).cast("double"), "_tie": F.monotonically_increasing_id()})
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep").transform(keyed)
    ranged = ranged.withColumn("_range", F.when(F.col("_key").isNull(), -1).otherwise(F.col("_range").cast("int")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order, "_tie"))
    return dealt(ranged, rows, "_range").withColumn("_place", place).join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_before") + F.col("_place")).alias(name)
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    It is ``spark.checkpoint.dir`` when the cluster names one. Only a local
    session without that setting gets a fresh folder of its own, which is
    then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="wellcrest-")
    sc.setCheckpointDir(d)
    return d


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each query once it has ended.

    Otherwise they stay on the executors' disks for as long as the session knows the DataFrame.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _stored(df: DataFrame, path: str) -> DataFrame:
    with shuffles_dropped(df.sparkSession):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh location in the shared folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and
    keeps later reads columnar: they load only the columns they use and
    push their filters into the scan.
    """
    return _stored(df, fresh_path(df.sparkSession, label))


@contextmanager
def materialised_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` as :func:`materialise` stores it, for this block only: its files are deleted afterwards."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(fresh_path(spark, label))
    try:
        yield _stored(df, path.toString())
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions from parallel driver threads; results in order.

    Spark schedules the jobs side by side, which hides per-job latency. The
    first exception, in the order of ``actions``, is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        outcomes = []
        for f in futures:
            try:
                outcomes.append((f.result(), None))
            except Exception as e:
                outcomes.append((None, e))
    for _, err in outcomes:
        if err is not None:
            raise err
    return [r for r, _ in outcomes]
