"""Stored tables: the raw history, day-partitioned models, upserts and replacement.

Every stored model is a Parquet folder partitioned by ``extracted_date``, the
UTC day of its timestamp, so a day filter prunes whole folders, and rows are
range-partitioned and sorted by market inside each day so that Parquet row
group statistics let a market filter skip most of a day.
"""

from __future__ import annotations

import uuid
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import utc_date
from marketlake.schemas import RAW, RAW_COLUMNS

DAY = "extracted_date"
LOAD = "load_id"
TIME = "time_micros"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, using the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class RunLock:
    """Exclusive lock held by one run: a marker file created atomically.

    Creating the marker fails if it exists, so a second run refuses to start
    while the first holds it.  The run removes only the marker it created.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._held = False

    def __enter__(self) -> "RunLock":
        if not self._fs.createNewFile(self._path):
            raise RuntimeError(f"another run holds {self._path.toString()}")
        self._held = True
        return self

    def __exit__(self, *exc) -> None:
        if self._held:
            self._fs.delete(self._path, False)
            self._held = False


def with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(DAY, utc_date(time_col))


def deal_by_day(df: DataFrame, time_col: str = "data_extracted_at", cluster_by: Sequence[str] = ("market_slug",)) -> DataFrame:
    """Add the day and give each task one range of (day, cluster keys, time), as stored tables are laid out.

    Grouping by these and further columns needs no other shuffle.
    """
    return with_day(df, time_col).repartitionByRange(DAY, *cluster_by, time_col)


def write_partitioned_clustered(df: DataFrame, path: str, time_col: str = "data_extracted_at",
                                cluster_by: Sequence[str] = ("market_slug",),
                                mode: str = "overwrite", dynamic: bool = False, dealt: bool = False) -> None:
    """Store ``df`` partitioned by the UTC day of ``time_col``, clustered by ``cluster_by``.

    Rows are range-partitioned on (day, cluster keys, time) so that one hot
    market is still spread over several tasks by time, then sorted inside each
    task; every output file therefore covers a narrow market range.  ``dealt``
    is for rows that still lie as ``deal_by_day`` has put them.
    """
    out = (df if dealt else deal_by_day(df, time_col, cluster_by)).sortWithinPartitions(DAY, *cluster_by, time_col)
    writer = out.write.mode(mode).partitionBy(DAY)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, keep_day: bool = False) -> DataFrame:
    """Read a day-partitioned table; the partition column is dropped unless asked for."""
    df = spark.read.parquet(path)
    return df if keep_day else df.drop(DAY)


def append_raw(rows: DataFrame, raw_path: str, loaded_at=None, load_id: str | None = None) -> None:
    """Append snapshot rows to raw history, creating the table when absent.

    ``loaded_at`` is the load's own time, one value for the whole load; by
    default the rows' own ``loaded_at`` is kept, or the query's
    ``current_timestamp`` is used for rows without one.  Nothing is deduplicated,
    files of other loads are never rewritten, and the table is partitioned by
    the extraction day so that later filters on time prune folders.  Below its
    day each load has a partition of its own: a load repeated under the same
    ``load_id`` after a failure replaces what it had written.
    """
    if loaded_at is not None:
        stamp = F.lit(loaded_at).cast("timestamp")
    elif "loaded_at" in rows.columns:
        stamp = F.col("loaded_at").cast("timestamp")
    else:
        stamp = F.current_timestamp()
    cols = [F.col(c).cast(RAW[c].dataType).alias(c) if c in rows.columns else
            F.lit(None).cast(RAW[c].dataType).alias(c) for c in RAW_COLUMNS[:-1]]
    out = rows.select(*cols, stamp.alias("loaded_at"))
    (with_day(out, "extraction_timestamp").withColumn(LOAD, F.lit(load_id or uuid.uuid4().hex))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, LOAD).parquet(raw_path))


def read_raw(spark: SparkSession, raw_path: str, keep_day: bool = False) -> DataFrame:
    """Read raw history in its declared column order (empty before the first load)."""
    schema = T.StructType(RAW.fields + [T.StructField(DAY, T.DateType())])
    if not path_exists(spark, raw_path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(raw_path)
    cols = RAW_COLUMNS + ([DAY] if keep_day else [])
    return df.select(*cols)


def replace_table(spark: SparkSession, df: DataFrame, table: str, location_root: str) -> str:
    """Replace catalog table ``table`` with the full result of ``df``.

    The rows are written to a new folder first; only then is the table
    pointed at it, a single catalog change, so readers see either the old or
    the new rows and never a mix.  Returns the new folder.
    """
    location = f"{location_root.rstrip('/')}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return location


def newest_day(spark: SparkSession, path: str) -> str | None:
    """Latest day folder of a day-partitioned table, from the folder names alone."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((n.partition("=")[2] for n in names if n.startswith(f"{DAY}=2")), default=None)


def high_water_mark(target: DataFrame, time_col: str = "data_extracted_at"):
    """Largest ``time_col`` already in the target, or None for an empty target."""
    return target.agg(F.max(time_col).alias("mark")).first()["mark"]


def high_water_mark_filter(source: DataFrame, mark, time_col: str = "data_extracted_at",
                           day_col: str | None = DAY) -> DataFrame:
    """Rows strictly newer than ``mark``; every row when there is no mark.

    The mark is a literal, so the comparison reaches the Parquet scan, and the
    same bound on the partition day prunes whole older folders.
    """
    if mark is None:
        return source
    out = source.where(F.col(time_col) > F.lit(mark))
    if day_col and day_col in source.columns:
        out = out.where(F.col(day_col) >= utc_date(F.lit(mark)))
    return out


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored copy.

    This cuts the lineage at a table in the shared storage folder, so a lost
    executor never forces the upstream work to be redone, and the result can
    be joined with itself safely.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_unique_source_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise if a key occurs twice in an upsert source (NULL keys never match)."""
    complete = source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    dup = complete.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"upsert source holds key {tuple(dup[0][k] for k in keys)} more than once")


def replaced_path(target_path: str) -> str:
    """Folder of the times replaced since a stored table was last written whole.

    It lies inside the table's own folder, so writing the table anew clears it,
    and its name keeps plain reads of the table out of it.
    """
    return f"{target_path.rstrip('/')}/_replaced/times"


def replace_times(source: DataFrame, target_path: str, time_col: str = "data_extracted_at",
                  cluster_by: Sequence[str] = ("market_slug",)) -> None:
    """Replace all rows of the day-partitioned target at the times of ``source`` by those of ``source``.

    Unlike an upsert this also replaces rows with a NULL in their key.  Each
    time gets a folder of its own, which ``read_model`` prefers to the rows
    stored by day, so nothing else of the day is read or rewritten, and
    repeating a replacement changes nothing.  Upserts go to the rows stored by
    day; they may only bring times that were never replaced.
    """
    if not path_exists(source.sparkSession, target_path):
        write_partitioned_clustered(source, target_path, time_col, cluster_by)
        return
    keys = [DAY, TIME]
    rows = with_day(source.where(F.col(time_col).isNotNull()), time_col).withColumn(TIME, F.unix_micros(time_col))
    (rows.hint("rebalance", TIME).sortWithinPartitions(*keys, *cluster_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
     .parquet(replaced_path(target_path)))


def replaced_times(spark: SparkSession, target_path: str) -> list[int]:
    """Times of a stored table that were replaced, in microseconds, from the folder names alone."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{replaced_path(target_path)}/{DAY}=*/{TIME}=*")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName().partition("=")[2]) for s in fs.globStatus(hpath) or [])


def read_model(spark: SparkSession, path: str, keep_day: bool = False, time_col: str = "data_extracted_at") -> DataFrame:
    """Read a day-partitioned table with its replaced times (see ``replace_times``)."""
    df = spark.read.parquet(path)
    times = replaced_times(spark, path)
    if times:
        kept = df.where(F.coalesce(~F.unix_micros(time_col).isin(times), F.lit(True)))
        df = kept.unionByName(spark.read.parquet(replaced_path(path)).drop(TIME), allowMissingColumns=True)
    return df if keep_day else df.drop(DAY)


def merge_upsert(spark: SparkSession, source: DataFrame, target_path: str, keys: Sequence[str],
                 time_col: str = "data_extracted_at", cluster_by: Sequence[str] = ("market_slug",)) -> None:
    """Upsert ``source`` into the day-partitioned table at ``target_path``.

    Target rows whose key equals a source key are replaced, other rows stay,
    unmatched source rows are inserted; a NULL key component never matches.
    Only the days the source touches are read and rewritten (dynamic partition
    overwrite): new files are staged and the touched day folders are swapped
    in at commit, after every task has read the old ones.  A missing target
    is created from the source.  The source is first stored next to the
    target so the merge reads it as a table.
    """
    check_unique_source_keys(source, keys)
    source = materialize(source, f"{target_path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}")
    if not path_exists(spark, target_path):
        write_partitioned_clustered(source, target_path, time_col, cluster_by)
        return
    days = [r[0] for r in with_day(source, time_col).select(DAY).distinct().collect()]
    if not days:
        return
    target = spark.read.parquet(target_path).where(F.col(DAY).isin(days))
    cols = [c for c in target.columns if c != DAY]
    kept = target.drop(DAY).join(source.select(*keys), list(keys), "left_anti").select(*cols)
    merged = kept.unionByName(source.select(*cols))
    write_partitioned_clustered(merged, target_path, time_col, cluster_by, mode="overwrite", dynamic=True)
