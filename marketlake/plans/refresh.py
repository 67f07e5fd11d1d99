"""Keeping the stored models current: full refresh, incremental runs and replay.

Stored layout under one warehouse folder::

    raw/            raw history, append-only, partitioned by extraction day
    stats_fact/     } partitioned by extraction day, clustered by market,
    outcomes_fact/  } maintained by keyed upserts past each table's own
    mart/           } high-water mark; times replaced later lie apart in them
    checks/         one status row per check and run
    runs/           completed load runs, so a rerun does not append twice

The dimension is a catalog table replaced as a whole on every run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import checks as Q
from marketlake.operators import markets as M
from marketlake.schemas import MART_KEY, OUTCOMES_KEY, STATS_KEY
from marketlake.session import new_location
from marketlake.sources.tables import (
    DAY,
    append_raw,
    deal_by_day,
    high_water_mark,
    high_water_mark_filter,
    materialize,
    merge_upsert,
    newest_day,
    path_exists,
    read_model,
    read_raw,
    replace_table,
    replace_times,
    replaced_path,
    with_day,
    write_partitioned_clustered,
)

# Every model with the models it is built from, in build order.
UPSTREAM = {
    "staging": (),
    "dimension": ("staging",),
    "stats_fact": ("staging",),
    "outcomes_fact": ("staging",),
    "mart": ("dimension", "stats_fact", "outcomes_fact"),
}
BUILD_LAYERS = (("staging",), ("dimension", "stats_fact", "outcomes_fact"), ("mart",))
CHECK_LOG = "check_id string, model string, test string, failures bigint, status string"


@dataclass
class Warehouse:
    """Locations of one set of stored models."""

    spark: SparkSession
    root: str
    name: str = field(default_factory=lambda: f"wh_{uuid.uuid4().hex[:10]}")

    @classmethod
    def create(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        return cls(spark, new_location(spark, label))

    def path(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    @property
    def raw_path(self) -> str:
        return self.path("raw")

    @property
    def dimension_table(self) -> str:
        return f"{self.name}_dimension"

    @property
    def staging_view(self) -> str:
        return f"{self.name}_staging"

    def exists(self, part: str) -> bool:
        return path_exists(self.spark, self.path(part))

    def read(self, part: str, keep_day: bool = False) -> DataFrame:
        if part in ("stats_fact", "outcomes_fact", "mart"):
            return read_model(self.spark, self.path(part), keep_day)
        df = self.spark.read.parquet(self.path(part))
        return df if keep_day else df.drop(DAY)

    def dimension(self) -> DataFrame:
        return self.spark.table(self.dimension_table)

    def has_dimension(self) -> bool:
        return self.spark.catalog.tableExists(self.dimension_table)

    def raw(self) -> DataFrame:
        return read_raw(self.spark, self.raw_path)

    def staged_with_day(self) -> DataFrame:
        """Staging rows plus the raw partition day, so mark filters prune folders."""
        raw = read_raw(self.spark, self.raw_path, keep_day=True)
        return raw.select(*[F.col(s).alias(d) for s, d in M.STAGING_NAMES.items()], DAY)

    def define_staging_view(self) -> str:
        """Register the staging model as a view over the raw folder.

        The view stores only its SQL, so every read lists the raw folder again
        and sees rows appended after it was defined.  Nothing is stored for it.
        """
        cols = ", ".join(f"`{s}` AS `{d}`" for s, d in M.STAGING_NAMES.items())
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {self.staging_view} AS "
                       f"SELECT {cols} FROM parquet.`{self.raw_path}`")
        return self.staging_view

    def checks_log(self) -> DataFrame:
        return self.read("checks")


def load_raw(wh: Warehouse, rows: DataFrame, loaded_at=None, load_id: str | None = None) -> None:
    """Append rows to the warehouse's raw history (creating it when absent), once per ``load_id``."""
    append_raw(rows, wh.raw_path, loaded_at, load_id)


def record_checks(wh: Warehouse, report: DataFrame, run_id: str) -> list:
    """Store a check report under ``run_id`` and return its rows."""
    return store_check_rows(wh, report.collect(), run_id)


def store_check_rows(wh: Warehouse, rows: list, run_id: str) -> list:
    """Store the status rows of checks that already ran."""
    out = wh.spark.createDataFrame(rows, CHECK_LOG).withColumn("run_id", F.lit(run_id))
    out.coalesce(1).write.mode("append").parquet(wh.path("checks"))
    return rows


def model_checks(*models: str) -> list:
    return [c for c in Q.PROJECT_CHECKS if c[0] in models]


def model_frames(wh: Warehouse, with_mart: bool = True) -> dict[str, DataFrame]:
    frames = {
        "staging": wh.spark.table(wh.define_staging_view()),
        "dimension": wh.dimension(),
        "stats_fact": wh.read("stats_fact"),
        "outcomes_fact": wh.read("outcomes_fact"),
    }
    if with_mart:
        frames["mart"] = wh.read("mart")
    return frames


def run_concurrently(*steps: Callable[[], object], threads: int = 4) -> list:
    """Run independent Spark jobs from several threads so they share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(steps)))) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


def store_stats_fact(staged: DataFrame, path: str) -> None:
    """Store the stats fact of ``staged`` by day and market, moving each row once."""
    write_partitioned_clustered(M.market_stats_fact(deal_by_day(staged), DAY), path, dealt=True)


def store_outcomes_fact(staged: DataFrame, path: str) -> None:
    """Store the outcomes fact of ``staged`` by day and market; rows move once, with their outcomes in one list."""
    write_partitioned_clustered(M.outcomes_fact(M.explode_outcomes(deal_by_day(staged), DAY), DAY), path, dealt=True)


def gated_refresh(wh: Warehouse, staged: DataFrame, run_id: str, threads: int = 4) -> DataFrame:
    """Build the models from ``staged`` in dependency order, each only if all it is built on passed its checks.

    The checks of a model run right after it is built.  A model with a failed
    or skipped model upstream is skipped with its checks and its stored table
    stays as it was; other branches go on.  The checks are recorded under
    ``run_id`` after every layer.  Returns one row per model and check:
    ``node``, ``kind``, ``failures`` and ``status``.
    """
    spark = wh.spark

    def build(model: str) -> DataFrame:
        if model == "staging":
            return staged
        if model == "dimension":
            replace_table(spark, M.market_dimension(staged), wh.dimension_table, wh.path("dimension"))
            return wh.dimension()
        if model == "mart":
            write_partitioned_clustered(M.build_mart(wh.read("outcomes_fact"), wh.read("stats_fact"), wh.dimension(),
                                                     stats_cover_outcomes=True), wh.path(model))
        else:
            {"stats_fact": store_stats_fact, "outcomes_fact": store_outcomes_fact}[model](staged, wh.path(model))
        return wh.read(model)

    def build_and_check(model: str) -> tuple[str, list]:
        return model, Q.quality_report({model: build(model)}, model_checks(model)).collect()

    blocked, nodes = set(), []
    for layer in BUILD_LAYERS:
        ready = [m for m in layer if not blocked.intersection(UPSTREAM[m])]
        found = dict(run_concurrently(*[partial(build_and_check, m) for m in ready], threads=threads))
        log = []
        for model in layer:
            rows = found.get(model)
            if rows is None:
                rows = [(Q.check_id(*c), model, c[1], None, "skipped") for c in model_checks(model)]
            if any(failures is None or failures > 0 for _, _, _, failures, _ in rows):
                blocked.add(model)
            nodes.append((model, "model", None, "built" if model in found else "skipped"))
            nodes += [(check, "check", failures, status) for check, _, _, failures, status in rows]
            log += [tuple(r) for r in rows]
        store_check_rows(wh, log, run_id)
    return spark.createDataFrame(nodes, "node string, kind string, failures bigint, status string")


def build_models(wh: Warehouse, staged: DataFrame, threads: int = 4) -> None:
    """Replace the dimension, both facts and the mart by models of ``staged``."""
    run_concurrently(
        lambda: replace_table(wh.spark, M.market_dimension(staged), wh.dimension_table, wh.path("dimension")),
        lambda: store_stats_fact(staged, wh.path("stats_fact")),
        lambda: store_outcomes_fact(staged, wh.path("outcomes_fact")),
        threads=threads)
    mart = M.build_mart(wh.read("outcomes_fact"), wh.read("stats_fact"), wh.dimension(), stats_cover_outcomes=True)
    write_partitioned_clustered(mart, wh.path("mart"))


def full_refresh(wh: Warehouse, run_id: str = "full_refresh", on_error: str = "record",
                 threads: int = 4) -> DataFrame:
    """Rebuild every model from the whole raw history, then run the checks.

    Targets are replaced, not merged.  The dimension and the two facts do not
    depend on each other and are built concurrently; the mart is then built
    from the stored facts and dimension, so raw history is aggregated once per
    model.  With ``on_error="stop"`` nothing is built on a model that fails a
    check (see ``gated_refresh``), and the refresh ends with an error.
    Returns one row per model with its row count.
    """
    if on_error not in ("record", "stop"):
        raise ValueError("on_error must be 'record' or 'stop'")
    spark = wh.spark
    staged = spark.table(wh.define_staging_view())
    if on_error == "stop":
        nodes = gated_refresh(wh, staged, run_id, threads).collect()
        bad = [r.node for r in nodes if r.status == "error"]
        if bad:
            raise RuntimeError(f"full refresh stopped by failing checks: {bad}")
        return _row_counts(model_frames(wh), threads)
    build_models(wh, staged, threads)
    frames = model_frames(wh)
    record_checks(wh, Q.quality_report(frames), run_id)
    return _row_counts(frames, threads)


def _row_counts(frames: dict[str, DataFrame], threads: int) -> DataFrame:
    counts = run_concurrently(*[(lambda m=m, df=df: (m, df.count())) for m, df in frames.items()],
                              threads=threads)
    return frames["staging"].sparkSession.createDataFrame(counts, "model string, rows bigint")


def _mark(wh: Warehouse, part: str):
    """Largest time a stored model holds, read from its newest day only."""
    found = [newest_day(wh.spark, p) for p in (wh.path(part), replaced_path(wh.path(part)))]
    day = max((d for d in found if d), default=None)
    return high_water_mark(wh.read(part, keep_day=True).where(F.col(DAY) == F.lit(day).cast("date"))) if day else None


def _run_done(wh: Warehouse, run_id: str) -> bool:
    if not wh.exists("runs"):
        return False
    return wh.read("runs").where(F.col("run_id") == run_id).limit(1).count() > 0


def incremental_run(wh: Warehouse, new_rows: DataFrame | None, run_id: str,
                    loaded_at: dt.datetime | None = None, on_error: str = "record") -> list:
    """Apply one load run to the stored models.

    1. Append the run's rows to raw history (skipped when ``run_id`` already
       completed, so a rerun appends nothing).
    2. Replace the dimension: the newest row per market over the old
       dimension and the rows just loaded (late ones included), which equals a
       rebuild from all history because the newest-row pick is associative.
    3. Upsert the stats and outcomes facts with the staged rows strictly
       newer than each table's own mark, read with a partition-day bound.
    4. Upsert the mart with the fact rows newer than the mart's mark, joined
       to the dimension of this run.
    5. Each model's new rows are checked before anything is built on them, and
       the report is recorded under ``run_id``.  With ``on_error="stop"`` a
       failing check records the report so far and stops the run before the
       writes that depend on the model.

    Returns the recorded check rows.
    """
    if on_error not in ("record", "stop"):
        raise ValueError("on_error must be 'record' or 'stop'")
    spark = wh.spark
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    appended = False
    if new_rows is not None and not _run_done(wh, run_id):
        load_raw(wh, new_rows, loaded_at, run_id)
        appended = True
    staged = wh.staged_with_day()
    marks = {p: _mark(wh, p) for p in ("stats_fact", "outcomes_fact", "mart")}

    report = []

    def check(frames: dict[str, DataFrame]) -> None:
        rows = Q.quality_report(frames, model_checks(*frames)).collect()
        report.extend(rows)
        bad = [r.check_id for r in rows if r.status == "error"]
        if bad and on_error == "stop":
            store_check_rows(wh, report, run_id)
            raise RuntimeError(f"run {run_id} stopped by failing checks: {bad}")

    # The run's own rows, staged directly: finding them again in raw history
    # would scan every day, since the load time is not a partition column.
    new_staged = M.stage_markets(new_rows) if appended else None
    if new_staged is not None:
        check({"staging": new_staged})
    # Dimension.
    if new_staged is not None or not wh.has_dimension():
        source = new_staged if (new_staged is not None and wh.has_dimension()) else staged.drop(DAY)
        latest = M.latest_market_attributes(source)
        if wh.has_dimension():
            old = wh.dimension().select(
                "market_slug",
                F.struct("data_extracted_at", "market_title", "market_url", "categories").alias("latest"))
            latest = old.unionByName(latest).groupBy("market_slug").agg(F.max("latest").alias("latest"))
        dim = latest.select("market_slug", "latest.market_title", "latest.market_url",
                            "latest.categories", "latest.data_extracted_at")
        replace_table(spark, dim, wh.dimension_table, wh.path("dimension"))
    # Facts.
    src_stats = high_water_mark_filter(staged, marks["stats_fact"]).drop(DAY)
    src_outcomes = high_water_mark_filter(staged, marks["outcomes_fact"]).drop(DAY)
    work = wh.path(f"work/{run_id}")
    new_stats = materialize(M.market_stats_fact(src_stats), f"{work}/stats_fact")
    new_outcomes = materialize(M.outcomes_fact(M.explode_outcomes(src_outcomes)), f"{work}/outcomes_fact")
    check({"dimension": wh.dimension(), "stats_fact": new_stats, "outcomes_fact": new_outcomes})
    steps = []
    if not new_stats.isEmpty():
        steps.append(lambda: merge_upsert(spark, new_stats, wh.path("stats_fact"), STATS_KEY))
    if not new_outcomes.isEmpty():
        steps.append(lambda: merge_upsert(spark, new_outcomes, wh.path("outcomes_fact"), OUTCOMES_KEY))
    if steps:
        run_concurrently(*steps)
    # Mart.
    mart_mark = marks["mart"]
    o = high_water_mark_filter(wh.read("outcomes_fact", keep_day=True), mart_mark).drop(DAY) \
        if wh.exists("outcomes_fact") else None
    if o is not None:
        s = high_water_mark_filter(wh.read("stats_fact", keep_day=True), mart_mark).drop(DAY)
        new_mart = materialize(M.build_mart(o, s, wh.dimension()), f"{work}/mart")
        if not new_mart.isEmpty():
            merge_upsert(spark, new_mart, wh.path("mart"), MART_KEY)
        check({"mart": new_mart})
    rows = store_check_rows(wh, report, run_id)
    if appended:
        spark.createDataFrame([(run_id, loaded_at)], "run_id string, loaded_at timestamp") \
            .write.mode("append").parquet(wh.path("runs"))
    return rows


def with_retry(step: Callable[[], object], retries: int = 1, delay_seconds: float = 120.0):
    """Run ``step``; on failure wait ``delay_seconds`` and try again, ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_seconds)
    return None


# --- Replay of a whole load history -----------------------------------------

def _running_mark(rows: DataFrame, run_col: str, time_col: str) -> DataFrame:
    """Per run: the largest ``time_col`` over all strictly earlier runs.

    Computed over one row per load run, per range of runs (see
    ``operators.ordered.running_max``), so a long load history never sits in
    one task.
    """
    from marketlake.operators.ordered import running_max
    per_run = rows.groupBy(run_col).agg(F.max(time_col).alias("_run_max"))
    return running_max(per_run, run_col, "_run_max", "_mark").select(run_col, "_mark")


def _accepted(rows: DataFrame, marks: DataFrame, run_col: str, time_col: str) -> DataFrame:
    return (rows.join(marks, run_col)
            .where(F.col("_mark").isNull() | (F.col(time_col) > F.col("_mark")))
            .drop("_mark"))


def replay_incremental_refresh(raw: DataFrame, run_col: str = "loaded_at",
                               store: Callable[[DataFrame, str], DataFrame] | None = None
                               ) -> dict[str, DataFrame]:
    """The models an incremental refresh would hold after applying every load
    run of ``raw`` in ``run_col`` order, computed in one set-based pass.

    Each fact keeps its own mark, the largest time it holds, and only takes
    rows strictly newer; since every row newer than the mark is taken, a
    table's mark before run r is the largest time of all rows loaded in
    earlier runs (over exploded outcome rows for the outcomes fact and the
    mart).  So a row reaches a fact exactly when its time exceeds that running
    maximum, and all rows of one key arrive in the same run.  The mart row of
    an outcome takes the dimension as of the run that wrote it: the newest row
    of its market over all runs so far, a per-market running maximum over one
    row per (market, run).

    Returns the stats fact, outcomes fact and mart, plus ``checks``: the
    fifteen checks over each run's new rows, one row per run and check.
    ``store(df, name)``, when given, stores the run-tagged facts and mart
    once (returning the stored copy) so the models and the check log are
    derived from stored tables instead of recomputing the replay.
    """
    staged = raw.select(*[F.col(s).alias(d) for s, d in M.STAGING_NAMES.items()], run_col)
    exploded = (staged.select("market_slug", "data_extracted_at", run_col, F.inline("outcomes"))
                .select("market_slug", F.col("title").alias("outcome_title"), "probability",
                        "day_change", "data_extracted_at", run_col))
    stats_rows = _accepted(staged, _running_mark(staged, run_col, "data_extracted_at"),
                           run_col, "data_extracted_at")
    outcome_rows = _accepted(exploded, _running_mark(exploded, run_col, "data_extracted_at"),
                             run_col, "data_extracted_at")
    stats_run = (stats_rows.groupBy("market_slug", "data_extracted_at")
                 .agg(F.max("total_volume").alias("total_volume"),
                      F.max("volume_last_24h").alias("volume_last_24h"),
                      F.max("liquidity").alias("liquidity"),
                      F.first(run_col).alias(run_col)))
    outcomes = (outcome_rows.groupBy("market_slug", "outcome_title", "data_extracted_at")
                .agg(F.max("probability").alias("probability"),
                     F.max("day_change").alias("day_change"),
                     F.first(run_col).alias(run_col)))
    if store is not None:
        stats_run, outcomes = run_concurrently(lambda: store(stats_run, "stats_run"),
                                               lambda: store(outcomes, "outcomes_run"))
    stats = stats_run.select("market_slug", "total_volume", "volume_last_24h", "liquidity", "data_extracted_at")
    per_run = M.latest_market_attributes(staged, "market_slug", run_col)
    w = Window.partitionBy("market_slug").orderBy(run_col).rowsBetween(Window.unboundedPreceding, 0)
    dim_asof = per_run.select("market_slug", run_col, F.max("latest").over(w).alias("latest")).select(
        "market_slug", run_col, F.col("latest.market_title").alias("market_title"),
        F.col("latest.categories").alias("categories"))
    mart_run = M.build_mart_asof(outcomes, stats, dim_asof, run_col, keep_run=True)
    if store is not None:
        mart_run = store(mart_run, "mart_run")
    parts = {"staged": staged, "per_run": per_run, "stats_run": stats_run,
             "outcomes_run": outcomes, "mart_run": mart_run}
    return replay_outputs(parts, run_col)


def replay_outputs(parts: dict[str, DataFrame], run_col: str = "loaded_at") -> dict[str, DataFrame]:
    """Models and per-run check log from the run-tagged replay parts."""
    return {
        "stats_fact": parts["stats_run"].select(
            "market_slug", "total_volume", "volume_last_24h", "liquidity", "data_extracted_at"),
        "outcomes_fact": parts["outcomes_run"].select(
            "market_slug", "outcome_title", "probability", "day_change", "data_extracted_at"),
        "mart": parts["mart_run"].drop(run_col),
        "checks": _replay_checks(parts["staged"], parts["per_run"], parts["stats_run"],
                                 parts["outcomes_run"], parts["mart_run"], run_col),
    }


def _replay_checks(staged: DataFrame, per_run: DataFrame, stats: DataFrame, outcomes: DataFrame,
                   mart: DataFrame, run_col: str) -> DataFrame:
    """The fifteen checks over the rows each run adds, one row per run and check.

    The dimension of a run holds one row per market loaded so far, so its
    NULL-slug check fails from the first run that loaded a NULL slug on.
    """
    frames = {"staging": staged, "stats_fact": stats, "outcomes_fact": outcomes, "mart": mart}
    parts = []
    for model, test, cols in Q.PROJECT_CHECKS:
        cid = Q.check_id(model, test, cols)
        if model == "dimension":
            if test == "not_null":
                from marketlake.operators.ordered import running_max
                seen = (per_run.groupBy(run_col)
                        .agg(F.max(F.col("market_slug").isNull().cast("int")).alias("_null")))
                seen = running_max(seen, run_col, "_null", "_seen", inclusive=True)
                parts.append(seen.select(run_col, F.lit(cid).alias("check_id"),
                                         F.col("_seen").cast("bigint").alias("failures")))
            continue
        df = frames[model]
        if test == "not_null":
            counts = df.groupBy(run_col).agg(F.count_if(F.col(cols[0]).isNull()).alias("failures"))
        else:
            counts = (df.groupBy(run_col, *cols).agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1).groupBy(run_col).agg(F.count(F.lit(1)).alias("failures")))
        parts.append(counts.select(run_col, F.lit(cid).alias("check_id"), F.col("failures").cast("bigint")))
    found = reduce(DataFrame.unionByName, parts)
    ids = [Q.check_id(m, t, c) for m, t, c in Q.PROJECT_CHECKS]
    meta = {Q.check_id(m, t, c): (m, t) for m, t, c in Q.PROJECT_CHECKS}
    runs = staged.select(run_col).distinct()
    grid = runs.select(run_col, F.explode(F.array(*[F.lit(i) for i in ids])).alias("check_id"))
    model_of = F.element_at(F.create_map(*[x for i in ids for x in (F.lit(i), F.lit(meta[i][0]))]),
                            F.col("check_id"))
    test_of = F.element_at(F.create_map(*[x for i in ids for x in (F.lit(i), F.lit(meta[i][1]))]),
                           F.col("check_id"))
    out = grid.join(found, [run_col, "check_id"], "left").select(
        F.col(run_col).alias("run"), "check_id", model_of.alias("model"), test_of.alias("test"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    return out.withColumn("status", F.when(F.col("failures") > 0, "error").otherwise("pass"))


# --- Repair after late loads --------------------------------------------------

def changed_times(old: DataFrame, new: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...],
                  time_col: str = "data_extracted_at") -> DataFrame:
    """Per time with a difference: ``added_rows``, whose key only ``new`` has, and ``changed_rows``,
    where a measure differs.  NULLs count as equal in keys and measures."""
    both = (old.select(*keys, *measures, F.lit(False).alias("_new"))
            .unionByName(new.select(*keys, *measures, F.lit(True).alias("_new"))))
    sides = [F.max(F.when(F.col("_new") == side, F.col(m))).alias(f"_{m}_{side}") for m in measures for side in (False, True)]
    differs = reduce(lambda a, b: a | b, [~F.col(f"_{m}_False").eqNullSafe(F.col(f"_{m}_True")) for m in measures])
    rows = both.groupBy(*keys).agg(F.count_if(~F.col("_new")).alias("_old_rows"), *sides)
    return (rows.groupBy(time_col)
            .agg(F.count_if(F.col("_old_rows") == 0).alias("added_rows"),
                 F.count_if((F.col("_old_rows") > 0) & differs).alias("changed_rows"))
            .where("added_rows + changed_rows > 0"))


def backfill_late_loads(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Bring the facts and the mart up to date with rows that were loaded late.

    Incremental runs pass over rows not newer than what a table already holds.
    Only the snapshot times of such rows are computed anew from ``raw``, and
    only times at which something differs are replaced.  Returns the mart's
    differences, one row per time (see ``changed_times``); a second run finds
    none.
    """
    spark, at = wh.spark, "data_extracted_at"
    work = wh.path(f"work/backfill-{uuid.uuid4().hex[:12]}")
    loads = raw.select(F.col("extraction_timestamp").alias(at), "loaded_at").distinct()
    late = loads.join(_running_mark(loads, "loaded_at", at), "loaded_at").where(F.col(at) <= F.col("_mark"))
    late = materialize(with_day(late.select(at).distinct(), at), f"{work}/late_times")
    staged = M.stage_markets(raw).join(late, at, "left_semi")
    stats = materialize(M.market_stats_fact(staged), f"{work}/stats_fact")
    outcomes = materialize(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged))), f"{work}/outcomes_fact")
    mart = materialize(M.build_mart(outcomes, stats, wh.dimension(), stats_cover_outcomes=True), f"{work}/mart")
    changes = {}
    for part, new, keys, measures in (
            ("stats_fact", stats, STATS_KEY, ("total_volume", "volume_last_24h", "liquidity")),
            ("outcomes_fact", outcomes, OUTCOMES_KEY, ("probability", "day_change")),
            ("mart", mart, MART_KEY, ("probability", "total_volume", "liquidity"))):
        old = wh.read(part, keep_day=True).join(late, [DAY, at], "left_semi")
        changes[part] = materialize(changed_times(old, new, keys, measures), f"{work}/{part}_changes")
        replace_times(new.join(changes[part], at, "left_semi"), wh.path(part))
    return changes["mart"]
