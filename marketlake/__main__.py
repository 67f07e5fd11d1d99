"""Command line: ``python -m marketlake <command> ...``.

Commands
--------
load        append a table of snapshot rows to a warehouse's raw history
refresh     rebuild every model of a warehouse from its raw history
run         one scheduled ten-minute run: ingest the landed files stamped
            with ``--at`` from a table of landed files, refresh incrementally
stream      keep a warehouse current from a landing folder of JSON files
report      print the fifteen checks over a warehouse's models

The warehouse folder should sit on shared storage.  The dimension is a
catalog table; with a persistent catalog it is reused across runs, otherwise
the first run of a new process rebuilds it from raw history.
"""

from __future__ import annotations

import argparse
import datetime as dt

from marketlake.operators import checks as Q
from marketlake.plans.pipeline import run_scheduled
from marketlake.plans.refresh import Warehouse, full_refresh, load_raw, model_frames
from marketlake.session import build_session, prepare


def _warehouse(spark, args) -> Warehouse:
    return Warehouse(spark, args.warehouse, name=args.name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--warehouse", required=True, help="warehouse folder")
    parser.add_argument("--name", default="marketlake", help="catalog prefix of the warehouse tables")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load")
    p.add_argument("--rows", required=True, help="Parquet table of snapshot rows")
    sub.add_parser("refresh")
    p = sub.add_parser("run")
    p.add_argument("--landed", required=True, help="Parquet table of landed files (file_path, landed_at, body)")
    p.add_argument("--at", required=True, help="logical time, e.g. 2025-03-17T10:00:00Z")
    p = sub.add_parser("stream")
    p.add_argument("--landing", required=True, help="landing folder of JSON files")
    p.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    p.add_argument("--every", default="10 minutes", help="trigger interval")
    p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    sub.add_parser("report")
    args = parser.parse_args(argv)

    spark = prepare(build_session(master=args.master))
    wh = _warehouse(spark, args)
    if args.command == "load":
        load_raw(wh, spark.read.parquet(args.rows))
    elif args.command == "refresh":
        full_refresh(wh).show(truncate=False)
    elif args.command == "run":
        at = dt.datetime.fromisoformat(args.at.replace("Z", "+00:00"))
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        print(run_scheduled(wh, spark.read.parquet(args.landed), at).count(), "mart rows at", at)
    elif args.command == "stream":
        from marketlake.streaming import feed
        sinks = feed.FeedSinks(spark, wh.path("feed"))
        query = feed.start_feed_ingest(
            spark, args.landing, sinks, args.checkpoint, available_now=args.available_now,
            processing_time=args.every, on_rows=lambda rows, b: feed.refresh_batch(wh, rows, b))
        query.awaitTermination()
    elif args.command == "report":
        Q.quality_report(model_frames(wh)).show(truncate=False)


if __name__ == "__main__":
    main()
