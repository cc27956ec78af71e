"""Run a job from the command line (``spark-submit`` or ``python -m volumecast``).

    python -m volumecast run JOB TABLES_DIR [--output PATH] [--show N]
    python -m volumecast monthly-cycle TABLES_DIR --log PATH [--as-of DATE] [--run-ts TIMESTAMP]
    python -m volumecast refresh-rollup SOURCE TARGET PROGRESS [--daily] [--format parquet|csv]
    python -m volumecast load-exports SOURCE ROOT [--format csv|parquet]
    python -m volumecast list
"""

from __future__ import annotations

import argparse
import dataclasses
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    from volumecast.plans import jobs

    parser = argparse.ArgumentParser(prog="volumecast")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    run.add_argument("--show", type=int, default=50)
    cyc = sub.add_parser("monthly-cycle", help="retrain, forecast, log and total")
    cyc.add_argument("tables_dir")
    cyc.add_argument("--log", required=True, help="prediction log folder")
    cyc.add_argument("--as-of", type=date.fromisoformat, help="last complete day (default: yesterday)")
    cyc.add_argument("--run-ts", type=datetime.fromisoformat, help="run stamp for the log (default: now)")
    ref = sub.add_parser("refresh-rollup", help="fold newly arrived export files into a rollup")
    ref.add_argument("source")
    ref.add_argument("target")
    ref.add_argument("progress")
    ref.add_argument("--daily", action="store_true", help="total per day instead of per queue")
    ref.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    load = sub.add_parser("load-exports", help="load newly arrived export files into the ticket table")
    load.add_argument("source")
    load.add_argument("root", help="folder of the ticket table, quarantine, ledger and progress")
    load.add_argument("--format", default="csv", choices=["parquet", "csv"])
    sub.add_parser("list", help="list the batch jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    spark = SparkSession.builder.appName(f"volumecast-{args.command}").getOrCreate()
    if args.command == "run":
        df = jobs()[args.job](spark, args.tables_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "monthly-cycle":
        from volumecast.plans.monthly import run_monthly_cycle
        from volumecast.plans.settings import DEFAULTS
        from volumecast.plans.workspace import TicketWorkspace
        # The clock is read once, so every step of the run sees the same stamp.
        now = datetime.now().replace(microsecond=0)
        as_of = args.as_of or (now.date() - timedelta(days=1))
        settings = dataclasses.replace(DEFAULTS, as_of=as_of, run_ts=args.run_ts or now)
        ws = TicketWorkspace(spark, args.tables_dir, settings)
        run_monthly_cycle(ws, args.log).show(truncate=False)
    elif args.command == "refresh-rollup":
        from volumecast.streaming.rollups import refresh_rollup
        refresh_rollup(spark, args.source, args.target, args.progress,
                       by_queue=not args.daily, fmt=args.format).awaitTermination()
    elif args.command == "load-exports":
        from volumecast.streaming.loader import ExportLoader
        ExportLoader(spark, args.root).run(args.source, fmt=args.format).awaitTermination()


if __name__ == "__main__":
    main()
