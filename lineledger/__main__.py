"""Command-line entry point for scheduled and manual runs.

    python -m lineledger refresh  --sources DIR --store DIR [--run-date D] [--start D]
    python -m lineledger backfill --sources DIR --store DIR [--family GMM]
    python -m lineledger reload   --sources DIR --store DIR --family GMM --from D --to D
    python -m lineledger rebuild  --sources DIR --store DIR --family GMM
    python -m lineledger replay   --sources DIR --store DIR --family GMM --from D --to D
    python -m lineledger close    --sources DIR --store DIR
    python -m lineledger check    --sources DIR

``--database DB`` reads the sources as tables of a catalog database instead of a folder, and
``--publish NAME`` also gives the unified history that table name.  ``--base`` may name the customer-base shards separately (a glob or folder).
The run date defaults to today and is resolved once for every family.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from lineledger.config import DEFAULT_START, FAMILIES, RunWindow
from lineledger.plans import history as H
from lineledger.plans import quality
from lineledger.session import configure
from lineledger.sources import Sources, TableStore


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lineledger", description=__doc__.split("\n")[0])
    p.add_argument("command", choices=["refresh", "backfill", "reload", "rebuild", "replay", "delete", "close", "check"])
    where = p.add_mutually_exclusive_group(required=True)
    where.add_argument("--sources", help="folder holding <table>.parquet sources")
    where.add_argument("--database", help="catalog database whose tables are the sources")
    p.add_argument("--base", help="customer-base shards (glob or folder), if not under --sources")
    p.add_argument("--store", help="folder of the staged tables and histories")
    p.add_argument("--family", choices=sorted(FAMILIES), action="append", help="default: every family")
    p.add_argument("--start", type=_date, default=DEFAULT_START)
    p.add_argument("--run-date", type=_date, default=None)
    p.add_argument("--from", dest="lo", type=_date)
    p.add_argument("--to", dest="hi", type=_date)
    p.add_argument("--publish", metavar="NAME", help="table name under which other tools read the unified history")
    p.add_argument("--no-checks", action="store_true", help="skip the source checks before writing")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"lineledger-{args.command}")).getOrCreate()
    overrides = {"customer_base": args.base} if args.base else {}
    sources = Sources(spark, args.sources, overrides, f"{args.database}." if args.database else None)
    window = RunWindow(args.start, args.run_date or dt.date.today())
    families = [FAMILIES[f] for f in (args.family or sorted(FAMILIES))]

    if args.command == "check" or not args.no_checks:
        checks = quality.source_checks(sources.table("customer_base"), sources.table("services"), window.start)
        counts = quality.require_clean_sources(spark, checks)
        if args.command == "check":
            counts.show(truncate=False)
            return 0
    if not args.store:
        print("--store is required for this command", file=sys.stderr)
        return 2
    store = TableStore(spark, args.store)
    if args.command == "refresh":
        H.refresh_all(families, sources, store, window)
    elif args.command == "backfill":
        H.refresh_all(families, sources, store, window, mode="backfill")
    elif args.command == "rebuild":
        H.rebuild_all(families, sources, store, window)
    elif args.command == "close":
        H.close_month(families, sources, store, window)
    elif args.command in ("reload", "replay", "delete"):
        if args.lo is None or args.hi is None:
            print("--from and --to are required", file=sys.stderr)
            return 2
        for fam in families:
            if args.command == "delete":
                H.delete_period(store, H.table_names(fam)["history"], args.lo, args.hi)
            elif args.command == "reload":
                H.FamilyRun(fam, sources, store, window).reload(args.lo, args.hi)
            else:
                H.replay_daily(fam, sources, store, window.start, args.lo, args.hi)
        H.publish(store)
    if args.publish:
        store.export(H.UNIFIED, args.publish)
    return 0


if __name__ == "__main__":
    sys.exit(main())
