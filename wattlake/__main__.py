"""Command line: run the daily job, the request queue or a backfill.

Examples::

    python -m wattlake daily-run --tables /data/energy --ds 2025-03-11
    python -m wattlake run-requests --tables /data/energy --warehouse /shared/energy_wh
    python -m wattlake backfill --tables /data/energy
    python -m wattlake query category_kpis --tables /data/energy --param ds=2025-03-04

Outputs are printed as JSON lines.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from wattlake.session import build_session


def _query_functions():
    from wattlake.plans import (
        change_queries,
        comparison_queries,
        history_queries,
        jobs,
        kpi_queries,
        landing_queries,
        quality_queries,
        site_jobs,
        snapshot_queries,
        stats_queries,
        warehouse_queries,
    )

    out = {}
    for mod in (
        snapshot_queries,
        kpi_queries,
        quality_queries,
        history_queries,
        warehouse_queries,
        landing_queries,
        stats_queries,
        change_queries,
        comparison_queries,
        site_jobs,
        jobs,
    ):
        for name in dir(mod):
            fn = getattr(mod, name)
            if inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                returns_frame = str(sig.return_annotation).endswith("DataFrame")
                if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                    out.setdefault(name, fn)
    return out


def _print(df) -> None:
    for line in df.toJSON().toLocalIterator():
        print(line)


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="wattlake")
    p.add_argument("--master", default=None)
    p.add_argument("--checkpoint-dir", default=None)
    p.add_argument("--shuffle-partitions", type=int, default=None)
    sub = p.add_subparsers(dest="cmd", required=True)
    d = sub.add_parser("daily-run")
    d.add_argument("--tables", required=True)
    d.add_argument("--ds", required=True)
    d.add_argument("--rule-set", default="default")
    d.add_argument("--warehouse", default=None)
    r = sub.add_parser("run-requests")
    r.add_argument("--tables", required=True)
    r.add_argument("--warehouse", default=None)
    f = sub.add_parser("first-run", help="start a warehouse from dated folders of CSV files")
    f.add_argument("--tables", required=True, help="folder with the rule_sets table")
    f.add_argument("--folders", required=True, help="holds run_date=YYYY-MM-DD folders of CSV files")
    f.add_argument("--warehouse", required=True)
    b = sub.add_parser("backfill")
    b.add_argument("--tables", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--param", action="append", default=[], help="name=value, passed as a keyword")
    args = p.parse_args(argv)

    spark = build_session(
        master=args.master, checkpoint_dir=args.checkpoint_dir, shuffle_partitions=args.shuffle_partitions
    )
    from wattlake.plans import jobs, site_jobs, warehouse_queries

    if args.cmd == "daily-run":
        where = jobs.prepare_warehouse(spark, args.tables, args.warehouse)
        try:
            _print(jobs.daily_run(spark, args.tables, args.ds, args.rule_set, where=where))
        except jobs.RunFailed as exc:
            print(json.dumps({"execution_date": args.ds, "status": "FAILED", "reason": exc.reason}))
            return 1
    elif args.cmd == "run-requests":
        where = jobs.prepare_warehouse(spark, args.tables, args.warehouse)
        _print(jobs.process_run_requests(spark, args.tables, where=where))
    elif args.cmd == "first-run":
        where = jobs.prepare_warehouse(spark, None, args.warehouse)
        _print(site_jobs.run_folders(spark, args.tables, args.folders, where))
    elif args.cmd == "backfill":
        _print(warehouse_queries.backfill_all_snapshots(spark, args.tables))
    else:
        fns = _query_functions()
        if args.name not in fns:
            print(f"unknown query {args.name!r}; known: {', '.join(sorted(fns))}", file=sys.stderr)
            return 2
        params = dict(kv.split("=", 1) for kv in args.param)
        _print(fns[args.name](spark, args.tables, **params))
    return 0


if __name__ == "__main__":
    sys.exit(main())
