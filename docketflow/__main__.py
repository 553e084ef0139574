"""Command line: run one named query over a table folder.

    python -m docketflow --list
    python -m docketflow cases_by_current_state /data/cases
    python -m docketflow state_timeline /data/cases --out /data/reports/state_timeline
    python -m docketflow stalled_cases /data/cases --param at=2025-06-01 --param min_days=60

With ``--out`` the result is written as Parquet to a path that must not
exist yet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from docketflow.plans.catalog import all_queries


def parse_params(pairs: list[str]) -> dict:
    """``["k=10", "at=2025-06-01"]`` to ``{"k": 10, "at": "2025-06-01"}``."""
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"--param needs NAME=VALUE, got {pair!r}")
        for cast in (int, float):
            try:
                out[name] = cast(value)
                break
            except ValueError:
                continue
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    queries = all_queries()
    parser = argparse.ArgumentParser(prog="python -m docketflow", description="Run a docketflow query.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword parameter of the query (numbers are parsed, other values passed as text)")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(queries.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries or not args.folder:
        parser.error("give a query name from --list and a table folder")
    from docketflow.session import build_session
    spark = build_session(args.master)
    df = queries[args.query](spark, args.folder, **parse_params(args.param))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
