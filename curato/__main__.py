"""Command line: run one query and write its result as Parquet.

    python -m curato <query> <source_dir> <output_dir> [--master local[8]] [--as-of 2026-12-01] [--run-dir DIR]
    python -m curato --list

``source_dir`` holds the source tables as ``<name>.parquet``; ``output_dir`` must not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from curato import jobs


def available() -> list[str]:
    """Names of the queries in ``curato.jobs``."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) [:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m curato", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder with the source tables")
    parser.add_argument("output_dir", nargs="?", help="new folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="date that ages and audits refer to")
    parser.add_argument("--previous", type=dt.date.fromisoformat, help="earlier date that an audit is compared with")
    parser.add_argument("--run-dir", help="folder in which a writing query keeps its state, to go on from there")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.query and args.source_dir and args.output_dir):
        parser.error("query, source_dir and output_dir are required")
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}; see --list")
    options = {k: v for k in ("as_of", "previous", "run_dir") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(getattr(jobs, args.query)).parameters.keys():
        parser.error(f"{args.query} takes no {' or '.join(sorted(unknown))}")
    from curato.session import build_session

    spark = build_session(args.master, f"curato-{args.query}")
    getattr(jobs, args.query)(spark, args.source_dir, **options).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
