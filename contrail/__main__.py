"""Command line: run one job over a folder of tables and show or save its result.

    python -m contrail <job> <folder> [--out PATH] [--master local[8]] [--show N]

``<job>`` is the name of a ``run_*`` function without its prefix, for example
``load_warehouse``, ``route_avg_arrival_delay`` or ``nightly_full_refresh``.
"""

from __future__ import annotations

import argparse
import sys

from contrail.plans import approximate, checks, cleaning, reports, staging, suite, warehouse
from contrail.session import build_session
from contrail.streaming import report_stream, staging_stream

MODULES = [cleaning, staging, warehouse, reports, suite, approximate, checks, staging_stream, report_stream]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name[4:]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder of <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
