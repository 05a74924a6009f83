"""Run one report job from the command line and print or save its rows.

    python -m fundledger list
    python -m fundledger run income_vs_expenses /data/tables [--out /data/reports/ive] [--show 20]

``--checkpoint-dir`` names the shared folder for jobs that write tables when
the session does not already name one.
"""

from __future__ import annotations

import argparse
import sys

from fundledger.catalog import JOBS
from fundledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job over a folder of landed tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    run.add_argument("--out", default=None, help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
