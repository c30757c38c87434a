"""Run one job and write its result: ``python -m songmood JOB TABLES OUT``.

JOB is a job name (for example ``yearly_sentiment_report``), TABLES the
folder holding the input tables and OUT the folder that receives the result
as Parquet, replacing earlier output there.
"""

from __future__ import annotations

import argparse

from songmood.jobs import job
from songmood.session import build_session


def main() -> None:
    ap = argparse.ArgumentParser(prog="songmood", description=__doc__)
    ap.add_argument("job")
    ap.add_argument("tables")
    ap.add_argument("out")
    ap.add_argument("--master", default=None)
    args = ap.parse_args()
    spark = build_session(master=args.master)
    job(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
