"""Follow a feed or a log folder with one job: ``python -m weblog_analytics.follow JOB PATH WORK_DIR [--every SECONDS]``.

The job's state and results live in WORK_DIR: started again with the same
folder, it goes on where it stopped. With ``--every`` it refreshes at that
interval until it is stopped; without, it takes in what has arrived and ends.
Windowed jobs also take the window's length and slide, such as '30 seconds'.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from weblog_analytics.jobs import FOLLOWING


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weblog_analytics.follow", description=__doc__)
    parser.add_argument("job", choices=sorted(FOLLOWING))
    parser.add_argument("path", help="folder or pattern of the feed's parquet files; the log folder for folder_monitor")
    parser.add_argument("work_dir", help="lasting folder of the job's state and results")
    parser.add_argument("--every", type=float, metavar="SECONDS")
    parser.add_argument("--window", metavar="DURATION")
    parser.add_argument("--slide", metavar="DURATION")
    args = parser.parse_args(argv)
    job = FOLLOWING[args.job]
    window = {name: value for name, value in (("length", args.window), ("slide", args.slide)) if value}
    if not set(window) <= set(inspect.signature(job).parameters):
        parser.error(f"{args.job} has no window")
    spark = SparkSession.builder.appName(f"weblog-follow-{args.job}").getOrCreate()
    job(spark, args.path, args.work_dir, refresh_seconds=args.every, **window)
    if args.every is not None:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
