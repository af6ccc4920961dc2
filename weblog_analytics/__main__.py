"""Run one job and write its result: ``python -m weblog_analytics JOB DATA_DIR OUT_DIR [--format F]``.

On a cluster, submit this module with spark-submit; the session comes from
the submission's configuration (set ``spark.checkpoint.dir`` to a shared
folder for jobs that keep state or quarantines).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from weblog_analytics.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weblog_analytics", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the log tables")
    parser.add_argument("out_dir", help="where the result is written")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"weblog-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out_dir)


if __name__ == "__main__":
    main()
