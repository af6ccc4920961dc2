"""Reading log files as text: line numbers, globs, trailing line breaks and empty lines."""

from __future__ import annotations

import os

from weblog_analytics.sources.records import parse_lines
from weblog_analytics.sources.text import placed_lines, read_log_files, read_log_lines

# Made-up log lines for the test.
LINES = [
    '192.0.2.1 - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 10',
    "",
    '192.0.2.2 - - [01/Jan/2024:00:00:01 +0000] "GET /b HTTP/1.1" 404 0\r',
]


def test_numbered_lines_from_files(spark, scratch):
    for name, ending in (("one.log", "\n"), ("two.log", "")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("\n".join(LINES) + ending)
    rows = read_log_files(spark, os.path.join(scratch, "*.log")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_path), []).append((r.line_no, r.value))
    for name in ("one.log", "two.log"):
        assert sorted(by_file[name]) == list(enumerate(LINES, start=1))
    assert read_log_lines(spark, os.path.join(scratch, "one.log")).count() == 3
    parsed = parse_lines(read_log_files(spark, os.path.join(scratch, "one.log")))
    assert sorted((r.line_no, r.response_code) for r in parsed.collect()) == [(1, 200), (3, 404)]


def test_lines_are_numbered_across_splits(spark, scratch):
    lines = {name: [f"{name} {i}" + "x" * (i % 97) for i in range(count)] for name, count in (("a", 5000), ("b", 1), ("c", 900))}
    for name, written in lines.items():
        with open(os.path.join(scratch, f"{name}.log"), "w") as f:
            f.write("\n".join(written) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_log_files(spark, scratch)
        assert placed_lines(spark.read.text(scratch, lineSep="\n")).select("file_path", "split_start").distinct().count() > 10
        got = sorted((os.path.basename(r.file_path)[0], r.line_no, r.value) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(name, i, line) for name, written in lines.items() for i, line in enumerate(written, 1)]
