"""CSV records read in parallel, against Python's csv module over the whole file."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from arborist.sources.csv_records import read_csv_columns, read_csv_records


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_split_over_many_tasks_equal_a_whole_read(spark, scratch, end):
    # Made-up fields with every special character, most of them several lines long.
    rng = random.Random(3)
    rows = [["name", "TEXT ", "other"]]
    for i in range(400):
        field = "".join(rng.choices(["a", "é", ",", '"', "\n", "\r\n", " "], k=rng.randint(0, 60)))
        rows.append([f"r{i}", field, rng.choice(["", "x", 'q"', "\n"])])
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows(rows)
    text = out.getvalue() + end
    path = os.path.join(scratch, f"records-{len(end)}.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        got = [r.fields for r in read_csv_records(spark, path).orderBy("record").collect()]
        columns = read_csv_columns(spark, path, ("text", "name", "absent")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(filter(None, csv.reader(io.StringIO(text, newline=""))))
    assert sorted((r.name, r.text or "", r.absent) for r in columns) == sorted((n, t, None) for n, t, _ in rows[1:])
