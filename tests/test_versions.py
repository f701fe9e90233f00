"""Tables are replaced at once, and a write that fails leaves the old one."""

import os

import pytest
from pyspark.sql import functions as F

from periodmart.sources import versions


def test_parts_are_replaced_on_their_own(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "p string, n int")
    first = versions.write_parts(rows, scratch_dir, "t", F.col("p"))
    again = versions.write_parts(rows.where("p = 'b'").withColumn("n", F.lit(9)), scratch_dir, "t", F.col("p"))
    entry = first | {"parts": first["parts"] | again["parts"]}
    assert versions.current_tables(spark, scratch_dir) == {}
    versions.switch_tables(spark, scratch_dir, {"t": entry})
    read = versions.current_tables(spark, scratch_dir)["t"]
    assert sorted(map(tuple, versions.read_parts(spark, scratch_dir, read).collect())) == [("a", 1), ("a", 2), ("b", 9)]
    assert versions.read_parts(spark, scratch_dir, read, ["b", "none"]).count() == 1
    assert versions.read_parts(spark, scratch_dir, read, []).count() == 0
