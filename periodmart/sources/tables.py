"""Readers for the warehouse's input tables.

The held files are described by ``ae_files`` (one row per file, with its header
fields) and their data lines by ``ae_raw_rows`` (one row per line after the
header). Crawled listing pages are in ``pub_pages``. All are Parquet tables in one
folder, one file or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodmart.session import join_path

FILES = "ae_files"
LINES = "ae_raw_rows"
PAGES = "pub_pages"
LINE_PARTITIONS_CONF = "periodmart.lines.partitions"


def input_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(input_path(data_dir, name))


def held_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILES)


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines, as scanned; or dealt over as many partitions as the session asks for.

    A small table with a single row group is one task. Where that is too slow, set
    ``periodmart.lines.partitions``; it costs a shuffle of all lines.
    """
    lines = read_table(spark, data_dir, LINES)
    partitions = spark.conf.get(LINE_PARTITIONS_CONF, None)
    return lines.repartition(int(partitions)) if partitions else lines


def crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the session reads from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
