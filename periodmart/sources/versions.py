"""Tables that are replaced whole or in parts, all at once.

Rows go to new folders, and one small pointer file says which folders make up the tables
of a root. It is switched last, in a single step: until then readers see the old tables,
also if a write is killed. No folder is changed or removed afterwards, so readers of an
older version go on; ``unused_folders`` lists what a clean-up may take away.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from periodmart.session import join_path, new_run_id

POINTER = "_current.json"
# No header gives a column this name.
PART = "part_"


def hadoop_path(spark: SparkSession, path: str):
    """The path, its file system and the Java gateway."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    hpath, fs, _ = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def current_tables(spark: SparkSession, root: str) -> dict[str, dict]:
    """What each table under ``root`` consists of now: its schema, and the folder of each part."""
    hpath, fs, jvm = hadoop_path(spark, join_path(root, POINTER))
    if not fs.exists(hpath):
        return {}
    stream = fs.open(hpath)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def switch_tables(spark: SparkSession, root: str, tables: dict[str, dict]) -> None:
    """Let ``tables`` be what readers see from now on."""
    target, _, jvm = hadoop_path(spark, join_path(root, POINTER))
    written, fs, _ = hadoop_path(spark, join_path(root, f"{POINTER}.{new_run_id()}"))
    stream = fs.create(written, False)
    stream.write(json.dumps(tables).encode("utf-8"))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(written, target, options)


def write_parts(df: DataFrame, root: str, name: str, part: Column | None = None) -> dict:
    """Write ``df`` under ``root`` as parts of table ``name``, unseen until a switch; returns its entry.

    ``part`` gives each row's part, a text of letters, digits and '-'. Without it the table has
    one part. Spark splits large parts among tasks and joins small ones. Rows that have a column
    ``PART`` already lie and are sorted by it, and stay where they are.
    """
    spark, version = df.sparkSession, join_path(name, new_run_id())
    dealt = df if part is None or PART in df.columns else df.withColumn(PART, part).hint("rebalance", PART)
    if PART not in dealt.columns:
        df.write.parquet(join_path(root, version))
        parts = {"all": version}
    else:
        dealt.write.partitionBy(PART).parquet(join_path(root, version))
        parts = {folder.partition("=")[2]: join_path(version, folder)
                 for folder in folders_in(spark, join_path(root, version)) if folder.startswith(f"{PART}=")}
    return {"schema": df.drop(PART).schema.jsonValue(), "parts": parts}


def read_parts(spark: SparkSession, root: str, entry: dict, only: Iterable[str] | None = None) -> DataFrame:
    """A table as its entry describes it, or only some of its parts."""
    schema = T.StructType.fromJson(entry["schema"])
    chosen = entry["parts"] if only is None else entry["parts"].keys() & set(only)
    paths = [join_path(root, entry["parts"][p]) for p in sorted(chosen)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` that no current table uses: replaced, or left by a killed write."""
    tables = current_tables(spark, root)
    used = {"/".join(folder.split("/")[:2]) for entry in tables.values() for folder in entry["parts"].values()}
    found = {join_path(name, version) for name in folders_in(spark, root) for version in folders_in(spark, join_path(root, name))}
    return sorted(found - used)


def drop_written(spark: SparkSession, root: str, written: dict) -> None:
    """Remove what ``write_parts`` has just written, once the caller has no more use for it."""
    for folder in written["parts"].values():
        path, fs, _ = hadoop_path(spark, join_path(root, folder))
        fs.delete(path, True)
