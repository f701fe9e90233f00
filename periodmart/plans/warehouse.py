"""Loading raw tables and building the warehouse.

``load_raw_domain`` replaces each collection's raw table in the chosen target. ``build_warehouse`` builds
staging, runs the four checks, and rebuilds the dimension and both facts in full
only when every check passes.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.plans import checks, marts
from periodmart.plans.model import AeModels
from periodmart.plans.staging import loaded_rows
from periodmart.sources.sinks import publish_view, read_table, replace_table, table_path
from periodmart.sources.versions import PART, current_tables, read_parts, switch_tables, write_parts

LOG = logging.getLogger("periodmart.load")

RAW_TABLE = "raw"
ROW_COUNTS = "raw_row_counts"
MARTS = ("dim_org", "fact_ae_admissions", "fact_ae_attendances")


def load_raw_domain(spark: SparkSession, data_dir: str, target: str = "dev", root: str | None = None) -> DataFrame:
    """Load every held file of each collection into that collection's raw table.

    Columns are aligned by header name. Every collection in the load is replaced whole, also
    where no row is left, and all of them at once. Row counts go to the table
    ``raw_row_counts``, zeros included. Returns the rows as read back.
    """
    models = AeModels(spark, data_dir)
    columns = models.columns
    domains = [r.domain for r in models.files.select("domain").distinct().collect()]
    loaded = loaded_rows(models.files, models.lines, columns, group=(PART, domain_part()))
    table = replace_domains(loaded, domains, table_path(spark, target, RAW_TABLE, root))
    counts = table_path(spark, target, ROW_COUNTS, root)
    replace_table(loaded_rows_per_domain(table, spark.createDataFrame([(d,) for d in domains], "domain string")), counts)
    LOG.warning("loaded rows per domain are in %s", counts)
    return table.select("domain", "file_name", "row_no", *columns)


def domain_part() -> Column:
    """The part of the raw tables that holds a row's collection; never NULL, so that sorted rows aren't sorted again."""
    return F.coalesce(F.sha1(F.col("domain")), F.lit(""))


def replace_domains(loaded: DataFrame, domains: list[str], path: str) -> DataFrame:
    """Replace the raw tables of ``domains`` with ``loaded`` in one step; return them as read back.

    Each collection's table lies in folders of its own and keeps the columns of its last load.
    """
    spark = loaded.sparkSession
    written = write_parts(loaded, path, "raw", domain_part())
    tables = current_tables(spark, path)
    for domain in domains:
        name = hashlib.sha1(domain.encode("utf-8")).hexdigest()
        tables[domain] = written | {"parts": {p: f for p, f in written["parts"].items() if p == name}}
    switch_tables(spark, path, tables)
    return read_parts(spark, path, written)


def read_raw_domain(spark: SparkSession, domain: str, target: str = "dev", root: str | None = None) -> DataFrame:
    """One collection's raw table as last loaded."""
    path = table_path(spark, target, RAW_TABLE, root)
    return read_parts(spark, path, current_tables(spark, path)[domain])


def load_csv_domain(spark: SparkSession, csv_root: str, domain: str, target: str = "dev",
                    root: str | None = None, pattern: str = "*.csv") -> DataFrame:
    """Load one collection's folder of CSV files (``<csv_root>/<domain>/``) into its raw table.

    Files are read by header name (known columns first, then any other header name
    found), written as the domain's partition of the raw dataset (replacing it
    whole), and the table is returned as read back. Other domains are untouched.
    """
    from periodmart.plans.ae_schema import RAW_COLUMNS
    from periodmart.session import join_path
    from periodmart.sources.csv_by_name import read_csv_by_name

    table = read_csv_by_name(spark, join_path(csv_root, domain), pattern=pattern, known=RAW_COLUMNS)
    columns = [c for c in table.columns if c not in ("path", "folder", "file_name", "row_no")]
    loaded = table.select(F.lit(domain).alias("domain"), "file_name", "row_no", *columns)
    back = replace_domains(loaded, [domain], table_path(spark, target, RAW_TABLE, root))
    LOG.warning("loaded %s rows into %s/%s (domain %s)", back.count(), target, RAW_TABLE, domain)
    return back.select("domain", "file_name", "row_no", *columns)


def loaded_rows_per_domain(raw: DataFrame, domains: DataFrame) -> DataFrame:
    """The load's report: rows of each domain, total rows included; 0 where there are none."""
    rows = raw.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"))
    return domains.join(rows, "domain", "left").fillna(0, "rows")


def build_warehouse(spark: SparkSession, data_dir: str, target: str = "dev", root: str | None = None) -> DataFrame:
    """Build staging, run its checks, then rebuild the marts only if all pass.

    Returns one row per check (kind 'check') and per model ('view' or 'table').
    The checks and all three marts read the same written staging table.
    """
    models = AeModels(spark, data_dir)
    stg = models.stg
    publish_view(stg, "stg_ae_data", target)
    stg_rows = stg.count()
    report = checks.check_report(models.conformed, stg).collect()
    passed = all(r["passed"] for r in report)
    rows = [(r["check_name"], "check", int(r["failures"]), "pass" if r["passed"] else "fail") for r in report]
    rows.append(("stg_ae_data", "view", stg_rows, "built"))
    tables = {"dim_org": marts.dim_org(stg), "fact_ae_admissions": marts.fact_ae_admissions(stg),
              "fact_ae_attendances": marts.fact_ae_attendances(stg)}
    for name, df in tables.items():
        if passed:
            written = replace_table(df, table_path(spark, target, name, root))
            rows.append((name, "table", written, "built"))
        else:
            rows.append((name, "table", None, "skipped"))
    schema = "item string, kind string, rows bigint, status string"
    return spark.createDataFrame(rows, schema)


def read_marts(spark: SparkSession, target: str = "dev", root: str | None = None) -> dict[str, DataFrame]:
    """The dimension and both facts as last built by ``build_warehouse``.

    Dashboards and flows built on these read three tables instead of rebuilding
    staging from raw lines, the way dashboard queries read published marts.
    """
    return {name: read_table(spark, table_path(spark, target, name, root)) for name in MARTS}
