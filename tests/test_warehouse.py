"""Raw loads are idempotent and marts are rebuilt only when every staging check passes."""

import os

from pyspark.sql import functions as F

from periodmart.functions.periods import period_date
from periodmart.plans import warehouse
from periodmart.plans.model import AeModels
from periodmart.session import WAREHOUSE_CONF
from tests.compare import bag
from tests.conftest import tables


def clean_copy(spark, scratch):
    """sf0.001 tables without repeated staging keys, so every check passes."""
    src = tables("sf0.001")
    models = AeModels(spark, src)
    dup_files = (models.stg_keyed.groupBy("period", "org_code").agg(F.count(F.lit(1)).alias("n"),
                                                                     F.collect_set("file_name").alias("fs"))
                 .where("n > 1").select(F.explode("fs").alias("file_name")).distinct())
    files = models.files.join(dup_files, "file_name", "left_anti")
    lines = models.lines.join(files.select("file_id"), "file_id", "left_semi")
    # Drop rows of codes repeated within a file, such as the placeholder code.
    keyed = lines.join(files.select("file_id", "file_name"), "file_id")
    repeated = keyed.groupBy("file_id", "period", "org_code").count().where("count > 1").drop("count")
    lines = lines.join(repeated, ["file_id", "period", "org_code"], "left_anti")
    lines = lines.where(period_date(F.col("period")).isNotNull() | F.col("org_code").isNull()
                        | (F.upper(F.trim("org_code")) == "TOTAL"))
    out = os.path.join(scratch, "clean")
    files.write.parquet(os.path.join(out, "ae_files.parquet"))
    lines.write.parquet(os.path.join(out, "ae_raw_rows.parquet"))
    return out


def test_build_skips_marts_when_a_check_fails(spark, scratch_dir):
    spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch_dir, "wh"))
    try:
        report = {r["item"]: r for r in warehouse.build_warehouse(spark, tables("sf0.001")).collect()}
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert report["unique_period_org_code"]["status"] == "fail"
    assert report["stg_ae_data"]["status"] == "built"
    for mart in warehouse.MARTS:
        assert report[mart]["status"] == "skipped" and report[mart]["rows"] is None
        assert not os.path.exists(os.path.join(scratch_dir, "wh", "dev", mart))


def test_raw_load_rerun_leaves_same_table(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first = bag(warehouse.load_raw_domain(spark, tables("sf0.001"), root=root).collect())
    second = warehouse.load_raw_domain(spark, tables("sf0.001"), root=root)
    assert bag(second.collect()) == first
    assert second.count() == AeModels(spark, tables("sf0.001")).loaded.count()
