"""Streaming ingest and alerts: exactly-once across stops, restarts and a replayed batch."""

import os
from functools import partial

from pyspark.sql import functions as F

from periodmart.plans import checks, discovery, staging
from periodmart.plans.model import AeModels
from periodmart.sources.tables import file_lines, held_files
from periodmart.streaming import alerts, ingest
from periodmart.streaming.arrivals import file_arrivals
from tests.compare import bag
from tests.conftest import tables

CHUNKS = 4


def land_chunks(spark, data_dir, landing, which):
    """Write held-file records, in fetch order, as numbered arrival files."""
    files = held_files(spark, data_dir).orderBy("fetched_at", "file_id").collect()
    size = -(-len(files) // CHUNKS)
    for i in which:
        part = files[i * size:(i + 1) * size]
        spark.createDataFrame(part, held_files(spark, data_dir).schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(landing, f"arrival-{i:03d}"))
    return landing


def drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the job died after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def run_in_stages(spark, data_dir, scratch, start):
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    lines = partial(file_lines, spark, data_dir)

    def arrivals():
        return file_arrivals(spark, landing + "/*", max_files_per_trigger=1)

    land_chunks(spark, data_dir, landing, range(0, 2))
    start(arrivals(), lines, table, checkpoint).awaitTermination()
    land_chunks(spark, data_dir, landing, range(2, CHUNKS))
    start(arrivals(), lines, table, checkpoint).awaitTermination()
    drop_last_commit(checkpoint)
    start(arrivals(), lines, table, checkpoint).awaitTermination()
    start(arrivals(), lines, table, checkpoint).awaitTermination()
    return table


def test_ingest_exactly_once(spark, scratch_dir):
    data_dir = tables("sf0.001")
    table = run_in_stages(spark, data_dir, scratch_dir, ingest.start_raw_ingest)
    streamed = ingest.read_raw_table(spark, table)
    batch = AeModels(spark, data_dir).loaded
    assert streamed.columns[:len(batch.columns)] == batch.columns
    assert bag(streamed.select(*batch.columns).collect()) == bag(batch.collect())


def test_duplicate_alerts_match_uniqueness_check(spark, scratch_dir):
    data_dir = tables("sf0.001")
    table = run_in_stages(spark, data_dir, scratch_dir, alerts.start_duplicate_alerts)
    got = alerts.current_duplicate_alerts(spark, table)
    models = AeModels(spark, data_dir)
    expected = checks.check_unique(models.stg)
    assert bag(got.select("period", "org_code", "row_count").collect()) == bag(expected.collect())
    assert got.where(F.col("first_fetched_at") > F.col("last_fetched_at")).count() == 0


def test_coverage_alerts_match_batch_audit(spark, scratch_dir):
    data_dir = tables("sf0.001")
    table = run_in_stages(spark, data_dir, scratch_dir, alerts.start_coverage_alerts)
    got = alerts.current_coverage(spark, table)
    expected = discovery.audit_monthly_coverage(held_files(spark, data_dir), file_lines(spark, data_dir))
    assert bag(got.collect()) == bag(expected.collect())
    # The change log ends, for every month it mentions, in the month's final status.
    changes = alerts.coverage_changes(spark, table).collect()
    final = {(r["domain"], r["month"], r["year"]): r["status"] for r in got.collect()}
    last = {}
    for r in sorted(changes, key=lambda r: r["batch_id"]):
        last[(r["domain"], r["month"], r["year"])] = r["new_status"]
    assert last and all(final[k] == v for k, v in last.items() if k in final)
    assert {final[k] for k in final if k not in last} <= {"missing"}


def test_new_header_name_widens_schema(spark, scratch_dir):
    files = spark.createDataFrame(
        [(1, "coll", "a.csv", ["Period", "Org Code", "Parent Org", "Org name", "Other emergency admissions"]),
         (2, "coll", "b.csv", ["Period", "Org Code", "Parent Org", "Org name", "Other emergency admissions",
                               "Brand new column"])],
        "file_id long, domain string, file_name string, header array<string>")
    lines = spark.createDataFrame([(1, 1, "P-MAY-2020", "R1", "X", "N", ["3"]), (2, 1, "P-JUNE-2020", "R1", "X", "N",
                                                                             ["4", "note"])],
                                  "file_id long, row_no int, period string, org_code string, parent_org string, "
                                  "org_name string, fields array<string>")
    table = os.path.join(scratch_dir, "raw")
    from periodmart.streaming.arrivals import write_batch_partition
    write_batch_partition(ingest.load_batch(files.where("file_id = 1"), lines), table, 0, ("domain",))
    write_batch_partition(ingest.load_batch(files.where("file_id = 2"), lines), table, 1, ("domain",))
    raw = {r["file_name"]: r for r in ingest.read_raw_table(spark, table).collect()}
    assert raw["a.csv"]["brand_new_column"] is None and raw["b.csv"]["brand_new_column"] == "note"
    assert raw["a.csv"]["other_emergency_admissions"] == "3"
    assert set(staging.RAW_COLUMNS) <= set(raw["a.csv"].asDict())
