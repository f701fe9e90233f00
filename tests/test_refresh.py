"""A refreshed warehouse equals one built from scratch, whatever the order in which files land."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from periodmart.plans import jobs
from periodmart.plans.model import AeModels
from periodmart.sources.versions import current_tables
from tests.compare import bag
from tests.conftest import tables
from tests.test_late_files import land


def full_build(models):
    return {"stg_ae_data": models.stg, "dim_org": models.dim, "fact_ae_admissions": models.admissions,
            "fact_ae_attendances": models.attendances}


def figures(models):
    """Admissions, attendances and region by organisation and month, from the collected facts."""
    region = {r.org_code: r.current_parent_org for r in models.dim.collect()}
    sums = defaultdict(lambda: [None, None])
    for i, (fact, column) in enumerate(((models.admissions, "total_emergency_admissions"), (models.attendances, "attendances"))):
        for r in fact.select("org_code", "period_date", F.col(column).alias("v")).collect():
            cell = sums[r.org_code, r.period_date]
            cell[i] = cell[i] if r.v is None else (cell[i] or 0) + r.v
    return {key: (*cell, region[key[0]]) for key, cell in sums.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_compared_builds_equal_two_builds_from_their_files(spark, scratch_dir, scale):
    models = AeModels(spark, tables(scale))
    cut = models.files.select(F.sort_array(F.collect_list("fetched_at")).alias("t")).first().t[-8]
    early = os.path.join(scratch_dir, "early")
    models.files.where(F.col("fetched_at") < F.lit(str(cut)).cast("timestamp")).write.parquet(os.path.join(early, "ae_files.parquet"))
    models.lines.write.parquet(os.path.join(early, "ae_raw_rows.parquet"))
    old, new = figures(AeModels(spark, early)), figures(models)
    expected = []
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            change = "added" if a is None else "removed" if b is None else "changed"
            expected.append((*key, change, *(x for pair in zip(a or (None,) * 3, b or (None,) * 3) for x in pair)))
    found = jobs.compare_builds(spark, tables(scale), str(cut))
    assert expected and bag(found.collect()) == bag(expected)
    assert jobs.compare_builds(spark, tables(scale), "2999-01-01").count() == 0
