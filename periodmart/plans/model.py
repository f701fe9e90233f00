"""The warehouse's model graph over one input folder, built lazily.

``AeModels`` wires the input tables to every model, and Catalyst optimises each final plan
as a whole. Conformed rows and the small tables with a row per organisation are written once for each
state of the input files and read back by every model built on them; the rest runs with an action. So each
query joins only the columns that it uses, and Spark knows how small the other side is. Nothing is held in memory. A new
instance lists the input folder anew, so it sees every file that has landed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.operators.snapshot import latest_period_value
from periodmart.plans import marts, revisions, staging
from periodmart.plans.flows import admission_flow, attendance_flow
from periodmart.sources.snapshots import written_once
from periodmart.sources.tables import FILES, LINES, crawled_pages, file_lines, held_files, input_path


class AeModels:
    def __init__(self, spark: SparkSession, data_dir: str, discover_columns: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.discover_columns = discover_columns

    @cached_property
    def files(self) -> DataFrame:
        return held_files(self.spark, self.data_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return file_lines(self.spark, self.data_dir)

    @cached_property
    def pages(self) -> DataFrame:
        return crawled_pages(self.spark, self.data_dir)

    @cached_property
    def columns(self) -> list[str]:
        return staging.raw_columns(self.files, self.discover_columns)

    @cached_property
    def loaded(self) -> DataFrame:
        return staging.loaded_rows(self.files, self.lines, self.columns)

    @cached_property
    def loaded_with_file_id(self) -> DataFrame:
        return staging.loaded_rows(self.files, self.lines, self.columns, with_file_id=True)

    @cached_property
    def conformed_and_dated(self) -> DataFrame:
        """Conformed rows with their month and when their file was fetched."""
        return self._written("conformed", lambda fresh: staging.with_period_date(staging.conform_columns(
            staging.loaded_rows(fresh.files, fresh.lines, fresh.columns, carry=("fetched_at",)))))

    @cached_property
    def conformed(self) -> DataFrame:
        return self.conformed_and_dated.drop("fetched_at", "period_date")

    @cached_property
    def activity(self) -> DataFrame:
        """Per organisation code, whether it ever had attendances."""
        return self._written("org_activity", lambda fresh: staging.org_activity(fresh.conformed_and_dated))

    @cached_property
    def stg_keyed(self) -> DataFrame:
        """Staging with each row's domain, file name, line number and time of fetching."""
        return staging.stg_ae_data(self.conformed_and_dated, True, self.activity)

    def stg_fetched_before(self, time: str) -> DataFrame:
        """Staging as built from the files fetched before ``time`` (UTC) alone."""
        def early(models: AeModels) -> DataFrame:
            return models.conformed_and_dated.where(F.col("fetched_at") < F.lit(time).cast("timestamp"))

        name = f"org_activity_before_{hashlib.sha1(time.encode('utf-8')).hexdigest()[:12]}"
        return staging.stg_ae_data(early(self), activity=self._written(name, lambda fresh: staging.org_activity(early(fresh))))

    @cached_property
    def newest(self) -> DataFrame:
        """Of each organisation and month, the different rows of the file fetched last."""
        return self._written("newest_rows", lambda fresh: revisions.newest_rows(staging.staged_rows(fresh.conformed_and_dated)))

    @cached_property
    def resolved(self) -> DataFrame:
        return revisions.resolved_rows(self.newest)

    def _written(self, name: str, build: Callable[[AeModels], DataFrame]) -> DataFrame:
        """What ``build`` makes of new models over the folder, written once for its present files."""
        inputs = [input_path(self.data_dir, table) for table in (FILES, LINES)]
        return written_once(self.spark, name, inputs, lambda: build(
            AeModels(self.spark, self.data_dir, self.discover_columns)))

    @cached_property
    def stg(self) -> DataFrame:
        return self.stg_keyed.select(*staging.STG_COLUMNS)

    @cached_property
    def dim(self) -> DataFrame:
        return self._written("dim_org", lambda fresh: marts.dim_org(fresh.stg))

    @cached_property
    def admissions(self) -> DataFrame:
        return marts.fact_ae_admissions(self.stg)

    @cached_property
    def attendances(self) -> DataFrame:
        return marts.fact_ae_attendances(self.stg)

    @cached_property
    def dataset(self) -> DataFrame:
        return marts.admissions_dataset(self.admissions, self.dim)

    @cached_property
    def latest_fact_month(self):
        # Both facts hold the same (organisation, month) rows, so the attendances
        # fact's latest month is read from the admissions fact without the 6x unpivot.
        return latest_period_value(self.admissions)

    @cached_property
    def attendance_edges(self) -> DataFrame:
        return attendance_flow(self.attendances, self.dim, self.latest_fact_month)

    @cached_property
    def admission_edges(self) -> DataFrame:
        return admission_flow(self.attendances, self.admissions, self.dim, "corrected",
                                         self.latest_fact_month)

    @cached_property
    def admission_edges_published(self) -> DataFrame:
        return admission_flow(self.attendances, self.admissions, self.dim, "published",
                                         self.latest_fact_month)
