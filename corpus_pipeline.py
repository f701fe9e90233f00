"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.llm import queries
from periodmart.llm.decontaminate import find_leaks
from periodmart.llm.jaccard_join import link_documents
from periodmart.llm.numbering import number_rows
from periodmart.llm.quality import fit_bands, judge_quality
from periodmart.llm.toxicity import fit_toxicity
from periodmart.session import ensure_checkpoint_dir, join_path, new_run_id, ship_package


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that the documents' columns lack."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def rows_kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged even where it adds columns that they have too."""
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return judge(docs.withColumnsRenamed(own)).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, by compression limits learned from labelled ones."""
    bands = fit_bands(docs, queries.table(spark, sf_dir, "labels"))
    return rows_kept(docs, lambda rows: judge_quality(rows, bands=bands).where("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, by a model fitted to the labelled ones."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    model = fit_toxicity(docs, labels)
    return rows_kept(docs, lambda rows: model.score(rows).where(F.col("toxicity") < queries.TOXIC_FROM))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of linked documents, keep one row: that with the smallest id, if any has one.

    Rows are told apart by a number of their own, as ids may be shared or missing. Documents
    without text are in no group, and stay.
    """
    ship_package(spark)
    number = new_name(docs, "row_number")
    rows = number_rows(docs, number)
    links = link_documents(rows, number).select(number, F.col("component_id").alias("linked"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", number))
    kept = (links.join(rows.select(number, "doc_id"), number)
            .groupBy("linked").agg(first.alias("first")).select(F.col("first")[number].alias(number)))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = queries.table(spark, sf_dir, "benchmark")
    key = new_name(docs, "leak_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    leaks = find_leaks(keyed, benchmark, id_column=key).select(key).distinct()
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    ship_package(spark)
    return queries.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result to the shared checkpoint folder."""
    folder = join_path(ensure_checkpoint_dir(spark), f"corpus-{new_run_id()}")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
