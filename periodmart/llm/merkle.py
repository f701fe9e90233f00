"""Merkle manifests: one digest for a whole dataset, and a proof for every row.

Rows are leaves, in order within trees of their own; the roots of these trees are the leaves
of one more tree. Every node carries the interval of leaf ranks that it covers. A level's
nodes find their parents by the bucket of ranks in which their interval lies, and the rest
of a parent's interval shows a node's siblings. Paths are handed down from the root, so each
join meets a parent with its few children only, however large a tree is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.numbering import stored

FAN = 8
SIBLINGS = "array<struct<before:string,after:string>>"
CHILDREN = "array<struct<merkle_first:bigint,merkle_end:bigint,merkle_leaf:string>>"
INTERVAL = ("merkle_first", "merkle_end")


def field_text(value: Column) -> Column:
    """A field such that no two lists of fields read the same: '-' for null, else its UTF-8 length, ':' and it."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row's fields."""
    return digest(*map(field_text, fields))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, with the siblings of its path."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["before"], below, level["after"]))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their rank in their tree and the tree's size, by ``order``.

    Rows are dealt out by ranges and numbered within each one. What all rows before it hold
    comes from counts, so no tree is gathered in a task.
    """
    # Copies of a row are told apart by number, or all of them would fall into one range.
    rows = stored(leaves.withColumn("merkle_row", F.monotonically_increasing_id()), "merkle-leaves")
    order = ["merkle_tree", *order, "merkle_leaf", "merkle_row"]
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("merkle_part", F.spark_partition_id())
                         .withColumn("merkle_row", F.monotonically_increasing_id()), "merkle-order")
    parts = sorted_rows.groupBy("merkle_tree", "merkle_part").agg(F.count("*").alias("n"), F.min("merkle_row").alias("at"))
    tree = Window.partitionBy("merkle_tree")
    before = F.sum("n").over(tree.orderBy("merkle_part")) - F.col("n")
    starts = parts.select("merkle_tree", "merkle_part", (before - F.col("at")).alias("merkle_shift"),
                          F.sum("n").over(tree).alias("merkle_size"))
    rank = F.col("merkle_row") + F.col("merkle_shift")
    return (sorted_rows.join(starts, ["merkle_tree", "merkle_part"])
            .withColumns({"merkle_first": rank, "merkle_end": rank + 1})
            .drop("merkle_part", "merkle_row", "merkle_shift"))


def bucket(level: int) -> Column:
    """Which node of a level covers a node's interval."""
    return F.floor(F.col("merkle_first") / F.lit(FAN ** level)).cast("long")


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of ``level``, each with its children; trees that have come to one node are left out."""
    children = F.sort_array(F.collect_list(F.struct(*INTERVAL, "merkle_leaf")))
    return (nodes.where(F.col("merkle_size") > FAN ** (level - 1))
            .groupBy("merkle_tree", "merkle_size", bucket(level).alias("merkle_bucket")).agg(children.alias("merkle_children"))
            .select("merkle_tree", "merkle_size", "merkle_children",
                    F.array_min("merkle_children.merkle_first").alias("merkle_first"),
                    F.array_max("merkle_children.merkle_end").alias("merkle_end"),
                    digest(F.array_join("merkle_children.merkle_leaf", "")).alias("merkle_leaf")))


def with_path(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes with the siblings on their way up, given those of the parents in ``above``."""
    def outside(keep) -> Column:
        others = F.filter("above_children", keep)
        return F.array_join(F.transform(others, lambda child: child["merkle_leaf"]), "")

    own = F.array(F.struct(outside(lambda child: child["merkle_end"] <= F.col("merkle_first")).alias("before"),
                           outside(lambda child: child["merkle_first"] >= F.col("merkle_end")).alias("after")))
    path = F.when(F.col("above_children").isNull(), F.col("above_path")).otherwise(F.concat(own, "above_path"))
    kept = [c for c in nodes.columns if c != "merkle_bucket"]
    return nodes.join(above, ["merkle_tree", "merkle_bucket"]).select(*kept, path.alias("merkle_path"), "subroot", "root")


def attach_paths(leaves: DataFrame, order: Sequence[str], single: bool = False) -> DataFrame:
    """Ranked leaves with ``merkle_path``, ``subroot`` and ``root``; ``single`` if all lie in one tree."""
    levels = [stored(ranked(leaves, order), "merkle-level")]
    largest = levels[0].agg(F.max("merkle_size")).first()[0] or 0
    while FAN ** (len(levels) - 1) < largest:
        levels.append(stored(parents(levels[-1], len(levels)), "merkle-level"))
    tops = [nodes.where(F.col("merkle_size") <= FAN ** level).select("merkle_tree", F.lit(level).alias("height"), "merkle_leaf")
            for level, nodes in enumerate(levels)]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionAll(more)
    if single:
        roots = roots.select("merkle_tree", "height", F.array().cast(SIBLINGS).alias("merkle_path"),
                             F.col("merkle_leaf").alias("subroot"), F.col("merkle_leaf").alias("root"))
    else:
        one = roots.select(F.lit("").alias("merkle_tree"), F.col("merkle_tree").alias("tree_name"), "height", "merkle_leaf")
        roots = attach_paths(one, ["tree_name"], single=True).select(
            F.col("tree_name").alias("merkle_tree"), "height", "merkle_path", F.col("merkle_leaf").alias("subroot"), "root")
    found = None
    for level in range(len(levels) - 1, -1, -1):
        above = roots.where(F.col("height") == level).select(
            "merkle_tree", F.lit(0).cast("long").alias("merkle_bucket"), F.lit(None).cast(CHILDREN).alias("above_children"),
            F.col("merkle_path").alias("above_path"), "subroot", "root")
        if found is not None:
            above = above.unionAll(found.select("merkle_tree", bucket(level + 1).alias("merkle_bucket"),
                                                F.col("merkle_children").alias("above_children"),
                                                F.col("merkle_path").alias("above_path"), "subroot", "root"))
        found = with_path(levels[level].withColumn("merkle_bucket", bucket(level + 1)), above)
    return found


def build_manifest(rows: DataFrame, leaf: str, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``: the siblings before and after it on each level.

    ``leaf`` names the column with each row's digest and ``tree`` a text column; rows ascend by
    ``order`` in their tree, then by digest, and trees by name, all with nulls first. Every 8
    nodes that follow each other become one, until one is left. A null tree is a tree like
    any other, and repeated rows are leaves of their own. An empty table gives an empty
    result. ``rows`` should be narrow, as they are written to the checkpoint folder. Columns
    named ``subroot``, ``root``, ``path`` or ``merkle_*`` are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    leaves = rows.withColumns({"merkle_tree": name, "merkle_leaf": F.col(leaf)})
    return attach_paths(leaves, order).select(*rows.columns, "subroot", "root", F.col("merkle_path").alias("path"))
