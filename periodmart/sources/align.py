"""Align file lines to columns by header name, never by position.

Files of one collection drift: columns are added (booked appointments), renamed
(legacy wording), reordered, or followed by free-text notes, and a header may start
with a byte-order mark. Reading them by position silently misplaces values. Here
every header has a layout (the position of each known column in it); lines join their
file on the file key and pick each value by the position in its layout. The per-line work is
a handful of array look-ups inside whole-stage code generation: no Python, no per-line header
parsing.

Files share a few layouts, which are worked out once and named by number. So the file side is
one narrow row per file, sent to every task unless there are very many, and lines stay where
they are. File keys are not skewed (a file holds a few hundred lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.functions.text import empty_to_null, snake_name_col

RESERVED = ("domain", "file_name", "row_no")
# Some 180 MB of file names.
BROADCAST_FILES = 1_500_000
# Headers whose layouts are worked out once; files with any other header carry their own.
SHARED_LAYOUTS = 100
# The unit separator, which published fields hardly ever hold.
FIELD_END = "\x1f"


def header_names(header: Column) -> Column:
    """Normalised column names of a header array (BOM dropped, snake case)."""
    return F.transform(header, snake_name_col)


def discover_columns(files: DataFrame, header_col: str = "header", known: Sequence[str] = ()) -> list[str]:
    """Known columns first, then any other normalised header name found, sorted.

    Only distinct names reach the driver: a few dozen strings however many files.
    """
    found = (files.where(F.col(header_col).isNotNull())
             .select(header_col).distinct()
             .select(F.explode(header_names(F.col(header_col))).alias("name"))
             .where(F.col("name") != "")
             .distinct()
             .collect())
    names = {r["name"] for r in found}
    extra = sorted(n for n in names if n not in set(known) and n not in RESERVED)
    return list(known) + extra


def joinable(files: DataFrame, most: int | None = None) -> DataFrame:
    """``files``, marked as small enough for every task unless there are very many (more than ``most``).

    Spark can't tell how few bytes of each file a join with its lines needs, and would shuffle and
    sort all lines. Beyond the limit they are shuffled, but not sorted.
    """
    few = files.count() <= (BROADCAST_FILES if most is None else most)
    return F.broadcast(files) if few else files.hint("shuffle_hash")


def positions_in(names: str, columns: Sequence[str]) -> Column:
    """The 1-based position of each of ``columns`` in an array of names (0 when absent), as one array."""
    return F.array(*[F.array_position(names, F.lit(c)).cast("smallint") for c in columns])


def file_layouts(files: DataFrame, columns: Sequence[str], key: str = "file_id",
                 header_col: str = "header", carry: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """One row per file with a header, and the positions of the requested columns in that header.

    A row has the file's key, the carried columns and the number of its layout; a file whose
    header is not among the shared ones has number 0 and its own positions. The positions are
    an expression over these columns.
    """
    held, header = files.where(F.col(header_col).isNotNull()), F.col(header_col)
    shared = (held.select(header.alias("header")).distinct().limit(SHARED_LAYOUTS)
              .withColumn("names", header_names(F.col("header")))
              .select("header", positions_in("names", columns).alias("positions")).collect())
    headers = F.lit([r["header"] for r in shared]).cast("array<array<string>>")
    layouts = F.lit([r["positions"] for r in shared]).cast("array<array<smallint>>")
    numbered = held.select(key, *carry, header.alias("_header"), F.array_position(headers, header).cast("int").alias("_layout"))
    named = numbered.select(key, *carry, "_layout", F.when(F.col("_layout") == 0, header_names(F.col("_header"))).alias("_names"))
    own = F.when(F.col("_layout") == 0, positions_in("_names", columns)).alias("_own")
    return named.select(key, *carry, "_layout", own), F.coalesce(F.get(layouts, F.col("_layout") - 1), F.col("_own"))


def gathered(lines: DataFrame, group: str) -> DataFrame:
    """Bring lines of a group together, sorted by group; Spark splits large groups among tasks and joins small ones.

    The fields in ``_values`` travel as one text, less than half as large as an array or columns. Lines with a
    field that holds the separator keep their array. NULL fields come back empty.
    """
    clash = F.instr(F.array_join("_values", "", ""), FIELD_END) > 0
    packed = lines.withColumns({"_text": F.when(~clash, F.array_join("_values", FIELD_END, "")),
                                "_array": F.when(clash, F.col("_values"))}).drop("_values")
    values = F.coalesce(F.col("_array"), F.split("_text", FIELD_END, -1))
    return packed.hint("rebalance", group).sortWithinPartitions(group).withColumn("_values", values).drop("_text", "_array")


def align_lines(lines: DataFrame, layouts: DataFrame, positions: Column, columns: Sequence[str], values: Column,
                key: str = "file_id", keep: Sequence[str] = (), group: tuple[str, Column] | None = None) -> DataFrame:
    """Pick each column's value from a line's field array by its file's header position.

    ``layouts`` and ``positions`` are what ``file_layouts`` gives for ``columns``. ``values`` is the
    line's full field array in header order (identifiers included). Lines of files without a
    layout (no header) are dropped. Empty fields become NULL; nothing else is changed. ``group``
    is the name and value of a column to add, by which lines are ``gathered`` on the way.
    """
    carried = [c for c in layouts.columns if c not in (key, "_layout", "_own")]
    joined = lines.select(key, *keep, values.alias("_values")).join(layouts, key)
    if group is not None:
        joined, carried = gathered(joined.withColumn(*group), group[0]), [*carried, group[0]]
    joined = joined.select(key, *carried, *keep, "_values", positions.alias("_positions"))
    # Position 0 (absent) reads index -1, which ``get`` turns into NULL.
    picked = [empty_to_null(F.get("_values", F.get("_positions", F.lit(i)) - 1)).alias(c) for i, c in enumerate(columns)]
    return joined.select(key, *carried, *keep, *picked)
