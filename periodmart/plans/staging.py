"""Loading and staging of the monthly emergency-department files.

loaded rows   one string column per header name, aligned by name (raw table)
conformed     fixed snake_case names, legacy wording merged, measures as longs
staged        total rows and unreadable periods left out, ``period_date`` added
stg_ae_data   staged rows with the whole-history activity flag
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.functions.periods import period_date
from periodmart.functions.text import whole_number
from periodmart.operators.activity import attach_flag, ever_active
from periodmart.operators.filters import drop_summary_rows
from periodmart.operators.projection import coalesce_synonyms, row_total
from periodmart.plans.ae_schema import (
    ACTIVITY_MEASURES,
    ADMISSION_MEASURES,
    IDENTIFIERS,
    MEASURE_SOURCES,
    MEASURES,
    RAW_COLUMNS,
    RAW_IDENTIFIER_COLUMNS,
    TOTAL_MARKER,
)
from periodmart.sources.align import align_lines, discover_columns, file_layouts, joinable

FILE_KEYS = ["domain", "file_name", "row_no"]
ACTIVE_FLAG = "has_ae_attendance_data"
STG_COLUMNS = IDENTIFIERS + MEASURES + ["period_date", ACTIVE_FLAG]


def raw_columns(files: DataFrame, discover: bool = True) -> list[str]:
    """The raw table's value columns: the known ones, plus other header names found."""
    return discover_columns(files, known=RAW_COLUMNS) if discover else list(RAW_COLUMNS)


def loaded_rows(files: DataFrame, lines: DataFrame, columns: Sequence[str] | None = None,
                with_file_id: bool = False, carry: Sequence[str] = (), group: tuple[str, Column] | None = None) -> DataFrame:
    """Every line of every file with a header, aligned to columns by header name.

    Identifier fields and ``fields`` together form the line in header order. Empty
    and header-only files add no rows; repeated lines and revised files all load. ``carry``
    names further columns of ``files`` to put beside each line. ``group`` is the name and value of a
    column to add, by which lines are brought together.
    """
    cols = list(columns) if columns is not None else raw_columns(files)
    layouts, positions = file_layouts(joinable(files), cols, carry=("domain", "file_name", *carry))
    values = F.concat(F.array("period", "org_code", "parent_org", "org_name"), F.col("fields"))
    aligned = align_lines(lines, layouts, positions, cols, values, keep=("row_no",), group=group)
    head = ["file_id"] if with_file_id else []
    return aligned.select(*head, "domain", "file_name", "row_no", *carry, *cols, *([group[0]] if group else []))


def conform_columns(loaded: DataFrame) -> DataFrame:
    """Fixed staging names; measures read as whole numbers (NULL for blanks and marks).

    For the six measures with a legacy wording the current wording wins and the
    legacy one fills its NULLs. Columns a file never had are NULL; unknown columns
    such as free-text notes are dropped.
    """
    present = loaded.columns
    keys = [c for c in ("file_id", "domain", "file_name", "row_no", "fetched_at") if c in present]
    idents = [F.col(raw).alias(name) for raw, name in zip(RAW_IDENTIFIER_COLUMNS, IDENTIFIERS)]
    measures = [coalesce_synonyms(MEASURE_SOURCES[m], present, cast="bigint", convert=whole_number).alias(m)
                for m in MEASURES]
    return loaded.select(*keys, *idents, *measures)


def kept_rows(conformed: DataFrame) -> DataFrame:
    """Organisation rows: national totals and rows without a code dropped."""
    return drop_summary_rows(conformed, "org_code", TOTAL_MARKER)


def with_period_date(df: DataFrame) -> DataFrame:
    """Add ``period_date`` parsed leniently (NULL when the token can't be read), unless ``df`` has it."""
    return df if "period_date" in df.columns else df.withColumn("period_date", period_date(F.col("period")))


def staged_rows(conformed: DataFrame) -> DataFrame:
    """Kept rows whose period parses, with ``period_date``; no activity flag yet."""
    return with_period_date(kept_rows(conformed)).where(F.col("period_date").isNotNull())


def activity_total():
    """Sum of the six attendance measures, each NULL counted as 0."""
    return row_total(ACTIVITY_MEASURES, null_as_zero=True)


def admissions_total():
    """Emergency admissions of the three types; NULL if any term is NULL."""
    return row_total(ADMISSION_MEASURES, null_as_zero=False)


def org_activity(conformed: DataFrame) -> DataFrame:
    """Per organisation code, whether it ever had attendances."""
    return ever_active(staged_rows(conformed), "org_code", activity_total(), ACTIVE_FLAG)


def stg_ae_data(conformed: DataFrame, keep_file_keys: bool = False, activity: DataFrame | None = None) -> DataFrame:
    """Cleaned staging rows with the whole-history activity flag.

    Nothing is deduplicated or trimmed: repeated lines, revised files and the
    placeholder code all stay. A later month can turn an organisation's whole
    history active, so this is always rebuilt in full. ``activity`` is the result of
    ``org_activity`` where that is at hand.
    """
    activity = org_activity(conformed) if activity is None else activity
    flagged = attach_flag(staged_rows(conformed), activity, "org_code")
    keys = [c for c in ("file_id", "domain", "file_name", "row_no", "fetched_at") if keep_file_keys and c in conformed.columns]
    return flagged.select(*keys, *STG_COLUMNS)


def unparseable_period_rows(conformed: DataFrame) -> DataFrame:
    """Quarantine: organisation rows left out of staging because the period can't be read."""
    kept = with_period_date(kept_rows(conformed))
    return kept.where(F.col("period_date").isNull()).select("domain", "file_name", "row_no", "period")


def row_totals(conformed: DataFrame) -> DataFrame:
    """Activity total (NULL as 0) and admissions total (NULL-propagating) per kept row."""
    return kept_rows(conformed).select(
        "domain", "file_name", "row_no",
        activity_total().cast("bigint").alias("activity_total"),
        admissions_total().cast("bigint").alias("total_emergency_admissions"))
