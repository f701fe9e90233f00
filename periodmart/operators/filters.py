"""Row filters: summary rows, activity, dashboard selections and time ranges."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def is_summary_row(key: Column, marker: str = "TOTAL") -> Column:
    """True for total rows: the key, trimmed of spaces and upper-cased, equals ``marker``."""
    return F.upper(F.trim(key)) == marker


def drop_summary_rows(df: DataFrame, key: str = "org_code", marker: str = "TOTAL") -> DataFrame:
    """Drop published total rows and rows without a key.

    Recognised by the key alone ('TOTAL', 'Total ', 'TOTAl' ...), so a total row
    that carries a real period is dropped too. Apply before parsing periods: total
    rows usually carry a period that does not parse.
    """
    return df.where(F.col(key).isNotNull() & ~is_summary_row(F.col(key), marker))


def active_only(df: DataFrame, flag: str = "has_ae_attendance_data") -> DataFrame:
    """Keep every row of entities flagged active over their whole history."""
    return df.where(F.col(flag))


def filter_members(df: DataFrame, selections: Mapping[str, Iterable[str] | DataFrame | None]) -> DataFrame:
    """Multi-select filters: values within a column are ORed, columns are ANDed.

    A selection is a list of exact values or a DataFrame holding the selected values
    in a column of the same name; an empty or missing selection keeps every row.
    DataFrame selections are semi-joined on the executors.
    """
    out = df
    for column, chosen in selections.items():
        if chosen is None:
            continue
        if isinstance(chosen, DataFrame):
            out = out.join(chosen.select(column), column, "left_semi")
            continue
        values = list(chosen)
        if values:
            out = out.where(F.col(column).isin(values))
    return out


def filter_time_range(df: DataFrame, column: str = "period_date", start: date | str | None = None,
                      end: date | str | None = None) -> DataFrame:
    """Half-open range ``start <= column < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end).cast("date"))
    return df.where(cond)


def cross_filter(df: DataFrame, selected: DataFrame, on: str | list[str]) -> DataFrame:
    """Keep rows matching points selected in another chart (a semi join)."""
    keys = [on] if isinstance(on, str) else on
    return df.join(selected.select(*keys), keys, "left_semi")
