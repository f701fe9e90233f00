"""Projections: renaming, merging synonym columns and row totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Project source columns to new names (values unchanged, not trimmed)."""
    return df.select(*keep, *[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def coalesce_synonyms(columns: Sequence[str], present: Sequence[str], cast: str | None = None,
                      convert=None) -> Column:
    """First non-NULL of the synonym columns that exist; a typed NULL if none does.

    Earlier names win. ``convert`` is applied to each column before merging.
    """
    have = [c for c in columns if c in set(present)]
    if not have:
        return F.lit(None).cast(cast or "string")
    exprs = [convert(F.col(c)) if convert else F.col(c) for c in have]
    merged = exprs[0] if len(exprs) == 1 else F.coalesce(*exprs)
    return merged.cast(cast) if cast else merged


def row_total(columns: Sequence[str], null_as_zero: bool) -> Column:
    """Sum across a row.

    With ``null_as_zero`` each NULL counts as 0 and the total is never NULL;
    otherwise any NULL term makes the total NULL.
    """
    terms = [F.coalesce(F.col(c), F.lit(0)) if null_as_zero else F.col(c) for c in columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
