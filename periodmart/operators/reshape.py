"""Reshaping: wide rows to long rows in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_groups(df: DataFrame, ids: Sequence[str], labels: Sequence[str], measures: Sequence[str],
                   groups: Sequence[tuple]) -> DataFrame:
    """Turn each wide row into exactly ``len(groups)`` rows.

    Each group is ``(*label_values, *measure_columns)``: constant labels then the
    source columns that fill ``measures``. Rows whose measures are NULL are kept
    (unlike SQL UNPIVOT), and the input is scanned once (``inline`` of an array).
    """
    n_labels = len(labels)
    structs = []
    for group in groups:
        label_values, sources = group[:n_labels], group[n_labels:]
        fields = [F.lit(v).alias(lbl) for lbl, v in zip(labels, label_values)]
        fields += [F.col(src).alias(m) for m, src in zip(measures, sources)]
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))
