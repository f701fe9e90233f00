"""Running Python over long texts in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def map_batches(rows: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``function`` to batches of ``rows``, in whatever tasks hold them.

    ``function`` gets a dict of column lists and returns one for ``schema``; it may
    return any number of rows. Batches are held to 1000 rows, because a text can be
    long.
    """
    return stream_batches(rows, lambda batches: map(function, batches), schema)


def stream_batches(rows: DataFrame, function: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]],
                   schema: str) -> DataFrame:
    """As ``map_batches``, for a function over all batches of a task in turn."""
    conf = rows.sparkSession.conf
    if int(conf.get(BATCH_ROWS_CONF)) > BATCH_ROWS or int(conf.get(BATCH_ROWS_CONF)) <= 0:
        conf.set(BATCH_ROWS_CONF, str(BATCH_ROWS))
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ({name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}
                   for batch in batches if batch.num_rows)
        for out in function(columns):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[field.name], type=field.type) for field in arrow], schema=arrow)

    return rows.mapInArrow(run, struct)
