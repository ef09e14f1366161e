"""Running Python code over rows inside tasks, with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARROW_BATCH_ROWS = 256


def map_rows(
    rows: DataFrame,
    convert: Callable[[Iterator[dict]], Iterator[dict]],
    new_columns: str,
    same_columns: Sequence[str] = (),
) -> DataFrame:
    """Stream each partition through ``convert`` in small Arrow batches.

    Its rows have ``same_columns``, typed as in the input, and then ``new_columns``, which are given as DDL.
    """
    schema = StructType(
        [
            *(rows.schema[name] for name in same_columns),
            *StructType.fromDDL(new_columns),
        ]
    ).toNullable()
    layout = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            batch.slice(at, ARROW_BATCH_ROWS)
            for batch in batches
            for at in range(0, len(batch), ARROW_BATCH_ROWS)
        )
        results = convert(row for piece in pieces for row in piece.to_pylist())
        while converted := list(islice(results, ARROW_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(converted, layout)

    return rows.mapInArrow(run, schema)
