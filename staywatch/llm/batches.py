"""Helpers for applying vectorized functions to a column, slicing Arrow batches to limit task memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staywatch.functions.projection import unique_column_name

SLICE_SIZE = 2**19

_ROW_OVERHEAD = 64


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each of about ``slice_size`` bytes or elements.

    Values are never split across slices. Structs are sized by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(values)
        if values.type.num_fields
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD, dtype=np.int64)
        // slice_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns of the same name.

    ``compute`` takes a slice of ``input_col`` and returns one array per new column. Only ``input_col`` is sent to
    the Python workers.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def corpus_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                results = zip(compute(batch[batch_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in results],
                    fields=fields,
                )

    # Mark the UDF nondeterministic; otherwise a filter on its output makes Spark evaluate it twice.
    compute_udf = F.arrow_udf(corpus_results, result_schema).asNondeterministic()
    result_col = unique_column_name("result", df)
    output_columns = {name: F.col(result_col)[name] for name in result_schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(output_columns)
        .drop(result_col)
    )
