"""Add columns computed from whole texts by batched Arrow UDFs, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkeeper.llm.columns import sanitize_text, with_struct_fields
from martkeeper.session import limit_arrow_batches

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the row count of a slice when texts are short.
_ROW_BYTES = 512


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds for slices of about ``slice_bytes`` bytes.

    Texts are never split, so a slice can exceed the target size by one text.
    """
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // slice_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def with_text_results(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to a text column in batches and add its results as columns.

    ``func`` receives about ``slice_bytes`` bytes of non-null texts per call and returns the columns of ``schema`` in
    order. Each task also holds several off-heap copies of an Arrow batch, so the recommended batch size limit is set
    on the session unless it already has one.
    """
    limit_arrow_batches(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in iter_slice_bounds(texts, slice_bytes):
                columns = zip(func(texts[start:end]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_as_arrow(values, field) for values, field in columns],
                    fields=fields,
                )

    return with_struct_fields(
        df, F.arrow_udf(compute_slices, return_type)(sanitize_text(text_col))
    )


def _as_arrow(values, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
