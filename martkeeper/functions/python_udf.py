"""Wrap a Python string parser in a batched Arrow UDF."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_TEXTS_PER_CHUNK = 64
# Long texts flush a chunk early. Texts are never split, so a chunk can exceed this limit by up to one text.
_CHARACTERS_PER_CHUNK = 1 << 19


def apply_parser_udf(
    parse: Callable[[str], object], text: Column | str, result_type: str
) -> Column:
    """Apply ``parse`` to every non-null ``text``.

    The module that defines ``parse`` is pickled by value, so executors do not need this package installed.
    The UDF is marked non-deterministic only to stop the optimizer from inlining it into filters, which would
    parse each text several times. Workers hold a full input batch in memory; see ``session.limit_arrow_batches``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[parse.__module__])
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python objects use far more memory than Arrow data, so yield results in small chunks.
        for batch in batches:
            results, char_count = [], 0
            for row_number, scalar in enumerate(batch, 1):
                value = scalar.as_py()
                results.append(None if value is None else parse(value))
                char_count += len(value or "")
                if (
                    row_number == len(batch)
                    or len(results) == _TEXTS_PER_CHUNK
                    or char_count >= _CHARACTERS_PER_CHUNK
                ):
                    yield pa.array(results, arrow_type)
                    results, char_count = [], 0

    return F.arrow_udf(parse_texts, spark_type).asNondeterministic()(text)
