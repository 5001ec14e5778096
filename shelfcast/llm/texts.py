"""Utilities for applying Python functions to full texts in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.columns import column

SLICE_BYTES = 1 << 20


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def document_key(doc_id: str, text: str) -> Column:
    """Build a join key from the id and a hash of the text. Unlike the id alone, it is null-safe."""
    return struct(column(doc_id).alias("id"), xxhash64(column(text)).alias("version"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices exceeding ``max_bytes`` by at most their last text's size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective (collision-free) bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values, several times faster than ``np.unique`` on one text's hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def with_text_results(
    df: DataFrame,
    text: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Apply ``func`` to a text column as an Arrow UDF and add the result columns in ``schema``.

    ``func`` receives a list of non-null texts plus one list per column in ``extra_cols``, and
    returns one tuple per text. All other columns stay in the JVM. Existing columns with the same
    name as a result column are overwritten.
    """
    fields = StructType.fromDDL(schema)
    row_type = to_arrow_type(fields)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                list(func(*(values[rows].to_pylist() for values in inputs))), row_type
            )
            for rows in slice_by_bytes(inputs[0])
        ]
        return pa.chunked_array(chunks, row_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its results.
    udf = arrow_udf(process_batch, fields).asNondeterministic()
    tmp_col = unique_column_name(df, "result")
    result = df.withColumn(tmp_col, udf(sanitize_text(text), *extra_cols))
    return result.withColumns({name: col(tmp_col)[name] for name in fields.names}).drop(
        tmp_col
    )
