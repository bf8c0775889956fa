"""Apply a NumPy function to rows that each hold a file, a clip or a block of frames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from clipwatch.errors import RowError
from clipwatch.sources.folders import FileWriter

ColumnBatch = dict[str, Any]

_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 128


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[ColumnBatch]],
    schema: str,
    *,
    keep: Sequence[str],
    inputs: Sequence[str],
    failures: bool = False,
    keep_if_failed: Sequence[str] = (),
    writer: FileWriter | None = None,
) -> DataFrame:
    """Call ``func`` on the ``inputs`` columns of each row and return its output alongside the ``keep`` columns.

    Numeric arrays are passed as NumPy arrays, other arrays as Arrow arrays and binary values as memory views.
    ``func`` yields dictionaries with the fields of ``schema``. NumPy arrays yielded for scalar fields
    are exploded into one row per element, and all other values are repeated on those rows.

    If ``failures`` is set, the result has an ``error`` column. An input row that raises ``RowError`` or already has
    an error produces one row with only its ``keep`` columns, the error message and the ``keep_if_failed`` columns.
    The ``keep_if_failed`` columns are null in all other rows.

    If given, ``writer`` writes the ``file_bytes`` that ``func`` yields, and the result has their ``location`` instead.
    """
    keep, inputs = [*keep, *keep_if_failed], list(inputs)
    error_cols = ["error"] if failures and "error" in df.columns else []
    input_df = df.select(*dict.fromkeys(keep + inputs + error_cols))
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    output_fields = (
        [input_df.schema[name] for name in keep]
        + result_schema.fields
        + [StructField("error", StringType())] * failures
    )
    output_names = [field.name for field in output_fields]

    def build_output_batch(
        batch: pa.RecordBatch,
        results: list[tuple[int, int, ColumnBatch]],
        errors: list[str] | None = None,
    ):
        row_indices, row_counts, chunks = zip(*results)
        chunk_indices = np.repeat(np.arange(len(chunks)), row_counts)
        input_indices = np.array(row_indices)[chunk_indices]
        failed_indices = (
            input_indices if errors else pa.nulls(len(input_indices), pa.int64())
        )
        columns = [
            batch.column(name).take(
                failed_indices if name in keep_if_failed else input_indices
            )
            for name in keep
        ]
        columns += [
            _build_arrow_column(
                [chunk[field.name] for chunk in chunks], field.type, chunk_indices
            )
            for field in arrow_schema
        ]
        if failures:
            columns.append(
                pa.array(errors)
                if errors
                else pa.nulls(len(chunk_indices), pa.string())
            )
        return pa.RecordBatch.from_arrays(columns, output_names)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scalar_cols = [
            field.name for field in arrow_schema if not pa.types.is_nested(field.type)
        ]
        variable_size_cols = [
            field.name
            for field in arrow_schema
            if pa.types.is_nested(field.type) or field.type == pa.binary()
        ]
        for batch in batches:
            results, buffered_bytes, row_errors = [], 0, {}
            errors = (
                batch.column("error").to_pylist()
                if error_cols
                else [None] * batch.num_rows
            )
            for row_idx, (error, *values) in enumerate(
                zip(errors, *(_iter_column_values(batch.column(n)) for n in inputs))
            ):
                if error is not None:
                    row_errors[row_idx] = error
                    continue
                try:
                    for chunk in func(*values):
                        n_rows = next(
                            (
                                len(chunk[n])
                                for n in scalar_cols
                                if isinstance(chunk[n], np.ndarray)
                            ),
                            1,
                        )
                        results.append((row_idx, n_rows, chunk))
                        buffered_bytes += n_rows * _ROW_OVERHEAD_BYTES + sum(
                            _size(chunk[name]) for name in variable_size_cols
                        )
                        if buffered_bytes >= _BATCH_BYTES:
                            yield build_output_batch(batch, results)
                            results, buffered_bytes = [], 0
                except RowError as exc:
                    if not failures:
                        raise
                    row_errors[row_idx] = str(exc)
            if results:
                yield build_output_batch(batch, results)
            if row_errors:
                null_chunk = dict.fromkeys(arrow_schema.names)
                yield build_output_batch(
                    batch,
                    [(row_idx, 1, null_chunk) for row_idx in row_errors],
                    list(row_errors.values()),
                )

    if writer:
        return input_df.mapInArrow(
            lambda batches: writer.write(process_batches(batches)),
            writer.schema(StructType(output_fields)),
        )
    return input_df.mapInArrow(process_batches, StructType(output_fields).toNullable())


def _iter_column_values(column: pa.Array) -> Iterable[Any]:
    dtype = column.type
    if pa.types.is_binary(dtype) or pa.types.is_large_binary(dtype):
        return (
            memoryview(scalar.as_buffer()) if scalar.is_valid else None
            for scalar in column
        )
    if not pa.types.is_list(dtype):
        return column.to_pylist()
    if pa.types.is_primitive(dtype.value_type):
        return (
            scalar.values.to_numpy(zero_copy_only=False) if scalar.is_valid else None
            for scalar in column
        )
    return (scalar.values for scalar in column)


def _size(value: bytes | Sequence) -> int:
    return len(value) if isinstance(value, bytes) else 8 * len(value)


def _build_arrow_column(
    values: list[Any], dtype: pa.DataType, chunk_indices: np.ndarray
) -> pa.Array:
    if isinstance(values[0], np.ndarray) and not pa.types.is_nested(dtype):
        return pa.array(np.concatenate(values), dtype)
    column = pa.array(values, dtype)
    return (
        column
        if np.array_equal(chunk_indices, np.arange(len(values)))
        else column.take(chunk_indices)
    )


def drop_failed_rows(df: DataFrame) -> DataFrame:
    """Filter out rows that have an ``error`` and drop that column."""
    return df.where("error IS NULL").drop("error")
