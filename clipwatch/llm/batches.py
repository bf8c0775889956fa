"""Utilities for processing text with NumPy in bounded-size Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwatch.functions.columns import ColumnOrName, as_column

Built = TypeVar("Built")

_VALUES_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously. Row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> RaggedArray:
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64)),
        )

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Create a view of an Arrow binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def interleaved(
        cls, mask: np.ndarray, first: RaggedArray, second: RaggedArray
    ) -> RaggedArray:
        """Interleave two arrays, taking the next row from ``first`` where ``mask`` is true and ``second`` otherwise."""
        values = np.append(first.values, second.values.astype(first.values.dtype))
        combined = cls(
            values, np.append(first.offsets, second.offsets[1:] + len(first.values))
        )
        return combined.take(
            np.where(mask, np.cumsum(mask), np.cumsum(~mask) + len(first)) - 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_binary(self.to_binary().take(indices), self.values.dtype)

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows in ``[group_offsets[i], group_offsets[i + 1])`` into output row ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        offsets = (
            self.offsets * self.values.itemsize
            if self.values.itemsize > 1
            else self.offsets
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def iter_row_slices(
    lengths: np.ndarray, target_size: int = _VALUES_PER_SLICE
) -> Iterator[slice]:
    """Split rows into contiguous slices whose total length, excluding the last row, is below ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(lengths)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so each has about 1 MB of the binary ``column``, bounding the size of temporary arrays."""
    for batch in batches:
        for row_slice in iter_row_slices(RaggedArray.of_binary(batch[column]).lengths):
            yield batch[row_slice]


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit(""))).cast(
        "binary"
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], dict[str, Any]],
    schema: str,
    passthrough: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning ``doc_id`` plus the output columns declared in ``schema``.

    If ``passthrough`` columns are given, they are returned instead of ``doc_id``.
    """
    input_df = docs.select(
        *passthrough or [col("doc_id").cast("long").alias("doc_id")],
        encode_utf8("text").alias("text"),
    )
    output_schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(schema).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_names = input_df.columns[:-1]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            output_batch = pa.record_batch(
                {name: batch[name] for name in passthrough_names} | func(batch["text"])
            )
            yield output_batch.select(arrow_schema.names).cast(arrow_schema)

    return input_df.mapInArrow(process_batches, output_schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must not grow with the data. The result is cached for the broadcast's lifetime.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
