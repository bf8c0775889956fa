"""Compact binary storage for token ids, ranked by frequency and encoded as Stream VByte (Lemire, Kurz and Rupp, 2018).

A folder contains the ``tokens/*.bin`` files, a ``vocabulary`` table mapping each ``rank`` to its ``token_id``, and a
``manifest`` table. The manifest is written last and lists the committed files with their ``first_token`` offsets. Each
file is a sequence of blocks with the following little-endian layout:

- the magic bytes ``TOKS``, then the document, token and data byte counts as 64-bit integers;
- the CRC-32 of the rest of the block;
- one record per document: its id (64 bits), its token count (32 bits) and a null flag for the id (8 bits);
- one control byte per four tokens, with two bits for each token's size, starting from the least significant bits;
- the data bytes: each token's rank, encoded in one to four bytes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwatch.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    split_batches,
    encode_utf8,
)
from clipwatch.llm.tokenizing import build_batch_tokenizer, vocabulary_size
from clipwatch.operators.ordering import running_totals
from clipwatch.session import stage_to_parquet
from clipwatch.sources.folders import FileSystems, qualify_path
from clipwatch.sources.inputs import escape_pattern
from clipwatch.sources.tables import create_small_dataframe, write_table

_MAGIC = b"TOKS"
_HEADER_FORMAT = "<4sqqqI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_RECORD_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])
_TOKENS_PER_TASK = 1 << 26

# Lookup tables indexed by control byte: the size, data offset and bit mask of each of its four values.
_VALUE_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_VALUE_OFFSETS = _VALUE_SIZES.cumsum(1) - _VALUE_SIZES
_VALUE_MASKS = ((1 << 8 * _VALUE_SIZES) - 1).astype(np.uint32)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 1,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize documents, write their token ids to a new folder in ``doc_id`` order, and return the manifest.

    Each text is tokenized once and its ids are shuffled once, with the partition count scaled to the token count. The
    writer rolls over to a new file once the current one has at least ``file_tokens`` ids.

    Every document ends with ``end_id``; a null or empty text produces only that id. Duplicate rows are preserved, and
    rows with the same ``doc_id`` are adjacent in unspecified order. Frequency ties are broken by token id. Null
    document ids sort last, a text is never split across blocks, and other columns are ignored. Empty input produces a
    folder with no token files.
    """
    spark = docs.sparkSession
    root = qualify_path(docs.sparkSession, folder)
    vocab_size = max(vocabulary_size(tokenizer_path), end_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1).str
    tokens_df, counts = _tokenize_and_count(
        docs, build_batch_tokenizer(spark, tokenizer_path, end_id, dtype), vocab_size
    )
    rank_to_id = np.argsort(-counts, kind="stable")
    vocabulary = zip(
        range(vocab_size), rank_to_id.tolist(), counts[rank_to_id].tolist()
    )
    write_table(
        create_small_dataframe(
            spark, vocabulary, "rank INT, token_id BIGINT, count BIGINT"
        ),
        f"{root}/vocabulary",
    )
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    file_systems = FileSystems(spark)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches, "ids")

        def iter_blocks(first_batch: pa.RecordBatch, entry: dict) -> Iterator[bytes]:
            for batch in chain([first_batch], batch_iter):
                ids = RaggedArray.of_binary(batch["ids"], dtype)
                yield _encode_block(
                    batch["doc_id"], RaggedArray(id_to_rank[ids.values], ids.offsets)
                )
                entry["n_docs"] += len(ids)
                entry["n_tokens"] += len(ids.values)
                if entry["n_tokens"] >= file_tokens:
                    return

        for file_index, first_batch in enumerate(batch_iter):
            # Each task attempt writes uniquely named files, and only one attempt's files are committed to the manifest.
            file_name = f"{TaskContext.get().partitionId():07d}-{file_index:07d}-{uuid.uuid4().hex}.bin"
            entry = {"file": file_name, "n_docs": 0, "n_tokens": 0}
            file_systems.write(
                f"{root}/tokens/{file_name}", iter_blocks(first_batch, entry)
            )
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [tokens_df.doc_id.asc_nulls_last(), tokens_df.row]
    n_partitions = max(
        -(-int(counts.sum()) // _TOKENS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    sorted_df = (
        tokens_df.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
    )
    files_df = stage_to_parquet(
        sorted_df.mapInArrow(
            write_partition, "file STRING, n_docs BIGINT, n_tokens BIGINT"
        )
    )
    manifest_df = running_totals(files_df, [], ["file"], end="n_tokens")
    return write_table(
        manifest_df.selectExpr(*files_df.columns, "end - n_tokens AS first_token"),
        f"{root}/manifest",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. Each task holds one block in memory at a time. A missing,
    truncated or corrupt file fails the job.
    """
    root = qualify_path(spark, folder)
    file_systems = FileSystems(spark)
    vocabulary = (
        spark.read.parquet(escape_pattern(f"{root}/vocabulary"))
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = vocabulary["token_id"].to_numpy().astype("<u4")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = entry["first_token"]
            for doc_ids, ranks in _read_blocks(
                file_systems, f"{root}/tokens/{entry['file']}"
            ):
                ids = (
                    RaggedArray(rank_to_id[ranks.values], ranks.offsets)
                    .to_binary()
                    .cast(pa.binary())
                )
                starts = token_offset + ranks.offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": ranks.lengths,
                        "ids": ids,
                    }
                )
                token_offset += len(ranks.values)
            if token_offset != entry["first_token"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold as many tokens as the manifest says"
                )

    manifest_df = spark.read.parquet(escape_pattern(f"{root}/manifest"))
    files_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return files_df.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control and data bytes, zero-padding the input to a multiple of four."""
    padded = np.pad(values.astype("<u4"), (0, -len(values) % 4))
    size_codes = sum((padded >> shift > 0).view(np.uint8) for shift in (8, 16, 24))
    control = (
        size_codes[::4]
        | size_codes[1::4] << 2
        | size_codes[2::4] << 4
        | size_codes[3::4] << 6
    )
    return (
        control,
        padded.view(np.uint8)[
            _VALUE_MASKS.astype("<u4").take(control, axis=0).ravel().view(np.uint8) > 0
        ],
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode ``encode_values`` output by loading four bytes at each value's offset and masking off the extra bytes."""
    windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=(1,))
    offsets = lengths_to_offsets(_VALUE_SIZES.sum(1)[control])[
        :-1, None
    ] + _VALUE_OFFSETS.take(control, axis=0)
    return (windows.take(offsets) & _VALUE_MASKS.take(control, axis=0)).ravel()


def _encode_block(doc_ids: pa.Array, ranks: RaggedArray) -> bytes:
    fields = [
        doc_ids.fill_null(0).to_numpy(),
        ranks.lengths,
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    control, data = encode_values(ranks.values)
    body = b"".join([np.rec.fromarrays(fields, _RECORD_DTYPE).tobytes(), control, data])
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(ranks),
            len(ranks.values),
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _read_blocks(
    file_systems: FileSystems, path: str
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    with file_systems.open(path) as file:
        while header := file.read(_HEADER_BYTES):
            magic, n_docs, n_tokens, n_bytes, checksum = struct.unpack(
                _HEADER_FORMAT, header.ljust(_HEADER_BYTES)
            )
            control_offset = n_docs * _RECORD_DTYPE.itemsize
            data_offset = control_offset + (n_tokens + 3) // 4
            is_valid_header = (
                magic == _MAGIC
                and 0 <= data_offset + n_bytes <= file.size() - file.tell()
            )
            if (
                not is_valid_header
                or zlib.crc32(body := file.read(data_offset + n_bytes)) != checksum
            ):
                raise ValueError(f"{path} has a damaged block")
            records = np.frombuffer(body, _RECORD_DTYPE, n_docs)
            _, control, data = np.split(
                np.frombuffer(body, np.uint8), [control_offset, data_offset]
            )
            doc_ids = pa.array(records["doc_id"].copy(), mask=records["is_null"].copy())
            yield doc_ids, RaggedArray(
                decode_values(control, data)[:n_tokens],
                lengths_to_offsets(records["n_tokens"]),
            )


def _tokenize_and_count(
    docs: DataFrame, encode: Callable[[pa.Array], RaggedArray], vocab_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Stage each document's ``ids`` with a unique ``row`` id, and count token frequencies in the same pass.

    Each task emits one extra final row containing the ``counts`` for its partition.
    """
    schema = StructType.fromDDL("doc_id BIGINT, ids BINARY, counts ARRAY<BIGINT>")
    arrow_schema = to_arrow_schema(schema)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "text"):
            ids = encode(batch["text"])
            partition_counts += np.bincount(ids.values, minlength=vocab_size)
            yield pa.record_batch(
                [batch["doc_id"], ids.to_binary(), pa.nulls(len(ids))],
                schema=arrow_schema,
            )
        yield pa.RecordBatch.from_pylist([{"counts": partition_counts}], arrow_schema)

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias("text")
    )
    staged_df = stage_to_parquet(
        texts_df.mapInArrow(tokenize_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    totals = (
        staged_df.selectExpr("posexplode(counts) AS (id, n)")
        .where("n > 0")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return staged_df.where("counts IS NULL"), counts
