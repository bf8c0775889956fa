import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from clipwatch.llm import token_files
from clipwatch.llm.queries import TRAINING_VOCABULARY, stored_token_ids
from clipwatch.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from clipwatch.llm.tokenizing import tokenize, resolve_vocabulary_path
from clipwatch.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_parquet_rows,
    encode_training_ids,
)

VOCABULARY = resolve_vocabulary_path(TRAINING_VOCABULARY)


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_values_round_trip(values):
    assert (
        decode_values(*encode_values(np.array(values, np.uint32)))[
            : len(values)
        ].tolist()
        == values
    )


def test_layout_of_control_and_data_bytes():
    control, data = encode_values(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_edge_case_rows_round_trip_in_order_across_files(spark, odd_docs, out):
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": "64",
    }
    with settings(spark, small_batch_conf):
        manifest = write_token_files(odd_docs, VOCABULARY, out, file_tokens=10)
    assert manifest.count() > 8

    rows = sorted(read_token_files(spark, out).collect(), key=lambda row: row.start)
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        zip(doc_ids, encode_training_ids(texts))
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) // 4 for row in rows[:-1]), initial=0)
    )

    counts = Counter(
        np.frombuffer(b"".join(encode_training_ids(texts)), "<u4").tolist()
    )
    ranked = (
        spark.read.parquet(f"{out}/vocabulary")
        .filter("count > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row.token_id for row in ranked] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


def test_orphan_files_from_failed_task_attempts_are_ignored(spark, out, monkeypatch):
    def flaky_encode(doc_ids, ranks):
        if doc_ids[0].as_py() == 15 and TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")
        return original_encode(doc_ids, ranks)

    all_doc_ids = range(20 * spark.sparkContext.defaultParallelism)
    original_encode = token_files._encode_block
    docs = documents(spark, [(doc_id, "a") for doc_id in all_doc_ids])
    monkeypatch.setattr(token_files, "_encode_block", flaky_encode)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        manifest = write_token_files(docs, VOCABULARY, out, file_tokens=4)
    assert len(list(Path(out).glob("tokens/*.bin"))) > manifest.count()
    assert to_multiset(
        read_token_files(spark, out).select("doc_id", "start")
    ) == to_multiset((doc_id, 2 * doc_id) for doc_id in all_doc_ids)


def test_reader_raises_on_truncated_file(spark, out):
    entry = write_token_files(
        documents(spark, [(1, "a few words")]), VOCABULARY, out, end_id=70_000
    ).first()
    assert read_token_files(spark, out).first().ids[-4:] == (70_000).to_bytes(
        4, "little"
    )
    (Path(out) / "tokens" / entry.file).write_bytes(b"")
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, out).collect()


def test_reader_raises_on_corrupt_block(spark, out):
    entry = write_token_files(
        documents(spark, [(1, "a few words")]), VOCABULARY, out
    ).first()
    path = Path(out) / "tokens" / entry.file
    tokens_df = read_token_files(spark, out)
    original = path.read_bytes()
    # Simulate corruption: a truncated header, a truncated body and a modified byte.
    for corrupted in (
        original[:10],
        original[:-1],
        original[:-3] + b"\xff" + original[-2:],
    ):
        path.write_bytes(corrupted)
        with pytest.raises(PythonException, match="damaged block"):
            tokens_df.collect()


def test_read_and_write_parallelism_scales_with_token_count(spark, out, monkeypatch):
    monkeypatch.setattr(token_files, "_TOKENS_PER_TASK", 10)
    n_tasks = spark.sparkContext.defaultParallelism + 4
    manifest = write_token_files(
        documents(spark, [(doc_id, "a") for doc_id in range(5 * n_tasks)]),
        VOCABULARY,
        out,
    )
    assert manifest.count() == n_tasks
    assert (
        read_token_files(spark, out)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == n_tasks
    )


def test_rejects_tokenizer_whose_tokens_span_words(no_docs, tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenize(no_docs, str(tmp_path / "spanning.json"), end_id=1)


def test_empty_input(spark, no_docs, out):
    write_token_files(no_docs, VOCABULARY, out)
    assert read_token_files(spark, out).collect() == []


def test_job_matches_reference(spark, sample_data, out):
    doc_ids, texts = zip(*sorted(read_parquet_rows(sample_data)))
    encoded = encode_training_ids(texts)
    token_counts = [len(ids) // 4 for ids in encoded]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded),
    )
    assert to_multiset(stored_token_ids(spark, sample_data, out)) == to_multiset(
        expected
    )
    assert sum(
        path.stat().st_size for path in Path(out).glob("tokens/*.bin")
    ) < 1.7 * sum(token_counts)
