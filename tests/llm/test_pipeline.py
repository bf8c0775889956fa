import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    encode_training_ids,
)


def run(spark, data_dir, rows, labels):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return docs, *(
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )


def test_each_stage_removes_only_the_expected_content(spark, tmp_path):
    clean = {doc_id: make_prose(doc_id, 200) for doc_id in range(100, 200)} | {
        200: make_prose(200, 8000)
    }
    # Synthetic low-quality text: prose with symbols after every word.
    noisy = {
        doc_id: make_prose(doc_id, 200).replace(" ", "$$$ ")
        for doc_id in range(300, 330)
    }
    duplicates = {
        400: clean[100],
        401: f"{make_prose(401, 90)}\n{clean[101]}",
        402: clean[200] + " ta",
    }
    rows = [
        *clean.items(),
        *noisy.items(),
        *duplicates.items(),
        (102, clean[102]),
        (500, None),
        (501, ""),
    ]
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*clean, *noisy] if doc_id % 2
    ]
    docs, filtered, line_deduped, near_deduped, packed = run(
        spark, tmp_path, rows, labels
    )

    assert docs.dtypes == filtered.dtypes == line_deduped.dtypes == near_deduped.dtypes
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        zip([*clean, *duplicates, 102])
    )
    assert to_multiset(line_deduped.select("doc_id")) == to_multiset(
        zip([*clean, 401, 402, 102])
    )
    expected = clean | {401: make_prose(401, 90)}
    assert to_multiset(near_deduped.select("doc_id", "text", "n_chars")) == to_multiset(
        (*row, len(row[1])) for row in expected.items()
    )
    pieces = packed.orderBy("doc_id", "piece").collect()
    assert b"".join(row.ids for row in pieces) == b"".join(
        encode_training_ids(expected.values())
    )


def test_near_duplicate_is_dropped_after_line_dedup_removes_shared_lines(
    spark, tmp_path
):
    shared_line = make_prose(1, 8000)
    last_line = make_prose(2, 100)
    rows = [
        (1, f"{shared_line}\n{last_line}"),
        (2, f"{shared_line}\n{last_line} ta"),
        (3, make_prose(3, 100)),
    ]
    *_, line_deduped, near_deduped, _ = run(spark, tmp_path, rows, [])
    assert to_multiset(line_deduped.select("doc_id", "text")) == to_multiset(
        [rows[0], (2, f"{last_line} ta"), rows[2]]
    )
    assert to_multiset(near_deduped.select("doc_id", "text")) == to_multiset(rows[::2])
    unrelated_docs = documents(
        spark, [(1, make_prose(4, 100)), (2, make_prose(5, 100))]
    )
    assert (
        corpus_pipeline.keep_one_of_near_duplicates(
            spark, unrelated_docs, str(tmp_path)
        ).count()
        == 2
    )


def test_edge_case_rows(spark, tmp_path):
    *_, near_deduped, packed = run(spark, tmp_path, EDGE_CASE_ROWS, [])
    assert to_multiset(near_deduped.select("doc_id")) == to_multiset(
        zip([0, 1, 3, 4, 5, 6, 7, 8, 40, 41, 41, None])
    )
    assert to_multiset(packed.filter("piece = 0").select("doc_id")) == to_multiset(
        near_deduped.select("doc_id")
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", [-3, -2, -1, None]),
        ("line_dedup", [2**62]),
        ("simhash_near_dedup", [-2, -1, None, 2, 40, 2**62]),
        ("best_fit_packing", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_docs, tmp_path, name, dropped
):
    spark.createDataFrame([(None, None)], "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, str(tmp_path))
    if name == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == odd_docs.dtypes
    assert to_multiset(result.select("doc_id")) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    ) - to_multiset(zip(dropped))


def test_empty_input(spark, tmp_path):
    assert [df.count() for df in run(spark, tmp_path, [], [])] == [0] * 5
