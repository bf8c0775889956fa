import random
from collections import defaultdict
from os.path import commonprefix

from clipwatch.llm.line_dedup import dedup_lines
from clipwatch.llm.queries import deduplicated_lines
from clipwatch.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    read_parquet_rows,
)


def reference_line_dedup(rows, min_chars=50):
    """Deduplicate lines by comparing each suffix with all earlier ones sharing its first line. IDs must be unique."""
    suffixes_by_first_line = defaultdict(list)
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_numbers = [
            line_number for line_number, line in enumerate(lines) if line.strip(" \t\r")
        ]
        nonblank_lines, duplicate_indices = [
            lines[line_number].strip(" \t\r") for line_number in line_numbers
        ], set()
        for start, line in enumerate(nonblank_lines):
            longest_match = max(
                (
                    commonprefix([nonblank_lines[start:], suffix])
                    for suffix in suffixes_by_first_line[line]
                ),
                key=len,
                default=[],
            )
            if sum(map(len, longest_match)) >= min_chars:
                duplicate_indices.update(range(start, start + len(longest_match)))
            suffixes_by_first_line[line].append(nonblank_lines[start:])
        deleted_lines = {
            line_number
            for i in duplicate_indices
            for line_number in range(
                line_numbers[i], line_numbers[i + (i + 1 in duplicate_indices)] + 1
            )
        }
        yield doc_id, "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in deleted_lines
        ), len(deleted_lines)


def test_suffix_array_and_lcp_lengths(spark):
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(30)]
    sequences += [sequences[0], sequences[1][2:] + [7], [0] * 19, [1, 2] * 8, [9]]
    symbols = [
        (100 * n + offset, 100 * n + len(row), x)
        for n, row in enumerate(sequences)
        for offset, x in enumerate(row)
    ]
    suffixes = sorted(
        (row[offset:], 100 * n + offset)
        for n, row in enumerate(sequences)
        for offset in range(len(row))
    )
    expected = [
        (
            position,
            rank,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, position) in enumerate(suffixes)
    ]
    symbols_df = spark.createDataFrame(
        symbols, "position BIGINT, stop BIGINT, symbol BIGINT"
    )
    assert to_multiset(build_suffix_array(symbols_df)) == to_multiset(expected)


def test_handles_overlapping_runs_blank_lines_and_many_duplicates(spark, either_join):
    rng = random.Random(1)
    lines = [
        "",
        " \r",
        "}",
        "a",
        "a ",
        "bb",
        "four",
        "\tfour\r",
        "seven 7",
        "a line that is long enough",
    ]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {n}"], k=rng.randint(1, 14)))
        for n in range(150)
    ]
    texts += [
        "\n".join(["echo"] * 12),
        *[texts[3] + "\nshared by a third of all rows"] * 80,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = dedup_lines(documents(spark, rows), min_chars=12).select(
        "doc_id", "text"
    )
    assert to_multiset(result_df) == to_multiset(
        row[:2] for row in reference_line_dedup(rows, 12)
    )


def test_edge_case_rows(spark):
    passage = make_prose(1, 60)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, f"head\n{passage}\n\ntail")])
    result_df = dedup_lines(docs_df, drop_emptied=True, spans_column="spans")
    assert result_df.columns == docs_df.columns
    unchanged_rows = [
        (doc_id, text, ()) for doc_id, text in EDGE_CASE_ROWS if doc_id != 2**62
    ]
    assert to_multiset(result_df.select("doc_id", "text", "spans")) == to_multiset(
        [*unchanged_rows, (None, "head\n\ntail", [(1, 1)])]
    )
    assert set(to_multiset(result_df.drop("doc_id", "text", "spans"))) == set(
        to_multiset(docs_df.drop("doc_id", "text", "spans"))
    )


def test_empty_input(no_docs):
    assert dedup_lines(no_docs).collect() == []


def test_job_matches_reference(spark, sample_data):
    result_df = deduplicated_lines(spark, sample_data).select(
        "doc_id", "text", "n_deleted_lines"
    )
    assert to_multiset(result_df) == to_multiset(
        reference_line_dedup(read_parquet_rows(sample_data))
    )
