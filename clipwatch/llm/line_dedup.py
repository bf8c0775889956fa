"""Deleting later copies of repeated runs of lines, found in a suffix array over line ids. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    monotonically_increasing_id,
)

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.llm.documents import DOCUMENT_KEY, join_decisions, key_columns
from clipwatch.llm.suffix_array import SEQUENCE_WINDOW_SPEC, build_suffix_array
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import first_row, running_totals
from clipwatch.session import stage_to_parquet

_LINE_KEY = ["line_hash", "line_checksum", "n_chars"]
_TRIM_CHARS_SQL = r"' \t\r'"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 50,
    drop_emptied: bool = False,
    spans_column: str | None = None,
) -> DataFrame:
    """Delete every line that lies in a run of lines of ``min_chars`` or more that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id`` and then by line, so the first copy always stays, and a document can repeat
    itself. Lines are compared and measured without the spaces, tabs and carriage returns around them. Blank lines
    neither count nor interrupt a run; they go only from between two deleted lines. A short common line, such as a
    closing bracket, stays unless it is part of a longer repeat.

    Returns all columns with the new ``text``. ``spans_column`` names one more, or one to replace, for the deleted
    spans: ``first_line`` and ``last_line``, from 0. ``drop_emptied`` leaves out rows that lost all but blank lines.
    A null or empty text stays as it is. Rows equal in id and text are one document, and all get its result; other
    rows that share an id are ordered by a hash of their text, and null ids come last. Texts and runs may be of any
    length, other columns may have any name, and no rows give no rows.
    """
    spans = _find_duplicate_spans(docs, max(min_chars, 1))
    by_document = spans.groupBy(*DOCUMENT_KEY).agg(
        *to_aliased_columns(
            spans="sort_array(collect_list(struct(first_line, last_line)))"
        )
    )
    # As a generator, the split is not inlined into the lambda below, where it would be repeated for every span.
    lines = r"explode(array(if(spans IS NULL, NULL, split(row.text, '\n')))) AS lines"
    gaps = """zip_with(concat(array(-1), spans.last_line), concat(spans.first_line, array(size(lines))),
                       (after, until) -> slice(lines, after + 2, until - after - 1))"""
    cleaned = join_decisions(docs, by_document, "left").selectExpr(
        "row", "spans", lines
    )
    cleaned = cleaned.withColumn(
        "text", expr(rf"nvl2(spans, array_join(flatten({gaps}), '\n'), row.text)")
    )
    if drop_emptied:
        cleaned = cleaned.filter(r"spans IS NULL OR btrim(text, ' \t\r\n') != ''")
    result = col("row").withField("text", col("text"))
    if spans_column:
        result = result.withField(f"`{spans_column}`", coalesce("spans", array()))
    return cleaned.select(inline(array(result)))


def _find_duplicate_spans(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``KEY``, ``first_line`` and ``last_line`` of every longest span of lines to delete.

    Of equal stretches only the first enters the suffix array, so even a huge group of copies is one sequence there.
    """
    stretches = stage_to_parquet(_find_candidate_spans(docs, min_chars))
    symbols = stage_to_parquet(
        _symbols(first_row(stretches, ["line_ids"], "id, digest, first_line"))
    )
    copies = stretches.join(
        symbols.selectExpr(*DOCUMENT_KEY, "line AS first_line"),
        [*DOCUMENT_KEY, "first_line"],
        "left_anti",
    )

    reached = symbols.join(_find_duplicate_runs(symbols, min_chars), "position", "left")
    covered = reached.withColumn(
        "reach", expr(f"max(reach) OVER ({SEQUENCE_WINDOW_SPEC})")
    ).filter("reach > position")
    spans = covered.withColumn(
        "span", expr(f"position - row_number() OVER ({SEQUENCE_WINDOW_SPEC})")
    )
    merged = spans.groupBy("stop", "span", *DOCUMENT_KEY).agg(
        *to_aliased_columns(first_line="min(line)", last_line="max(line)")
    )
    return merged.drop("stop", "span").union(
        copies.select(*DOCUMENT_KEY, "first_line", "last_line")
    )


def _find_candidate_spans(docs: DataFrame, min_chars: int) -> DataFrame:
    """Cut the documents at the lines that occur only once, and keep the stretches between them that are long enough."""
    trimmed = rf"transform(split(text, '\n'), (content, line) -> struct(line, btrim(content, {_TRIM_CHARS_SQL}) AS content))"
    filled = expr(
        f"posexplode(filter({trimmed}, entry -> entry.content != '')) AS (number, entry)"
    )
    # Two hashes and a length tell lines apart even among a trillion of them.
    identity = to_aliased_columns(
        line_hash="xxhash64(entry.content)",
        line_checksum="hash(entry.content)",
        n_chars="length(entry.content)",
    )
    keyed = docs.select(*key_columns(), "text")
    lines = stage_to_parquet(
        keyed.select(*DOCUMENT_KEY, filled).select(
            *DOCUMENT_KEY, "number", "entry.line", *identity
        )
    )
    common = lines.groupBy(*_LINE_KEY).count().filter("count > 1")
    repeated = Lookup.of(
        common.select(*_LINE_KEY, monotonically_increasing_id().alias("line_id"))
    ).join(lines, _LINE_KEY)
    return (
        repeated.groupBy(*DOCUMENT_KEY)
        .agg(
            *to_aliased_columns(
                entries="sort_array(collect_set(struct(number, line, line_id, n_chars)))"
            )
        )
        .selectExpr(*DOCUMENT_KEY, "posexplode(entries) AS (n_before, entry)")
        .groupBy(*DOCUMENT_KEY, expr("entry.number - n_before"))
        .agg(
            *to_aliased_columns(
                entries="sort_array(collect_list(entry))",
                total="sum(entry.n_chars)",
                last_line="max(entry.line)",
            )
        )
        .filter(f"total >= {min_chars}")
        .selectExpr(
            *DOCUMENT_KEY,
            "entries[0].line AS first_line",
            "last_line",
            "entries.line_id AS line_ids",
            "entries",
        )
    )


def _symbols(stretches: DataFrame) -> DataFrame:
    """Lay stretches end to end in corpus order, with a row for each line. An earlier line has a lower ``position``."""
    order = [*DOCUMENT_KEY, "first_line"]
    ordered = stretches.repartitionByRange(*order).sortWithinPartitions(*order)
    lines = ordered.selectExpr(
        *DOCUMENT_KEY,
        "size(entries) AS n_lines",
        "posexplode(entries) AS (n_before, entry)",
    )
    placed = lines.withColumn("position", monotonically_increasing_id())
    stop = "position - n_before + n_lines AS stop"
    return placed.selectExpr(
        "position",
        stop,
        "entry.line_id AS symbol",
        *DOCUMENT_KEY,
        "entry.line",
        "entry.n_chars",
    )


def _find_duplicate_runs(symbols: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``position`` of each later copy of a repeated run, and its ``reach``: one past its last position.

    The suffixes that share their first ``depth`` lines are an LCP interval of the suffix array. Its least LCP is the
    length of the maximal run that they all start with, and its least position is the copy that stays. A suffix needs
    its intervals only at the depths where its prefix is long enough, but would not be without its first or its last
    line. Such prefixes cover every longer repeat, and there are at most two per line on average.
    """
    placed = symbols.selectExpr(
        "position",
        "stop",
        "n_chars",
        f"sum(n_chars) OVER ({SEQUENCE_WINDOW_SPEC}) AS end",
    )
    close_by = f"RANGE BETWEEN CURRENT ROW AND {min_chars - 1} FOLLOWING"
    depths = placed.withColumn("begin", expr("end - n_chars")).selectExpr(
        "position",
        "max(end) OVER (PARTITION BY stop) - begin AS chars_left",
        f"count(*) OVER (PARTITION BY stop ORDER BY begin {close_by}) AS shortest",
        f"count(*) OVER (PARTITION BY stop ORDER BY end {close_by}) AS longest",
    )
    suffixes = depths.filter(f"chars_left >= {min_chars}").join(
        build_suffix_array(symbols), "position"
    )
    depth = "explode(sequence(shortest, greatest(shortest, longest))) AS depth"
    prefixes = stage_to_parquet(suffixes.selectExpr("position", "place", "lcp", depth))
    members = stage_to_parquet(
        running_totals(prefixes, ["depth"], ["place"], lcp_interval="int(lcp < depth)")
    )
    intervals = members.groupBy("depth", "lcp_interval").agg(
        *to_aliased_columns(
            earliest="min(position)", run_length="min(lcp) FILTER (WHERE lcp >= depth)"
        )
    )
    repeats = Lookup.of(intervals.filter("run_length IS NOT NULL")).join(
        members, ["depth", "lcp_interval"]
    )
    return (
        repeats.filter("position > earliest")
        .groupBy("position")
        .agg(*to_aliased_columns(reach="max(position + run_length)"))
    )
