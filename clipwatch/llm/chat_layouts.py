"""Turning chat data of many layouts into canonical turns, with built-in functions only.

A record's *fingerprint* is a hash of the paths of its nested fields. Each distinct fingerprint is matched once against
the known layouts, and so selects the mapping for all its records. To read another layout, declare it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    schema_of_variant,
    size,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.joins import Lookup, estimate_size_sql
from clipwatch.session import checkpoint_with_metrics


class RoleField(NamedTuple):
    """A role that is read from a field, with other names for some of its values."""

    path: str
    renamed: Mapping[str, str] = {}


class TurnMapping(NamedTuple):
    """A turn whose text is that of some fields, parted by blank lines. An ``optional`` one is left out if empty."""

    role: str | RoleField
    fields: Sequence[str]
    optional: bool = False


class ArrayMapping(NamedTuple):
    """Turns for each element of an array. Their paths start at that element."""

    path: str
    turns: Sequence[TurnMapping]


class Layout(NamedTuple):
    """A mapping for the records that have all the ``required`` paths.

    ``position`` is the path of a number that orders the records of one conversation.
    """

    name: str
    required: Sequence[str]
    parts: Sequence[TurnMapping | ArrayMapping]
    position: str | None = None


def _build_qa_layout(question: str, answer: str, *context: str) -> Layout:
    turns = [
        TurnMapping("user", [f"$.{name}" for name in (question, *context)]),
        TurnMapping("assistant", [f"$.{answer}"]),
    ]
    return Layout(
        f"{question} and {answer}",
        [f"$.{question}", f"$.{answer}"],
        [_SYSTEM_TURN, _HISTORY_TURNS, *turns],
    )


def _build_message_list_layout(array: str, role: str, text: str) -> Layout:
    listed = ArrayMapping(
        f"$.{array}",
        [TurnMapping(RoleField(f"$.{role}", _ROLE_ALIASES), [f"$.{text}"])],
    )
    return Layout(
        array, [f"$.{array}[].{role}", f"$.{array}[].{text}"], [_SYSTEM_TURN, listed]
    )


# What published chat data sets call the three canonical roles.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
    "developer": "system",
}
_SYSTEM_TURN = TurnMapping("system", ["$.system"], optional=True)
_HISTORY_TURNS = ArrayMapping(
    "$.history", [TurnMapping("user", ["$[0]"]), TurnMapping("assistant", ["$[1]"])]
)

LAYOUTS = (
    Layout(
        "turn rows",
        ["$.turn", "$.role", "$.text"],
        [TurnMapping(RoleField("$.role"), ["$.text"])],
        position="$.turn",
    ),
    _build_message_list_layout("messages", "role", "content"),
    _build_message_list_layout("conversations", "from", "value"),
    _build_message_list_layout("contents", "role", "parts"),
    _build_qa_layout("instruction", "output", "input"),
    _build_qa_layout("instruction", "response", "context"),
    _build_qa_layout("prompt", "completion"),
    _build_qa_layout("prompt", "response"),
    _build_qa_layout("question", "answer"),
)

_EMPTY_TURNS_SQL = "cast(array() AS ARRAY<STRUCT<role: STRING, text: STRING>>)"
_NULL_MARKER = "=null"
# Walks through a type such as OBJECT<a: ARRAY<OBJECT<b: VOID>>>, with a stack of the paths that are open.
_PATHS_SQL = rf"""aggregate(
    regexp_extract_all(schema_of_variant(record), r'(?:(?:`[^`]*+`)++|\w++): |ARRAY<|OBJECT<|VOID|>', 0),
    struct('$' AS path, cast(array() AS ARRAY<STRING>) AS open, cast(array() AS ARRAY<STRING>) AS seen),
    (at, token) -> CASE token
        WHEN 'OBJECT<' THEN struct(at.path AS path, array_prepend(at.open, at.path) AS open, at.seen AS seen)
        WHEN 'ARRAY<' THEN struct(at.path || '[]' AS path, array_prepend(at.open, at.path) AS open, at.seen AS seen)
        WHEN '>' THEN struct(at.path AS path, slice(at.open, 2, size(at.open)) AS open, at.seen AS seen)
        WHEN 'VOID' THEN struct(at.path AS path, at.open AS open, array_append(at.seen, at.path || '{_NULL_MARKER}') AS seen)
        ELSE struct(
            at.open[0] || '.' || btrim(token, ': ') AS path,
            at.open AS open,
            array_append(at.seen, at.open[0] || '.' || btrim(token, ': ')) AS seen)
    END,
    at -> sort_array(at.seen))"""


def profile_layouts(
    records: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """List each ``fingerprint`` with its ``paths``, its ``n_records`` and the ``layout`` that it selects, or null.

    Of the layouts whose required paths are all there, the one with the most that are not null is selected, and of
    those the first. Other fields may be there too. The arguments are those of ``canonical_turns``.
    """

    def fit(number: int, layout: Layout) -> Column:
        required = lit(list(layout.required))
        n_null = size(
            array_intersect(
                "paths", lit([path + _NULL_MARKER for path in layout.required])
            )
        )
        rating = struct(
            size(required) - n_null, lit(-number), lit(layout.name).alias("name")
        )
        return when(size(array_except(required, "paths")) == 0, rating)

    shapes = _with_schema_fingerprint(records, json_column, layouts).groupBy(
        "fingerprint", "paths"
    )
    best = array_max(F.array(*(fit(*numbered) for numbered in enumerate(layouts))))
    return shapes.agg(*to_aliased_columns(n_records="count(*)")).withColumn(
        "layout", best["name"]
    )


def normalize_turns(
    records: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return each row's ``conv_id``, ``fingerprint``, ``layout``, ``position``, and ``turns`` of ``role`` and ``text``.

    A record is the JSON text in ``json_column``, or else the row itself. Each may have a layout of its own. A text that
    is given as a list of parts is their texts, a line each. ``records`` are read twice and need no shuffle.

    A null role or text becomes an empty one. A record that is null, is no JSON or fits no layout has a null ``layout``
    and no turns. Every row gives one row, also if it is repeated or its id is null. Texts are kept whole, columns that
    no layout reads are ignored, and no rows give no rows.
    """
    if len({layout.name for layout in layouts}) < max(len(layouts), 1):
        raise ValueError("There must be layouts, each with a name of its own")
    census = (
        profile_layouts(records, json_column, layouts)
        .select("fingerprint", "layout")
        .dropna()
    )
    selected, measures = checkpoint_with_metrics(
        census, n_bytes=estimate_size_sql(census.columns), names="collect_set(layout)"
    )
    record = col("record")
    position = lit(None).cast("bigint")
    turns = expr(_EMPTY_TURNS_SQL)
    for layout in (layout for layout in layouts if layout.name in measures["names"]):
        applies = col("layout") == layout.name
        turns = when(applies, _extract_turns(record, layout.parts)).otherwise(turns)
        if layout.position:
            position = when(
                applies, try_variant_get(record, layout.position, "bigint")
            ).otherwise(position)
    fingerprinted = _with_schema_fingerprint(records, json_column, layouts)
    mapped = Lookup(selected, measures["n_bytes"]).join(
        fingerprinted, ["fingerprint"], "left"
    )
    # Filters cannot move below a generator, where each would map the record again.
    mapped_once = explode(F.array(turns)).alias("turns")
    return mapped.select(
        "conv_id", "fingerprint", "layout", position.alias("position"), mapped_once
    )


def _with_schema_fingerprint(
    records: DataFrame, json_column: str | None, layouts: Sequence[Layout]
) -> DataFrame:
    if json_column:
        record = try_parse_json(json_column)
    else:
        read = {
            path[2:].replace("[", ".").partition(".")[0]
            for layout in layouts
            for path in _get_referenced_paths(layout)
        }
        record = to_variant_object(
            struct(*(f"`{name}`" for name in records.columns if name in read))
        )
    parsed = records.select("conv_id", explode(F.array(record)).alias("record"))
    listed = parsed.selectExpr("*", f"explode(array({_PATHS_SQL})) AS paths")
    return listed.withColumn("fingerprint", xxhash64("paths"))


def _get_referenced_paths(layout: Layout) -> list[str]:
    paths = [*layout.required, *filter(None, [layout.position])]
    for part in layout.parts:
        if isinstance(part, ArrayMapping):
            paths.append(part.path)
        else:
            paths += [
                *part.fields,
                *([part.role.path] if isinstance(part.role, RoleField) else []),
            ]
    return paths


def _extract_turns(
    value: Column, parts: Sequence[TurnMapping | ArrayMapping]
) -> Column:
    def of_part(part: TurnMapping | ArrayMapping) -> Column:
        if isinstance(part, ArrayMapping):
            elements = try_variant_get(value, part.path, "array<variant>")
            return coalesce(
                flatten(
                    transform(
                        elements, lambda element: _extract_turns(element, part.turns)
                    )
                ),
                F.array(),
            )
        filled = F.filter(
            F.array(*(_extract_text(value, path) for path in part.fields)),
            lambda text: text != "",
        )
        text = make_valid_utf8(array_join(filled, "\n\n"))
        turn = F.array(
            struct(_extract_role(value, part.role).alias("role"), text.alias("text"))
        )
        return F.filter(turn, lambda said: said.text != "") if part.optional else turn

    return concat(*map(of_part, parts))


def _extract_text(value: Column, path: str) -> Column:
    def of_part(part: Column) -> Column:
        is_bare = schema_of_variant(part) == "STRING"
        return when(is_bare, part.cast("string")).otherwise(
            try_variant_get(part, "$.text", "string")
        )

    lines = transform(try_variant_get(value, path, "array<variant>"), of_part)
    return coalesce(array_join(lines, "\n"), try_variant_get(value, path, "string"))


def _extract_role(value: Column, role: str | RoleField) -> Column:
    if isinstance(role, str):
        return lit(role)
    given = make_valid_utf8(
        coalesce(try_variant_get(value, role.path, "string"), lit(""))
    )
    return coalesce(
        *(when(given == old, new) for old, new in role.renamed.items()), given
    )
