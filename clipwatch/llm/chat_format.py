"""Writing conversations as training text with a loss mask, and reading them back. Built-in functions only."""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    decode,
    encode,
    flatten,
    instr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from clipwatch.functions.columns import ColumnOrName, to_aliased_columns
from clipwatch.operators.joins import Lookup, estimate_size_sql
from clipwatch.operators.ordering import running_totals
from clipwatch.session import checkpoint_with_metrics

_PART_COLUMNS = ["conv_id", "part", "is_split"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``start``, its role, a line break, its text, ``end`` and another line break.

    No text can forge a turn. Where it holds one of the markers or of the ``reserved`` strings, a backslash is put after
    that string's first character, also if backslashes are there already. This can be undone, and changes no other text.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if any(
            len(control) < 2 or re.search(r"[\\\n]", control)
            for control in (self.start, self.end, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash or line break"
            )
        markers = product([self.start, self.end], repeat=2)
        overlap = any(
            second.startswith(first[cut:])
            for first, second in markers
            for cut in range(1, len(first))
        )
        if overlap or self.start in self.end or self.end in self.start:
            raise ValueError(
                "A marker must not hold the other, nor end as either of them starts"
            )

    def escape(self, text: ColumnOrName) -> Column:
        return regexp_replace(text, self._openings(), r"$0\\")

    def unescape(self, text: ColumnOrName) -> Column:
        return regexp_replace(text, rf"({self._openings()})\\", "$1")

    def header(self, role: ColumnOrName) -> Column:
        return concat(lit(self.start), self.escape(url_encode(role)), lit("\n"))

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into its turns, each with the ``role`` and ``text`` that it was made from."""

        def turn(body: Column) -> Column:
            role = url_decode(self.unescape(substring_index(body, "\n", 1)))
            return struct(
                role.alias("role"),
                self.unescape(substr(body, instr(body, "\n") + 1)).alias("text"),
            )

        pieces = F.filter(
            F.split(formatted, re.escape(self.start)), lambda _, place: place > 0
        )
        return transform(
            transform(pieces, lambda piece: substring_index(piece, self.end, 1)), turn
        )

    def read_masked(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """Return the unescaped text of each span of a loss mask."""

        # With four bytes per code point, a span is found without walking through all the text before it.
        def cut(wide: Column, span: Column) -> Column:
            content = substr(wide, span.start * 4 + 1, span.length * 4)
            return self.unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")
            )

        encoded = array(encode(formatted, "UTF-32"))
        return flatten(
            transform(
                encoded, lambda wide: transform(spans, lambda span: cut(wide, span))
            )
        )

    def _openings(self) -> str:
        """Match the first character of each control string, whatever backslashes stand between its characters."""
        spelled = (
            list(map(re.escape, control))
            for control in (self.start, self.end, *self.reserved)
        )
        return "|".join(
            "{}(?={})".format(first, r"\\*+".join(["", *rest]))
            for first, *rest in spelled
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learned_roles: Sequence[str] = ("assistant",),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Join the rows of ``canonical_turns`` into each conversation's ``formatted`` text, with one shuffle of the texts.

    Returns ``conv_id``, ``part``, ``is_split``, ``n_turns``, ``formatted`` and ``loss_spans``: the ``start``, from 0,
    and the ``length`` in code points of each text of the ``learned_roles``. A conversation of over ``part_chars`` comes
    in parts of about that size, which different tasks make. In the order of ``part``, they join up to its whole text.

    Records are ordered by ``position``, nulls last, and then by the roles and texts of their turns. Repeated rows are
    all kept, and rows without an id form one conversation. An empty text has an empty span, and a long one is never
    cut. A conversation without turns gives no row, other columns are ignored, and no rows give no rows.
    """
    in_part = f"PARTITION BY {', '.join(_PART_COLUMNS)}"
    numbered = _assign_parts(
        records.select("conv_id", "position", "turns"), template, part_chars
    ).selectExpr(
        *_PART_COLUMNS,
        f"row_number() OVER ({in_part} ORDER BY position NULLS LAST, turns) AS record",
        "turns",
    )
    turns = numbered.selectExpr(
        *_PART_COLUMNS, "record", "posexplode(turns) AS (step, turn)"
    )
    ending = f"{template.end}\n"
    written = turns.select(
        *_PART_COLUMNS,
        struct("record", "step").alias("place"),
        template.header("turn.role").alias("header"),
        template.escape("turn.text").alias("text"),
        col("turn.role").isin(list(learned_roles)).alias("is_learned"),
    )
    so_far = f"OVER ({in_part} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    start = f"sum(length(header) + length(text) + {len(ending)}) {so_far} - length(text) - {len(ending)}"
    placed = written.withColumn(
        "span", struct(*to_aliased_columns(start=start, length="bigint(length(text))"))
    )
    return (
        placed.withColumn("whole", concat("header", "text", lit(ending)))
        .groupBy(*_PART_COLUMNS)
        .agg(
            *to_aliased_columns(
                n_turns="count(*)",
                formatted="array_join(sort_array(collect_list(struct(place, whole))).whole, '')",
                loss_spans="sort_array(collect_list(span) FILTER (WHERE is_learned))",
            )
        )
    )


def _assign_parts(
    records: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Add each record's ``part``. Only the conversations that are measured to be too long are sorted by ranges."""
    per_turn = f"length(turn.role) + length(turn.text) + {len(template.start + template.end) + 2}"
    n_chars = f"aggregate(turns, 0L, (total, turn) -> total + {per_turn})"
    # Unlike a null id, a struct that holds one equals itself.
    sized = records.select(
        "*", *to_aliased_columns(key="struct(conv_id)", n_chars=n_chars)
    )
    totals = sized.groupBy("key").agg(*to_aliased_columns(n_chars="sum(n_chars)"))
    keys, measures = checkpoint_with_metrics(
        totals.filter(f"n_chars > {part_chars}").select("key"),
        size=estimate_size_sql(["key"]),
    )
    whole = to_aliased_columns(part="0L", is_split="false")
    if not measures["size"]:
        return records.select("*", *whole)
    long = Lookup(keys, measures["size"])
    # Copies of a record are interchangeable. Telling them apart lets a flood of them spread over tasks.
    copies = long.join(sized, ["key"], "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    counted = running_totals(
        copies, ["key"], [asc_nulls_last("position"), "turns", "copy"], end="n_chars"
    )
    split = counted.select(
        *records.columns,
        *to_aliased_columns(part=f"(end - n_chars) div {part_chars}", is_split="true"),
    )
    return (
        long.join(sized, ["key"], "left_anti")
        .select(*records.columns, *whole)
        .union(split)
    )
