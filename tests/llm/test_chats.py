"""Tests for chat normalization and formatting. All chat turns defined here are synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from clipwatch.llm.chat_format import ChatTemplate, format_chats
from clipwatch.llm.chat_layouts import (
    LAYOUTS,
    ArrayMapping,
    RoleField,
    Layout,
    TurnMapping,
    normalize_turns,
    profile_layouts,
)
from clipwatch.llm.queries import chat_round_trip, read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    physical_plan,
    make_prose,
    sha256,
    read_parquet_rows,
)

GREETING_TURNS = [("user", "hi"), ("assistant", "hello")]
RECORD_CASES = [
    (
        {"prompt": "hi", "completion": "hello", "a.b": {"c`d: >": [[{"e": None}]]}},
        "prompt and completion",
        GREETING_TURNS,
    ),
    (
        {"completion": None, "prompt": "hi"},
        "prompt and completion",
        [GREETING_TURNS[0], ("assistant", "")],
    ),
    (
        {"question": "hi", "answer": 42},
        "question and answer",
        [GREETING_TURNS[0], ("assistant", "42")],
    ),
    (
        {"instruction": "hi", "input": "", "output": "hello"},
        "instruction and output",
        GREETING_TURNS,
    ),
    (
        {
            "system": "be kind",
            "history": [["hi", "hello"]],
            "instruction": "add",
            "input": "1, 2",
            "output": "3",
        },
        "instruction and output",
        [
            ("system", "be kind"),
            *GREETING_TURNS,
            ("user", "add\n\n1, 2"),
            ("assistant", "3"),
        ],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "hello"},
            ]
        },
        "conversations",
        GREETING_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}, "b"]}]},
        "contents",
        [("assistant", "a\nb")],
    ),
    (
        {
            "prompt": "hi",
            "completion": None,
            "messages": [
                {"role": "user", "content": [{"image": "cat.png"}, {"text": "hi"}]},
                {"role": "assistant", "content": "hello", "weight": 0.5},
                {"content": None},
            ],
        },
        "messages",
        [*GREETING_TURNS, ("", "")],
    ),
    ({"messages": []}, None, []),
    ({"wrapped": {"prompt": "hi", "completion": "hello"}}, None, []),
    ([1, 2], None, []),
]


def make_json_records_df(spark, texts):
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "conv_id BIGINT, line STRING"
    )
    return records_df.withColumns(
        {name: lit(name) for name in ("record", "paths", "layout", "turns", "prompt")}
    )


def make_turns_df(spark, rows):
    extra_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMNS, "record", "layout", "turns", "part"]
        if name != "role"
    }
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    ).withColumns(extra_columns)


def reference_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def reference_digests(rows):
    for conv_id, turns in reference_conversations(rows).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join("%s\n%s\n" % turn for turn in turns)
        ), len(assistant_text), sha256(assistant_text)


def test_detects_layout_per_record(spark, either_join):
    records_df = make_json_records_df(
        spark,
        [*(json.dumps(record) for record, *_ in RECORD_CASES), "{not json", "", None],
    )
    expected = [(layout, turns) for _, layout, turns in RECORD_CASES] + [(None, [])] * 3
    result_df = normalize_turns(records_df, "line").select("conv_id", "layout", "turns")
    assert to_multiset(result_df) == to_multiset(
        (conv_id, *values) for conv_id, values in enumerate(expected)
    )


def test_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"a": [{"b": 1}, {"c": "x"}], "d": null}',
        '{"d": null, "a": [{"c": 2.5, "b": "y"}]}',
        '{"a": {"b": 1}}',
    ]
    profile_df = profile_layouts(make_json_records_df(spark, texts), "line").filter(
        "layout IS NULL"
    )
    expected = [
        (["$.a", "$.a[].b", "$.a[].c", "$.d", "$.d=null"], 2),
        (["$.a", "$.a.b"], 1),
    ]
    assert to_multiset(profile_df.select("paths", "n_records")) == to_multiset(expected)


def test_supports_typed_columns_and_custom_layouts(spark):
    posts_mapping = ArrayMapping(
        "$.thread.posts",
        [TurnMapping(RoleField("$.by.kind", {"staff": "assistant"}), ["$.body"])],
    )
    forum_layout = Layout(
        "forum", ["$.thread.posts[].by.kind", "$.thread.posts[].body"], [posts_mapping]
    )
    thread_schema = (
        "STRUCT<posts: ARRAY<STRUCT<by: STRUCT<kind: STRING>, body: STRING>>>"
    )
    rows = [
        ("a", "hi", "hello", None),
        ("b", None, None, ([(("user",), "hi"), (("staff",), "hello")],)),
    ]
    records_df = spark.createDataFrame(
        rows, f"conv_id STRING, prompt STRING, response STRING, thread {thread_schema}"
    )
    result_df = normalize_turns(records_df, layouts=[*LAYOUTS, forum_layout]).select(
        "conv_id", "layout", "turns"
    )
    assert to_multiset(result_df) == to_multiset(
        [("a", "prompt and response", GREETING_TURNS), ("b", "forum", GREETING_TURNS)]
    )
    assert to_multiset(
        normalize_turns(records_df.select("conv_id", "thread")).select("layout")
    ) == to_multiset([(None,)] * 2)


def test_formatted_text_and_loss_mask(spark):
    rows = [(1, 0, "user", r"é🙂 C:\x </turn>"), (1, 1, "assistant", r"<\turn>")]
    (chat,) = format_chats(normalize_turns(make_turns_df(spark, rows))).collect()
    assert (
        chat.formatted
        == "<turn>user\né🙂 C:\\x <\\/turn></turn>\n<turn>assistant\n<\\\\turn></turn>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == [r"<\\turn>"]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_end|>"),
        ChatTemplate("### ", "[$]", ("##", "ser")),
    ],
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    markers = [template.start, template.end, *template.reserved]
    fragments = [
        *markers,
        *(fragment for marker in markers for fragment in (marker[:1], marker[1:])),
        *"\\\\\n%+🙂\ufeff",
    ]
    payloads = ["".join(rng.choices(fragments, k=n % 9)) for n in range(1200)]
    rows = [
        (n // 4, n, ["user", "assistant", payloads[-n]][n % 3], text)
        for n, text in enumerate(payloads)
    ]
    chats_df = format_chats(normalize_turns(make_turns_df(spark, rows)), template)
    parsed_columns = template.read_turns("formatted"), template.read_masked(
        "formatted", "loss_spans"
    )
    expected = reference_conversations(rows)
    for conv_id, formatted, turns, masked in chats_df.select(
        "conv_id", "formatted", *parsed_columns
    ).collect():
        assert [formatted.count(marker) for marker in (*markers[:2], markers[-1])] == [
            4,
            4,
            0,
        ]
        assert masked == [
            text for role, text in expected[conv_id] if role == "assistant"
        ]
        assert turns == expected.pop(conv_id)
    assert not expected


def test_edge_case_rows(spark):
    rows = [
        (n % 3, n // 4, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, 1, "assistant", "no id"),
        (None, 0, None, None),
        (5, None, "user", "last"),
        (5, 9, "user", "first"),
    ]
    rows += [
        *[(6, 0, "assistant", "twice")] * 2,
        (6, 0, "assistant", "tied"),
        (7, 0, "assistant", "é<" * 2_000_000),
    ]
    result_df = chat_round_trip(make_turns_df(spark, rows).checkpoint())
    assert to_multiset(result_df.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))


def test_splits_skewed_conversations_into_bounded_parts(spark, either_join):
    rows = [
        (None, n // 2, ["user", "assistant"][n % 2], make_prose(n, 5))
        for n in range(600)
    ]
    rows += [*[(1, 0, "assistant", "again")] * 600, (2, 0, "user", "short")]
    turns_df = normalize_turns(make_turns_df(spark, rows)).checkpoint()
    parts = format_chats(turns_df, part_chars=1000).orderBy("part").collect()
    reassembled = defaultdict(str)
    for part in parts:
        reassembled[part.conv_id] += part.formatted
    assert max(len(part.formatted) for part in parts) < 1100
    assert {part.conv_id for part in parts if part.is_split} == {None, 1}
    assert reassembled == dict(
        format_chats(turns_df).select("conv_id", "formatted").collect()
    )
    assert to_multiset(
        chat_round_trip(make_turns_df(spark, rows), 1000).drop("formatted_chars")
    ) == to_multiset(reference_digests(rows))


def test_empty_input(spark):
    assert chat_round_trip(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers",
    [("<", "</t>"), ("<t>", "\\end"), ("##", "</t>"), ("<t>", "x<t>x"), ("<t>", ">>")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_job_matches_reference(spark, sample_data):
    rows = read_parquet_rows(
        sample_data, "conversations", ("conv_id", "turn", "role", "text")
    )
    conversations_df = read_table(spark, sample_data, "conversations")
    assert (
        physical_plan(format_chats(normalize_turns(conversations_df))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    result_df = chat_round_trip(conversations_df)
    assert physical_plan(result_df).count("FileScan") == 1
    assert to_multiset(result_df.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )
