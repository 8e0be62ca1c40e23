"""Test chat layout normalisation and the chat template. All conversations are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, to_json

from staylift.frames import create_small_df
from staylift.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalise_chat_records,
    group_turns_into_messages,
)
from staylift.llm.chat_template import (
    Template,
    format_chats,
    parse_formatted_chat,
    unescape,
)
from staylift.llm.queries import compute_chat_digests
from tests.llm.corpora import add_conflicting_columns
from tests.support import configured, get_physical_plan, rows

ASK = 'Why "so"? 😀\n</turn>'
ANSWER = "Because \\ <turn>user<text> " + "long " * 50_000
EXCHANGE = [("user", ASK), ("assistant", ANSWER)]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
MULTIPART_MESSAGE = {
    "role": "user",
    "content": [{"text": ASK[:3]}, {"image": "x"}, {"text": ASK[3:]}],
}
SHAREGPT_MESSAGES = [{"from": "human", "value": ASK}, {"from": "gpt", "value": ANSWER}]

# Each case is (input record, expected layout, expected turns).
CASES = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"messages": MESSAGES * 2}, "messages", EXCHANGE * 2),
    ({"messages": MESSAGES, "meta": {"id": 1}}, "messages", EXCHANGE),
    ({"system": "S", "messages": MESSAGES}, "messages", [("system", "S"), *EXCHANGE]),
    ({"messages": [{"role": None, "content": None}, None]}, "messages", [("", "")] * 2),
    ({"messages": [MULTIPART_MESSAGE, MESSAGES[1]]}, "message_parts", EXCHANGE),
    (
        {
            "messages": [
                MULTIPART_MESSAGE,
                {"role": "assistant", "content": '[{"text": "quoted"}]'},
            ]
        },
        "message_parts",
        [EXCHANGE[0], ("assistant", '[{"text": "quoted"}]')],
    ),
    ({"conversations": SHAREGPT_MESSAGES}, "speakers", EXCHANGE),
    (
        {"instruction": ASK, "input": "", "output": ANSWER},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "context": "1 2", "response": 3},
        "instruction_response",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    ({"completion": ANSWER, "prompt": ASK}, "prompt_completion", EXCHANGE),
    (
        {"question": "", "answer": None},
        "question_answer",
        [("user", ""), ("assistant", "")],
    ),
    ({"ticket": {"body": ASK, "reply": {"body": ANSWER}}}, "ticket", EXCHANGE),
    ({"messages": []}, None, None),
    ({"prompt": ASK}, None, None),
    ([1, 2], None, None),
]

CONTROL_FRAGMENTS = ["\\", "<turn>", "<text>", "</turn>", "<", "turn>", "\n", "a", "😀"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(CONTROL_FRAGMENTS), max_size=8).map(
    "".join
)


def test_each_layout_is_normalised_and_round_trips_through_formatting(spark):
    ticket_layout = Layout(
        "ticket", [Turn("user", "ticket.body"), Turn("assistant", "ticket.reply.body")]
    )
    texts = [json.dumps(record) for record, _, _ in CASES] + [
        None,
        "",
        "{broken",
        "[" * 100_000,
    ]
    records_df = add_conflicting_columns(
        create_small_df(spark, enumerate(texts), "conv_id long, record string")
    )
    formatted_df = format_chats(
        normalise_chat_records(records_df, [*LAYOUTS, ticket_layout])
    )
    parsed_col = parse_formatted_chat(col("formatted"), col("loss_spans")).alias("back")
    actual = sorted(
        formatted_df.select("conv_id", "fingerprint", "layout", parsed_col).collect()
    )

    for row, (_, layout, turns) in zip(
        actual, CASES + [(None, None, None)] * 4, strict=True
    ):
        assert row.layout == layout
        assert (row.back and list(map(tuple, row.back.turns))) == turns
        if turns:
            assert row.back.loss_text == "".join(
                t for role, t in turns if role == "assistant"
            )
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert format_chats(normalise_chat_records(records_df.limit(0))).isEmpty()


def test_very_large_turn_is_not_truncated_and_unknown_layout_returns_null(spark):
    record_sql = "to_json(struct('?' AS prompt, repeat('words ', 4000000 + int(id)) AS completion))"
    records_df = spark.range(2).selectExpr(
        "id AS conv_id", "0 AS part", f"if(id = 0, {record_sql}, '{{}}') AS record"
    )
    actual_df = compute_chat_digests(records_df).select("conv_id", "loss_chars")
    assert rows(actual_df) == [(0, 24_000_000), (1, None)]


def test_turn_ordering_handles_nulls_and_duplicates(spark):
    turn_rows = [(1, None, "user", "last"), (1, 1, "user", None), (1, 1, None, "b")]
    turn_rows += [(1, 0, "user", "a")] * 2 + [(None, 0, "user", "stray")]
    turns_df = create_small_df(
        spark, turn_rows, "conv_id long, turn long, role string, text string"
    )
    conversations = group_turns_into_messages(
        add_conflicting_columns(turns_df)
    ).collect()
    actual = {row.conv_id: list(map(tuple, row.messages)) for row in conversations}
    assert actual == {
        1: [("user", "a"), ("user", "a"), ("", "b"), ("user", ""), ("user", "last")],
        None: [("user", "stray")],
    }


def test_skewed_conversation_is_formatted_in_bounded_parts(spark):
    turns_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 6) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('</turn>', id) AS text",
    )

    def compute_digests(messages_df):
        return compute_chat_digests(
            messages_df.withColumn("record", to_json(struct("messages")))
        )

    parts_df = group_turns_into_messages(turns_df, part_turns=64)
    assert parts_df.selectExpr("max(size(messages))", "max(part)").first() == (64, 15)
    assert get_physical_plan(compute_digests(parts_df)).count("Exchange") == 1
    assert rows(compute_digests(parts_df)) == rows(
        compute_digests(group_turns_into_messages(turns_df, part_turns=3000))
    )


def test_oversized_conversations_are_split_across_partitions(spark):
    turns_df = spark.range(0, 3000, 1, 3).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS conv_id",
        "if(id % 7 = 0, NULL, -id DIV 500) AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('</turn>', id DIV 12) AS text",
    )

    def collect_digests(messages_df):
        return rows(
            compute_chat_digests(
                messages_df.withColumn("record", to_json(struct("messages")))
            )
        )

    expected = collect_digests(group_turns_into_messages(turns_df))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts_df = group_turns_into_messages(turns_df, part_turns=64, task_turns=100)
        part_stats = parts_df.selectExpr(
            "conv_id", "size(messages)", "spark_partition_id()"
        ).collect()
        assert collect_digests(parts_df) == expected
    for oversized_id in (-1, None):
        _, sizes, partitions = zip(
            *(row for row in part_stats if row.conv_id == oversized_id)
        )
        assert sorted(sizes) == [40] + [64] * 15 and len(set(partitions)) > 4


@settings(max_examples=300, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXTS | st.just("assistant"), ADVERSARIAL_TEXTS),
        max_size=4,
    )
)
def test_adversarial_text_cannot_inject_turns_or_corrupt_loss_mask(turns):
    formatted, spans = Template().render(turns)
    assert Template().parse(formatted) == turns
    assert all(
        formatted.count(marker) == len(turns) for marker in CONTROL_FRAGMENTS[1:4]
    )
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [unescape(formatted[start:stop]) for start, stop in spans] == assistant_texts


@pytest.mark.parametrize("opening", ["<", "##", "<text>", "<text>x", "a\\b", "x<"])
def test_rejects_markers_that_cannot_be_escaped(opening):
    with pytest.raises(ValueError, match="Markers"):
        Template(opening=opening)
