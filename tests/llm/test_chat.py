"""Tests for chat formatting: parity with a pure-Python reference and round-trip parsing. All turns are synthetic."""

import random

import pytest

from lotwise.llm.chat import ChatTemplate, format_chats
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.comparing import rows_of

SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate("<|start|>", "[says→", "<|end|>", "^")


def reference_format_chat(turns: list[tuple[str, str]], template: ChatTemplate) -> str:
    def escape_content(content: str) -> str:
        content = content.replace(template.escape, 2 * template.escape)
        for marker in template.markers:
            content = content.replace(marker, marker[0] + template.escape + marker[1:])
        return content

    begin, body, end = template.markers
    return "".join(
        begin + escape_content(role) + body + escape_content(text) + end
        for role, text in turns
    )


def extract_loss_texts(row: dict, template: ChatTemplate = ChatTemplate()) -> list[str]:
    return [
        template.unescape(row["text"][span["start"] : span["end"]])
        for span in row["loss_spans"]
    ]


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "né </turn>"), (1, 0, "user", "a\\b")], SCHEMA
    )
    assert rows_of(format_chats(turns)) == [
        {
            "conv_id": 1,
            "part": 0,
            "text": r"<turn>user<text>a\\b</turn><turn>assistant<text>né <\/turn></turn>",
            "loss_spans": [{"start": 48, "end": 59}],
        }
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        template.escape,
        template.end[:3],
        template.end[3:],
        "<",
        "\n",
        *filter(None, EDGE_CASE_TEXTS),
    ]

    def random_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", "user", random_content()]), random_content())
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(200)
    }
    chats[200] = [
        ("user", "long"),
        ("assistant", f"é{template.end}{template.escape}" * 200_000),
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]
    formatted = rows_of(
        format_chats(spark.createDataFrame(rows[::-1], SCHEMA), template)
    )
    assert len(formatted) == len(chats)
    for row in formatted:
        turns = chats[row["conv_id"]]
        assert row["text"] == reference_format_chat(turns, template)
        assert row["text"].count(template.end) == len(turns)
        assert list(template.parse(row["text"])) == turns
        assert extract_loss_texts(row, template) == [
            text for role, text in turns if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    formatted = rows_of(
        format_chats(with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)))
    )
    assert {
        row["conv_id"]: list(ChatTemplate().parse(row["text"])) for row in formatted
    } == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "last")],
        None: [("", "")],
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_splits_long_conversation_into_bounded_parts(spark):
    turns = spark.range(250).selectExpr(
        "7L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts = rows_of(format_chats(turns, turns_per_part=100).orderBy("part"))
    assert [len(part["loss_spans"]) for part in parts] == [100, 100, 50]
    assert [text for part in parts for text in extract_loss_texts(part)] == list(
        map(str, range(250))
    )


def test_empty_input_returns_no_conversations(spark):
    assert rows_of(format_chats(spark.createDataFrame([], SCHEMA))) == []


@pytest.mark.parametrize(
    "fields",
    [
        {"body": "<turn>x"},
        {"end": "<a<b"},
        {"body": ":"},
        {"escape": "/"},
        {"escape": ""},
    ],
)
def test_rejects_unparseable_template(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
