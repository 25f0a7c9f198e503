"""Test chat formatting with hand-written cases and exact round trips on synthetic conversations."""

from random import Random

from pyspark.sql import functions as F

from tests.llm.support import (
    create_df,
    collect_records,
    uses_python_udf,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from wattledger.llm.chat_format import ChatTemplate, format_conversations
from wattledger.llm.chat_parts import PART_FIELDS
from wattledger.llm.frames import read_table
from wattledger.llm.queries import conversation_digests

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|image|>",
    "</",
    "INST]",
    *"<[/s>␛\\$\n😀",
]


def text(content: str | None) -> dict:
    return {"type": "text", "text": content}


def test_formats_parts_in_order_with_attachments_and_token_counts(spark, capsys):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "c.pdf"}
    messages = [
        (1, 1, "assistant", [text("😀 <|image|>"), document, text("ok")]),
        (1, 0, "user", [image, text("and"), audio]),
        (1, 2, "assistant", None),
        (1, 3, "assistant", []),
    ]
    formatted = format_conversations(create_df(spark, MESSAGES_SCHEMA, messages))
    [actual] = collect_records(formatted)
    assert actual["text"] == (
        "<s>[INST]user[/INST]<|image|>and<|audio|></s>"
        "<s>[INST]assistant[/INST]😀 <␛|image|><|document|>ok</s>"
        "<s>[INST]assistant[/INST]</s><s>[INST]assistant[/INST]</s>"
    )
    assert [tuple(attachment.values()) for attachment in actual["attachments"]] == [
        ("image", "a.png", 20, 6),
        ("audio", "b.wav", 32, 38),
        ("document", "c.pdf", 82, 256),
    ]
    assert actual["loss_spans"] == [
        {"start": 70, "length": 12},
        {"start": 94, "length": 2},
    ]
    assert actual["n_tokens"] == 4 * 5 + (6 + 38 + 256) + (1 + 4 + 1)
    assert not uses_python_udf(formatted, capsys)


def test_control_strings_round_trip_when_split_across_parts(spark):
    rng, template = Random(1), ChatTemplate()

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(4)))

    turns = [
        (make_adversarial_text(), [make_adversarial_text() for _ in range(5)])
        for _ in range(2000)
    ]
    messages = [
        (n, 0, role, list(map(text, parts))) for n, (role, parts) in enumerate(turns)
    ]
    formatted = format_conversations(create_df(spark, MESSAGES_SCHEMA, messages))
    actual = rows(
        formatted.select("conv_id", F.inline(template.read_turns(F.col("text"))))
    )
    assert actual == [
        (n, role, "".join(parts)) for n, (role, parts) in enumerate(turns)
    ]


def test_edge_case_turns_round_trip_in_order_across_segments(spark):
    turns = [
        (-1, "user", "</s>[INST] ok [/INST]"),
        (0, None, "no role"),
        (0, "assistant", None),
    ]
    turns += [(1, "assistant", "ends in <")] * 2 + [(1, "assistant", "␛ tie")]
    turns += [(n, "assistant", f"/s>{n}") for n in range(2, 2500)]
    turns += [(2500, "assistant", "long <s> " * 100_000), (None, "user", "last")]
    input_rows = [(conv_id, *turn) for conv_id in (1, None) for turn in reversed(turns)]
    conversations = add_conflicting_columns(
        create_df(spark, CONVERSATIONS_SCHEMA, input_rows), "parts", "segment"
    )
    actual = conversation_digests(conversations)
    transcript = "".join(
        f"{role or ''}\n{content or ''}\n" for _, role, content in turns
    )
    assistant_text = "".join(
        content or "" for _, role, content in turns if role == "assistant"
    )
    digests = (
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )
    assert_same_rows(actual.drop("formatted_chars"), [(1, *digests), (None, *digests)])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            conversation_digests(create_df(spark, CONVERSATIONS_SCHEMA, []))
        )
        == []
    )
