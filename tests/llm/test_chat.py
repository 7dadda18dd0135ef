"""Tests for chat formatting. All conversations are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import chat

TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>"
)


def make_text_part(text):
    return {"type": "text", "text": text}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        make_text_part("Compare"),
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        make_text_part("with"),
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    rows = [(1, 1, "assistant", [make_text_part("Alike.")]), (1, 0, "user", user_parts)]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "segment", "attachments"
    )
    (result,) = chat.format_conversations(turns).collect()
    assert result.formatted == (
        "<s><|turn|>user<|content|>Compare\n<|image|>\n<|audio|>\nwith\n<|document|></s>"
        "<|turn|>assistant<|content|>Alike.</s>"
    )
    assert result.attachments == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 768),
    ]
    assert result.attachment_tokens == 825
    assert result.loss_mask == [(result.formatted.index("Alike."), 6)]


def test_attachments_with_missing_or_invalid_size_count_as_one_unit(spark):
    parts = [
        {"type": "image", "width": -5},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
        {"type": "hologram", "uri": "x"},
        {"text": "untyped"},
    ]
    rows = [(1, 0, None, parts), (2, 0, "user", None)]
    turns = {
        r.conv_id: r
        for r in chat.format_turns(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    }
    assert [attachment.tokens for attachment in turns[1].attachments] == [1, 25, 256, 1]
    assert turns[1].content.endswith("<|attachment|>\nuntyped") and turns[1].role == ""
    assert (turns[2].content, turns[2].attachments) == ("", [])


def test_special_tokens_in_text_and_roles_are_escaped_and_round_trip(spark):
    fragments = [
        "",
        "<",
        "\\",
        "|",
        "</s>",
        "<s>",
        "[/INST]",
        "[",
        "INST]",
        "<|turn|>",
        "😀",
        "$1\n",
    ]
    texts = sorted({"".join(triple) for triple in product(fragments, repeat=3)})
    rows = [
        (conv_id, turn, role, [make_text_part(text)])
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    formatted = F.col("formatted")
    results = chat.format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).select(
        "conv_id",
        formatted,
        chat.parse_turns(formatted),
        chat.extract_masked_text(formatted, F.col("loss_mask")),
    )
    for conv_id, formatted_text, turns, masked_text in results.collect():
        text = texts[conv_id]
        assert turns == [(text, text), ("assistant", text)] and masked_text == text
        token_counts = [
            formatted_text.count(token)
            for token in ("<s>", "</s>", "<|", "[INST]", "[/INST]")
        ]
        assert token_counts == [1, 2, 4, 0, 0]


def test_long_conversation_avoids_quadratic_runtime(spark):
    turns = spark.range(100_000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.lit("assistant").alias("role"),
        chat.text_parts(F.lit("é" * 20)).alias("parts"),
    )
    masked_text = chat.extract_masked_text(F.col("formatted"), F.col("loss_mask"))
    assert (
        chat.format_conversations(turns).select(F.length(masked_text)).first()[0]
        == 2_000_000
    )


def test_turns_per_row_splits_conversation_into_segments(spark):
    rows = [(1, turn, "assistant", [make_text_part(str(turn))]) for turn in range(25)]
    segments = chat.format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_row=10
    )
    turns = segments.orderBy("segment").select(
        chat.parse_turns(F.col("formatted"))["text"]
    )
    assert [[*map(int, texts)] for (texts,) in turns.collect()] == [
        [*range(10)],
        [*range(10, 20)],
        [*range(20, 25)],
    ]
