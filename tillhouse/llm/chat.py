"""Format multimodal conversations (text, images, audio and documents) as training text.

A conversation is ``<s>`` followed by ``<|turn|>role<|content|>content</s>`` for each turn. The
content is the turn's parts in order, one per line, with a placeholder such as ``<|image|>`` for
each attachment. Everything is implemented with column expressions.

Text and roles cannot inject these control tokens, or the ``[INST]`` tokens of other templates:
anything resembling one gets a backslash after its first character, which ``unescape`` removes.

Edge cases: a null text or role is treated as empty, a null parts list is an empty turn, and null
parts are skipped. Unknown part types become attachments with the placeholder ``<|attachment|>``.
Duplicate rows are kept. Turns with the same number are ordered by role and content, and null turn
numbers sort last. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

START = "<s>"
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"

# Matches the first character of a control token, including one that is already escaped.
_CONTROL_TOKEN_START_PATTERN = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))"


def escape(text: Column) -> Column:
    """Reversibly escape the control tokens in ``text``."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _CONTROL_TOKEN_START_PATTERN, r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, _CONTROL_TOKEN_START_PATTERN + r"\\", "$1")


def text_parts(text: Column) -> Column:
    """Build the parts array for a text-only turn."""
    null_fields = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *null_fields).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is rendered and how many tokens a model expands it into.

    A missing or invalid attachment size defaults to one patch, second or page.
    Subclasses may override the ``visit_`` methods.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of ``type``, ``uri``, ``written`` text and ``tokens`` count."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(_rendered_part("<|attachment|>", F.lit(1)))
            .withField("type", part_type)
            .withField("uri", part["uri"])
        )

    def visit_text(self, part: Column) -> Column:
        return _rendered_part(escape(part["text"]), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        x_patches, y_patches = (
            _whole(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _rendered_part("<|image|>", x_patches * y_patches)

    def visit_audio(self, part: Column) -> Column:
        seconds = F.when(part["seconds"].between(1e-9, 1e9), part["seconds"]).otherwise(
            1.0
        )
        return _rendered_part("<|audio|>", _whole(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        return _rendered_part(
            "<|document|>", _whole(part["pages"]) * self.tokens_per_page
        )


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Render each row of ``conv_id``, ``turn``, ``role`` and ``parts`` independently.

    Returns the escaped ``role``, the rendered ``content``, and the ``attachments`` in placeholder
    order.
    """
    parts = F.array_compact(F.coalesce("parts", F.array()))
    parts = F.transform(parts, lambda part: visitor.visit(part))
    rendered_df = turns.select("conv_id", "turn", "role", parts.alias("parts"))
    attachments = F.transform(
        F.filter("parts", lambda part: part["type"] != "text"),
        lambda part: F.struct(
            *(part[name].alias(name) for name in ("type", "uri", "tokens"))
        ),
    )
    return rendered_df.select(
        "conv_id",
        "turn",
        escape(F.col("role")).alias("role"),
        F.array_join("parts.written", "\n").alias("content"),
        attachments.alias("attachments"),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate turns into one training text per conversation.

    Returns ``conv_id``, ``segment``, ``formatted``, ``loss_mask`` (the 0-based ``start`` and the
    ``length``, in UTF-8 bytes, of each content span from ``trained_roles``), ``attachments`` and
    ``attachment_tokens``. Each row must fit in memory. For unbounded conversations, set
    ``turns_per_row`` to split them by turn number into segments that are distributed across tasks.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("long")
    )
    turn_text = F.concat(F.lit(TURN), "role", F.lit(CONTENT), "content", F.lit(END))
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        F.asc_nulls_last("turn"), "role", "content", "attachments"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    content_end = (
        len(START) + F.sum(F.octet_length(turn_text)).over(running_window) - len(END)
    )
    length = F.octet_length("content").cast("long")
    spans_df = format_turns(turns, visitor).withColumn("segment", segment)
    spans_df = spans_df.withColumns({"start": content_end - length, "length": length})

    span = F.when(F.col("role").isin(*trained_roles), F.struct("start", "length"))
    turn = F.struct("start", turn_text.alias("written"), "attachments")
    conversations = spans_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_mask"),
    )
    attachments = F.flatten("turns.attachments")
    num_tokens = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda acc, x: acc + x["tokens"]
    )
    return conversations.select(
        "conv_id",
        "segment",
        F.concat(F.lit(START), F.array_join("turns.written", "")).alias("formatted"),
        "loss_mask",
        attachments.alias("attachments"),
        num_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into structs of unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, CONTENT, 1)
        content = F.substring_index(F.substring_index(turn, CONTENT, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    chunks = F.split(formatted, TURN.replace("|", r"\|"))
    return F.transform(F.filter(chunks, lambda _, index: index > 0), parse_turn)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate the unescaped text of all loss mask spans, without a separator."""

    def extract_span(encoded: Column, span: Column) -> Column:
        return unescape(
            F.substring(encoded, span["start"] + 1, span["length"]).cast("string")
        )

    def concat_spans(encoded: Column) -> Column:
        return F.array_join(
            F.transform(loss_mask, lambda span: extract_span(encoded, span)), ""
        )

    return let(formatted.cast("binary"), concat_spans)


def _rendered_part(text: Column | str, num_tokens: Column) -> Column:
    return F.struct(
        F.lit(text).alias("written"), num_tokens.cast("long").alias("tokens")
    )


def _whole(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))
