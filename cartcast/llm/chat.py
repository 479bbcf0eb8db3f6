"""Format conversations for fine-tuning using only native Spark expressions.

Each conversation's turns are collected as structs and sorted. An array aggregate merges adjacent
turns with the same role into one message, and the messages are concatenated with delimiters::

    <|turn|>user<|says|>Hello<|more|>Anyone there?<|end|><|turn|>assistant<|says|>Yes<|end|>

Control tokens in a role or text are escaped with a backslash after their first character, and
backslashes are doubled. This prevents text from injecting a turn and makes parsing lossless.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.sharding import assign_shards
from cartcast.llm.spans import extract_span_texts, let, exclusive_prefix_sums
from cartcast.operators.frames import splittable_join
from cartcast.runtime import materialize

# Far more turns than fit in any model's context window.
SEGMENT_TURNS = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat format. They must not contain backslashes or overlap each other.

    Attributes:
        opens, says, closes: delimiters before the role, after the role, and after the message.
        more: separator between turns that were merged into one message.
        foreign: control tokens of common tokenizers, which are also escaped.
        trained_role: the role whose texts are included in the loss mask.
    """

    opens: str = "<|turn|>"
    says: str = "<|says|>"
    more: str = "<|more|>"
    closes: str = "<|end|>"
    foreign: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        controls = ("\\", self.opens, self.says, self.more, self.closes, *self.foreign)
        first_chars = re.escape("".join(sorted({control[0] for control in controls})))
        suffix_pattern = "|".join(
            f"(?<={re.escape(c[0])}){re.escape(c[1:])}" for c in controls
        )
        return F.regexp_replace(text, f"[{first_chars}](?={suffix_pattern})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text back into turns, as ``ARRAY<STRUCT<role, text>>``."""

        def parse_message(parts: Column) -> Column:
            role = self.unescape(F.substr(parts[0], F.lit(len(self.opens) + 1)))
            return F.transform(
                F.split(parts[1], re.escape(self.more)),
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        messages = F.array_remove(F.split(formatted, re.escape(self.closes)), "")
        message_parts = F.transform(
            messages, lambda message: F.split(message, re.escape(self.says))
        )
        return F.flatten(F.transform(message_parts, parse_message))

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        return self.unescape(
            F.array_join(extract_span_texts(formatted, loss_spans), "")
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply a chat template to ``turns_df`` (conv_id, turn, role, text), with a 0-based ``turn``.

    A new segment starts every ``segment_turns`` turn numbers, so very long conversations are
    distributed across tasks without truncation. A segment that is oversized due to duplicate or
    null turn numbers is split into parts of that many rows. Returns one row per conv_id, segment
    and part:
        is_whole: whether the row contains all of segment 0 and there are no later segments.
        formatted: the formatted text.
        loss_spans: offsets of the trained role's texts, in code points, with exclusive ends.

    A null role or text is treated as empty, null turns sort first, and null conv_ids form one
    conversation. Rows with the same turn are all kept, ordered by role and text. Other columns are
    ignored.
    """
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    segment = F.expr(f"greatest(turn, 0) DIV {segment_turns}").alias("segment")
    rows_df = turns_df.select(
        "conv_id", segment, F.struct("turn", *content_cols).alias("row")
    )
    # A sentinel row in segment 0 indicates that the conversation has later segments.
    sentinel_df = turns_df.where(F.col("turn") >= segment_turns).selectExpr(
        "conv_id", "0 AS segment"
    )
    is_whole = F.expr(
        "bool_and(segment = 0 AND part IS NULL AND row IS NOT NULL) AS is_whole"
    )
    grouped_df = (
        _split_oversized_segments(rows_df, segment_turns)
        .unionByName(sentinel_df, allowMissingColumns=True)
        .groupBy("conv_id", "segment", "part")
        .agg(is_whole, F.sort_array(F.collect_list("row")).alias("rows"))
        .where("size(rows) > 0")
    )
    chat = let(_pieces(_merge_adjacent_turns(F.col("rows")), template), _concatenate)
    part = F.coalesce("part", F.lit(0)).alias("part")
    return grouped_df.select(
        "conv_id", "segment", part, "is_whole", F.inline(F.array(chat))
    )


def _split_oversized_segments(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``part`` column that splits oversized segments in sort order and is null otherwise."""
    key = F.struct("conv_id", "segment").alias("key")
    counts_df = df.groupBy("conv_id", "segment").count()
    oversized_keys_df = materialize(
        counts_df.where(F.col("count") > max_rows).select(key)
    )
    if oversized_keys_df.isEmpty():
        return df.withColumn("part", F.lit(None).cast("long"))

    oversized_df, remaining_df = (
        splittable_join(df.select("*", key), oversized_keys_df, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    numbered_df = assign_shards(
        oversized_df, size=F.lit(1), order=["key", "row"], shards=1
    )
    offsets_df = numbered_df.groupBy("key").agg(F.min("slot").alias("first"))
    split_df = splittable_join(numbered_df, offsets_df, ["key"]).selectExpr(
        *df.columns, f"(slot - first) DIV {max_rows} AS part"
    )
    return split_df.unionByName(remaining_df.drop("key"), allowMissingColumns=True)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``ARRAY<STRUCT<role, texts>>``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        is_same_role = last["role"].eqNullSafe(turn["role"])
        texts = F.array_append(
            F.when(is_same_role, last["texts"]).otherwise(F.array()), turn["text"]
        )
        finished = F.slice(messages, 1, F.size(messages) - is_same_role.cast("int"))
        return F.array_append(
            finished, F.struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    initial_value = F.array().cast("ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>")
    return F.aggregate(turns, initial_value, append_turn)


def _pieces(messages: Column, template: ChatTemplate) -> Column:
    """Build one struct per turn with its escaped text, delimiters and loss mask flag."""

    def format_turn(message: Column, text: Column, index: Column) -> Column:
        role = message["role"]
        header = F.concat(
            F.lit(template.opens), template.escape(role), F.lit(template.says)
        )
        is_last = index == F.size(message["texts"]) - 1
        return F.struct(
            F.when(index == 0, header).otherwise(template.more).alias("before"),
            template.escape(text).alias("text"),
            F.when(is_last, template.closes).otherwise("").alias("after"),
            (role == template.trained_role).alias("trained"),
        )

    def format_message(message: Column) -> Column:
        return F.transform(
            message["texts"], lambda text, index: format_turn(message, text, index)
        )

    return F.flatten(F.transform(messages, format_message))


def _concatenate(pieces: Column) -> Column:
    def get_loss_span(piece: Column, offset: Column) -> Column:
        start = offset + F.length(piece["before"])
        span = F.struct(
            start.alias("start"), (start + F.length(piece["text"])).alias("end")
        )
        return F.when(piece["trained"], span)

    def build_chat(strings: Column) -> Column:
        offsets = exclusive_prefix_sums(
            F.transform(strings, lambda string: F.length(string))
        )
        return F.struct(
            F.array_join(strings, "").alias("formatted"),
            F.array_compact(F.zip_with(pieces, offsets, get_loss_span)).alias(
                "loss_spans"
            ),
        )

    return let(
        F.transform(pieces, lambda p: F.concat(p["before"], p["text"], p["after"])),
        build_chat,
    )
