"""Build training examples from multi-party conversations, one per participant.

The participant is rendered as the assistant and everyone else as a named user. Only the
participant's own messages count towards the loss. Uses built-in Spark functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ascentry.llm.columns import prefix_scan, text_or_empty
from ascentry.sources.scratch import materialize
from ascentry.sources.sorted_files import add_group_positions

SYSTEM, ASSISTANT = "system", "assistant"
UNKNOWN_SPEAKER = "unknown"
# About a million tokens, so any conversation that fits a model's context window is a single row.
PART_CHARS = 1 << 22
# Longer conversations are measured in blocks of this many turns, each processed by one task.
BLOCK_TURNS = 1 << 16


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the header, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, to prevent injection of fake turns."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


CHAT_ML = ChatTemplate()


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = CHAT_ML,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation of ``(conv_id, turn, speaker, text)`` rows once per participant.

    Returns ``conv_id``, the ``speaker`` rendered as the assistant, ``n_turns``, the rendered
    ``text`` and ``loss_spans``: the ``(start, end)`` code point offsets in ``text``, end exclusive,
    of each of that speaker's messages, including its end marker.

    Output much longer than ``part_chars`` code points is split into consecutive rows at turn
    boundaries. Every participant gets all ``n_parts`` rows, indexed by ``part`` from 0, and
    ``offset`` is where each row's text starts. The concatenated text does not depend on
    ``part_chars``.

    ``system`` turns keep their role and do not count as a participant; a conversation with only
    system turns is rendered once, with a null speaker. Turns are ordered by number (nulls last),
    then by speaker and text, and duplicate rows are preserved. A null speaker becomes ``unknown``,
    null text is treated as empty, long text is not truncated, and null ids form one conversation.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    messages_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            coalesce(col(speaker_column), lit(UNKNOWN_SPEAKER)).alias("speaker"),
            template.defuse(text_or_empty()).alias("text"),
        ).alias("message"),
    )
    rendered_as_user = _render_message(col("message"), lit(None), template)
    messages_df = messages_df.withColumn("chars", length(rendered_as_user))
    sizes_df = messages_df.groupBy("conversation").agg(F.sum("chars").alias("chars"))
    oversized_df = materialize(
        sizes_df.filter(col("chars") > part_chars).select("conversation")
    )
    views_df = _build_unsplit_views(
        messages_df.join(oversized_df, "conversation", "left_anti")
    )
    if not oversized_df.isEmpty():
        split_df = _assign_parts(
            messages_df.join(oversized_df, "conversation", "left_semi"), part_chars
        )
        views_df = views_df.unionByName(_build_split_views(split_df, template))

    rendered = transform(
        "messages", lambda message: _render_message(message, col("speaker"), template)
    )
    return views_df.withColumn("rendered", rendered).select(
        "conversation.conv_id",
        "speaker",
        "part",
        "n_parts",
        "offset",
        size("messages").alias("n_turns"),
        concat_ws("", "rendered").alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _collect_messages(messages_df: DataFrame, *keys: str) -> DataFrame:
    return messages_df.groupBy(*keys).agg(
        sort_array(collect_list("message")).alias("messages")
    )


def _build_unsplit_views(messages_df: DataFrame) -> DataFrame:
    participants = array_remove(array_distinct("messages.speaker"), SYSTEM)
    views_df = _collect_messages(messages_df, "conversation").withColumn(
        "speaker", explode_outer(participants)
    )
    return views_df.selectExpr("*", "0 as part", "1 as n_parts", "0L as offset")


def _assign_parts(messages_df: DataFrame, part_chars: int) -> DataFrame:
    """Add each turn's part key (``block``, ``stretch``) without loading a conversation in one task."""
    sort_columns = [
        f"message.{field.name}" for field in messages_df.schema["message"].dataType
    ]
    numbered_df = add_group_positions(messages_df, ["conversation"], sort_columns)
    blocks_df = numbered_df.withColumn("block", floor(col("place") / BLOCK_TURNS))
    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("conversation", "block").orderBy("place")
    )
    return materialize(
        blocks_df.withColumn("stretch", ceil(cumulative_chars / part_chars))
    )


def _build_split_views(messages_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per part and participant, including parts where they have no turns."""
    part_keys = ["conversation", "block", "stretch"]
    speaker_stats = messages_df.groupBy(*part_keys, "message.speaker")
    speaker_stats = materialize(
        speaker_stats.agg(count("*").alias("turns"), F.sum("chars").alias("chars"))
    )
    participants_df = speaker_stats.filter(col("speaker") != SYSTEM).select(
        "conversation", "speaker"
    )
    views_df = (
        speaker_stats.groupBy(part_keys)
        .agg(F.sum("chars").alias("chars"))
        .join(participants_df.distinct(), "conversation", "left")
        .join(speaker_stats.drop("chars"), [*part_keys, "speaker"], "left")
    )
    # A part differs between participants only in the headers of their own turns.
    header_length_diff = length(_user_header(col("speaker"), template)) - len(ASSISTANT)
    part_length = col("chars") - zeroifnull(col("turns") * header_length_diff)
    speaker_window = Window.partitionBy("conversation", "speaker")
    offsets_df = views_df.select(
        *part_keys,
        "speaker",
        (row_number().over(speaker_window.orderBy(part_keys)) - 1).alias("part"),
        count("*").over(speaker_window).cast("int").alias("n_parts"),
        (
            F.sum(part_length).over(speaker_window.orderBy(part_keys)) - part_length
        ).alias("offset"),
    )
    return (
        _collect_messages(messages_df, *part_keys)
        .join(materialize(offsets_df), part_keys)
        .drop("block", "stretch")
    )


def _user_header(speaker: Column, template: ChatTemplate) -> Column:
    return concat(
        lit("user name="), regexp_replace(template.defuse(speaker), r"\s", "_")
    )


def _render_message(
    message: Column, assistant: Column, template: ChatTemplate
) -> Column:
    header = (
        when(message.speaker == SYSTEM, SYSTEM)
        .when(message.speaker == assistant, ASSISTANT)
        .otherwise(_user_header(message.speaker, template))
    )
    start = lit(template.start)
    end = lit(f"{template.end}\n")
    return concat(start, header, lit("\n"), message.text, end)


def _loss_spans(template: ChatTemplate) -> Column:
    def get_assistant_span(message: Column, end_offset: Column) -> Column:
        end = end_offset - 1
        start = end - len(template.end) - length(message.text)
        span = struct(start.alias("start"), end.alias("end"))
        return when(message.speaker == col("speaker"), span)

    end_offsets = prefix_scan(transform("rendered", lambda text: length(text)))
    return array_compact(zip_with("messages", end_offsets, get_assistant_span))
