"""Convert each conversation into one training example per participant.

In each example, the participant's own turns take the assistant role and contribute to the loss.
Other participants appear as named users. Examples are rendered as ChatML:

    <|im_start|>user name=alice
    What time is it?<|im_end|>
    <|im_start|>assistant
    Noon.<|im_end|>
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from arbordex.llm.batches import (
    Batches,
    iter_bounded_slices,
    to_list_column,
    lengths_to_offsets,
)
from arbordex.llm.tokenizing import Encoder, make_encoder_factory
from arbordex.operators.joins import join_lookup
from arbordex.operators.ranking import add_row_numbers
from arbordex.storage.workspace import materialize

START_MARKER = "<|im_start|>"
END_MARKER = "<|im_end|>"
SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

_EXAMPLES_SCHEMA = (
    "conv_id bigint, part int, speaker string, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "input_ids array<int>, loss_mask array<boolean>"
)


def rotate_perspectives(turns: DataFrame, max_turns: int = 512) -> DataFrame:
    """Build one row per (conv_id, part, speaker) from `turns` (conv_id, turn, role, text).

    Every role except `system` is a participant. `messages` holds each turn's role, name, content
    and whether it contributes to the loss. Conversations longer than `max_turns` are split into
    parts of at most that many turns, without collecting the full conversation in one task. Each
    part produces a row for every participant who speaks in it.

    Turns are ordered by turn number (nulls last), role and text, and are not deduplicated. A null
    role becomes a user named `unknown` and is not a participant. Null text is treated as empty,
    empty text is excluded from the loss, and long text is not truncated. Turns with a null conv_id
    are dropped, as are conversations without participants.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        col("role").cast("string"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    sort_cols = turns.columns[1:]
    conversations = (
        _with_parts(turns, sort_cols, max_turns)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct(*sort_cols))).alias("turns"))
    )
    speakers = F.filter(array_distinct("turns.role"), lambda role: role != SYSTEM_ROLE)
    messages = transform("turns", lambda turn: _build_message(turn, col("speaker")))
    return conversations.withColumn("speaker", explode(speakers)).select(
        "conv_id", "part", "speaker", messages.alias("messages")
    )


def render_examples(perspectives: DataFrame, tokenizer: str) -> DataFrame:
    """Render the messages from `rotate_perspectives` as text, loss_spans, input_ids and loss_mask.

    The loss covers the content and end marker of each trained message. `loss_spans` holds code
    point offsets (end exclusive) and `loss_mask` holds one flag per token. The two markers use the
    first two IDs after the tokenizer's vocabulary. Content is encoded separately as plain text, so
    no token crosses a mask boundary and a marker quoted in a turn never becomes a special token.
    """
    encoder = make_encoder_factory(
        perspectives.sparkSession, tokenizer, specials_as_text=True
    )
    messages_df = perspectives.select("conv_id", "part", "speaker", "messages")
    return messages_df.mapInArrow(
        partial(_render_batches, encoder=encoder), _EXAMPLES_SCHEMA
    )


def _with_parts(turns: DataFrame, sort_cols: list[str], max_turns: int) -> DataFrame:
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > max_turns).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return turns.withColumn("part", lit(0))
    short_df = join_lookup(turns, long_conv_ids, ["conv_id"], "left_anti").withColumn(
        "part", lit(0)
    )
    long_df = join_lookup(turns, long_conv_ids, ["conv_id"], "left_semi")
    numbered_df = add_row_numbers(long_df, ["conv_id"], sort_cols, "part")
    part = floor((col("part") - 1) / max_turns).cast("int")
    return short_df.unionByName(numbered_df.withColumn("part", part))


def _build_message(turn: Column, speaker: Column) -> Column:
    is_speaker = turn.role.eqNullSafe(speaker)
    role = (
        when(is_speaker, "assistant")
        .when(turn.role == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise("user")
    )
    # Sanitize the name so it cannot inject a newline or a ChatML marker into the header.
    name = regexp_replace(coalesce(turn.role, lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_")
    return struct(
        role.alias("role"),
        when(role == "user", name).alias("name"),
        turn.text.alias("content"),
        (is_speaker & (turn.text != "")).alias("trained"),
    )


def _render_batches(batches: Batches, encoder: Callable[[], Encoder]) -> Batches:
    for batch in batches:
        contents = batch["messages"].flatten().field("content")
        batch_offsets = lengths_to_offsets(batch["messages"].value_lengths().to_numpy())
        row_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(contents).to_numpy())[batch_offsets]
        )
        for row_slice in iter_bounded_slices(row_bytes):
            examples = batch[row_slice]
            messages = examples["messages"].flatten()
            row_offsets = lengths_to_offsets(
                examples["messages"].value_lengths().to_numpy()
            )
            keys = {name: examples[name] for name in ("conv_id", "part", "speaker")}
            rendered = _render_text(messages, row_offsets) | _encode_messages(
                messages, row_offsets, encoder()
            )
            yield pa.record_batch(keys | rendered)


def _render_headers(messages: pa.StructArray) -> pa.Array:
    role = messages.field("role")
    name = messages.field("name")
    headers = pc.binary_join_element_wise(role, name, " name=", null_handling="skip")
    return pc.binary_join_element_wise(headers, "\n", "")


def _render_text(
    messages: pa.StructArray, row_offsets: np.ndarray
) -> dict[str, pa.Array]:
    content = messages.field("content")
    trained = messages.field("trained").to_numpy(zero_copy_only=False)
    segments = START_MARKER, _render_headers(messages), content, END_MARKER, "\n"
    rendered = pc.binary_join_element_wise(*segments, "")
    char_offsets = lengths_to_offsets(pc.utf8_length(rendered).to_numpy())
    ends = (
        char_offsets[1:]
        - len("\n")
        - np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
    )
    starts = ends - len(END_MARKER) - pc.utf8_length(content).to_numpy()
    spans = pa.StructArray.from_arrays(
        [starts[trained], ends[trained]], ["start", "end"]
    )
    return {
        "text": pc.binary_join(to_list_column(rendered, row_offsets), ""),
        "loss_spans": to_list_column(spans, lengths_to_offsets(trained)[row_offsets]),
    }


def _encode_messages(
    messages: pa.StructArray, row_offsets: np.ndarray, encoder: Encoder
) -> dict[str, pa.Array]:
    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder.encode(texts)
        return to_list_column(ids.astype(np.int32), offsets)

    def repeat_marker(token_id: int) -> pa.ListArray:
        return to_list_column(
            np.full(len(messages), token_id, np.int32), np.arange(len(messages) + 1)
        )

    trained = messages.field("trained").to_numpy(zero_copy_only=False)
    no_loss = np.zeros_like(trained)
    segments, loss_flags = zip(
        (repeat_marker(encoder.vocabulary_size), no_loss),
        (encode_texts(_render_headers(messages)), no_loss),
        (encode_texts(messages.field("content")), trained),
        (repeat_marker(encoder.vocabulary_size + 1), trained),
        (encode_texts(pa.repeat("\n", len(messages))), no_loss),
    )
    segment_order = (
        np.arange(len(segments) * len(messages)).reshape(len(segments), -1).T.ravel()
    )
    ids = pa.concat_arrays(segments).take(segment_order)
    segment_offsets = ids.offsets.to_numpy()
    mask = np.repeat(
        np.concatenate(loss_flags)[segment_order], np.diff(segment_offsets)
    )
    offsets = segment_offsets[len(segments) * row_offsets]
    return {
        "input_ids": to_list_column(ids.values, offsets),
        "loss_mask": to_list_column(mask, offsets),
    }
