"""Format reply trees as training texts, with one conversation and loss mask per selected path."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.vectors import let
from termtally.llm.chat_templates import INST, ChatTemplate
from termtally.llm.reply_trees import select_best_paths, turns_to_reply_trees

PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]
UTF32_BYTES = 4
UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def format_reply_trees(
    messages_df: DataFrame,
    template: ChatTemplate = INST,
    n_branches: int | None = 1,
    rank_by: str = "mean",
    loss_roles: Collection[str] = ("assistant",),
    loss_on_closing: bool = False,
) -> DataFrame:
    """Format the best root-to-leaf paths of each reply tree as training conversations.

    See ``select_best_paths`` for the input schema, the ranking, and the handling of nulls, ties
    and duplicate rows. Extra columns are ignored, empty input returns no rows, and texts are never
    truncated. Invalid UTF-8 bytes are replaced with U+FFFD.

    Returns one row per path: ``conv_id``, ``branch``, ``leaf_id``, ``score``, ``n_turns``, the
    formatted ``text``, and ``loss_spans``. Each span holds the ``start`` and exclusive ``end``, in
    code points, of a message from one of the ``loss_roles``; an empty message has an empty span.
    ``loss_on_closing`` extends each span over the closing delimiter, so the model learns to stop.
    """
    turns_df = select_best_paths(messages_df, n_branches, rank_by)
    role = F.make_valid_utf8("role")
    turn_parts_df = turns_df.select(
        *PATH_COLUMNS,
        "turn",
        role.isin(list(loss_roles)).alias("has_loss"),
        template.opening(role).alias("opening"),
        template.escape(F.make_valid_utf8("text")).alias("body"),
        template.closing(role).alias("closing"),
    )
    opening_len, body_len, closing_len = map(F.length, ("opening", "body", "closing"))
    running_window = Window.partitionBy("conv_id", "branch").orderBy("turn")
    turn_end = F.sum(opening_len + body_len + closing_len).over(running_window) + len(
        template.beginning
    )
    body_end = F.col("turn_end") - closing_len
    span_end = F.col("turn_end") if loss_on_closing else body_end
    span = F.struct((body_end - body_len).alias("start"), span_end.alias("end"))
    formatted_turn = F.struct(
        "turn", F.concat("opening", "body", "closing").alias("text")
    )
    conversation_text = F.array_join(
        F.sort_array(F.collect_list(formatted_turn))["text"], ""
    )
    return (
        turn_parts_df.withColumn("turn_end", turn_end)
        .groupBy(*PATH_COLUMNS)
        .agg(
            F.count("*").alias("n_turns"),
            F.concat(F.lit(template.beginning), conversation_text).alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
                "loss_spans"
            ),
        )
    )


def format_chats(
    rows: DataFrame, template: ChatTemplate = INST, **choices
) -> DataFrame:
    """Format conversations, given as reply trees (with ``parent_id``) or as numbered turns.

    ``choices`` are forwarded to ``format_reply_trees``. Numbered turns are first converted with
    ``turns_to_reply_trees``.
    """
    is_tree = {"message_id", "parent_id"} <= set(map(str.lower, rows.columns))
    return format_reply_trees(
        rows if is_tree else turns_to_reply_trees(rows), template, **choices
    )


def extract_loss_mask_texts(
    template: ChatTemplate = INST,
    text: Column | str = "text",
    spans: Column | str = "loss_spans",
) -> Column:
    """Extract and unescape the text covered by each span of a loss mask."""

    # Use fixed-width UTF-32: slicing UTF-8 by code point rescans from the start for every span.
    def extract_spans(utf32_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start = span["start"] * UTF32_BYTES
            end = span["end"] * UTF32_BYTES
            # Prepend a BOM so the decoder does not strip a leading U+FEFF from the span itself.
            with_bom = F.concat(
                F.lit(UTF32_BOM), F.substring(utf32_bytes, start + 1, end - start)
            )
            return template.unescape(F.decode(with_bom, "UTF-32"))

        return F.transform(spans, decode_span)

    return let(F.encode(text, "UTF-32"), extract_spans)
