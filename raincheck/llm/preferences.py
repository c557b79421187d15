"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns
are rendered as two completions, each with a character-level loss mask. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """Template that renders a turn as `opening`, role, `after_role`, text, `closing`, `separator`.

    The loss mask covers the text and `closing` of turns whose role is in `trained_roles`.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) structs as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
            return F.concat(header, turn["text"], F.lit(self.closing + self.separator))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render` output as zero-based [start, end) code point spans."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"] + len(self.opening + self.after_role) + F.length(turn["role"])
            )
            end = start + F.length(turn["text"]) + len(self.closing)
            span = F.struct(start.alias("start"), end.alias("end"))
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = F.when(is_trained, F.array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("at"), spans.alias("spans")
            )

        initial = F.struct(F.lit(0), F.array())
        initial = initial.cast(
            "struct<at: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
    pair_col: str = "conv_id",
) -> DataFrame:
    """Build preference pairs from chosen and rejected DataFrames of (`pair_col`, turn, role, text).

    The output columns are `pair_col`, `page`, `status`, `shared_turns`, `prompt`, `chosen`,
    `rejected`, `chosen_mask` and `rejected_mask`. Concatenating the prompt and a completion gives
    that side's full conversation. Each page covers `page_turns` turn numbers, so a typical pair
    fits in one row and a very long one is split across consecutive rows.

    No pair is dropped. Its status is `unpaired` if a side is missing, `identical` if the sides are
    equal, `no_answer` if a completion has no turn to train on, and otherwise `ok`.

    Null text is treated as empty, a null role defaults to the template's `missing_role`, and text
    is never truncated. Turns with a null or negative number sort first, and ties are broken by
    role and text. Input rows are deduplicated, and rows with a null `pair_col` are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    chosen, rejected = (
        turns.select(pair_col, "turn", "role", "text", F.lit(side).alias("side"))
        for turns, side in zip((chosen, rejected), SIDES)
    )
    return format_sides(chosen.union(rejected), template, page_turns, pair_col)


def format_sides(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
    pair_col: str = "conv_id",
) -> DataFrame:
    """Like `format_preferences`, for one DataFrame whose `side` is `chosen` or `rejected`.

    Co-located sides are shuffled as one row, where their shared turns compress well.
    Rows with a null or unrecognized side are dropped.
    """
    if page_turns < 1:
        raise ValueError("page_turns must be at least 1")
    page = F.expr(f"greatest(turn.number div {page_turns}, 0)").alias("page")
    pages = (
        _turns(turns, pair_col, template)
        .groupBy("pair", page)
        .agg(*map(_sort_turns, SIDES))
    )
    pages = pages.withColumn("common", _common_prefix_length())
    # Both join inputs reuse one exchange, and only the page summaries are reshuffled by pair.
    pages = pages.join(_compute_pair_status(pages, template), ["pair", "page"])

    prefix_length = F.when(F.col("past_fork"), 0).otherwise(F.col("common"))
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in SIDES
    }
    return pages.select(
        F.col("pair").alias(pair_col),
        "page",
        "status",
        prefix_length.alias("shared_turns"),
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )


def _turns(df: DataFrame, pair_col: str, template: ChatTemplate) -> DataFrame:
    turn = F.struct(
        F.col("turn").cast("long").alias("number"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return df.where(F.col(pair_col).isNotNull() & F.col("side").isin(*SIDES)).select(
        F.col(pair_col).alias("pair"), "side", turn.alias("turn")
    )


def _sort_turns(side: str) -> Column:
    sorted_turns = F.sort_array(
        F.collect_set(F.when(F.col("side") == side, F.col("turn")))
    )
    return F.transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(side)


def _common_prefix_length() -> Column:
    matches = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _compute_pair_status(pages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return, per page, the pair's `status` and whether the sides diverged on an earlier page."""

    def last_answer_position(side: str) -> Column:
        def answer_position(turn: Column, index: Column) -> Column:
            return F.when(
                turn["role"].isin(*template.trained_roles), F.array("page", index)
            )

        return F.array_max(F.transform(side, answer_position))

    sides_differ = F.col("common") < F.greatest(*map(F.size, SIDES))
    summary = pages.select(
        "pair",
        "page",
        F.when(sides_differ, F.array("page", "common")).alias("fork"),
        *(F.size(side).alias(f"{side}_turns") for side in SIDES),
        *(last_answer_position(side).alias(f"{side}_answer") for side in SIDES),
    )
    by_pair = Window.partitionBy("pair")
    divergence = F.min("fork").over(by_pair)
    chosen_answered, rejected_answered = (
        F.max(f"{s}_answer").over(by_pair) >= divergence for s in SIDES
    )
    status = (
        F.when(
            F.least(*(F.max(f"{side}_turns").over(by_pair) for side in SIDES)) == 0,
            "unpaired",
        )
        .when(divergence.isNull(), "identical")
        .when(chosen_answered & rejected_answered, "ok")
        .otherwise("no_answer")
    )
    has_diverged = F.coalesce(F.col("page") > divergence[0], F.lit(False))
    return summary.select(
        "pair", "page", status.alias("status"), has_diverged.alias("past_fork")
    )
