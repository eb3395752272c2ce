"""Format preference pairs for training as a shared prompt and two completions with loss masks.

The two conversations in a pair are aligned by turn. The turns before the first difference form the
prompt, which is rendered once. The remaining turns on each side form that side's completion.
Texts are shuffled once, to colocate each pair's turns.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dockhop.llm.frames import Lookup

SIDES = ("chosen", "rejected")
_MAX_ROWS_PER_PAIR = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing + gap``.

    Defaults to ChatML. The loss covers the text and closing marker of turns in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turn: Column) -> Column:
        """Render a turn as a string."""
        header = concat(lit(self.opening), turn["role"], lit(self.separator))
        return concat(header, turn["text"], lit(self.closing + self.gap))

    def loss_span(self, turn: Column, end_offset: Column) -> Column:
        """Return the ``[start, end)`` loss span of a rendered turn ending at ``end_offset``.

        The span is null if the turn's role is not in ``trained_roles``.
        """
        end = end_offset - len(self.gap)
        start = end - len(self.closing) - length(turn["text"])
        span = struct(start.alias("start"), end.alias("end"))
        return when(turn["role"].isin(*self.trained_roles), span)

    def has_markers(self, turn: Column) -> Column:
        """Return whether the turn contains template markers that could inject extra turns."""
        conditions = [turn["role"].contains(self.separator)] if self.separator else []
        for marker in filter(None, (self.opening, self.closing)):
            conditions += [turn["role"].contains(marker), turn["text"].contains(marker)]
        return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def _select_valid_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Select ``pair_id``, ``side``, ``turn`` and the message (``said``) of rows with valid keys."""
    message = struct(
        coalesce(col("role").cast("string"), lit(template.missing_role)).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    normalized = turns.select(
        "pair_id", "side", col("turn").cast("long"), message.alias("said")
    )
    return normalized.filter(
        isnotnull("pair_id") & isnotnull("turn") & col("side").isin(*SIDES)
    )


def _deduplicate_oversized_pairs(turns: DataFrame, max_rows: int) -> DataFrame:
    """Keep only the minimum row per side and turn in pairs with more than ``max_rows`` rows.

    These pairs are detected without reading the text and are pre-aggregated before the
    repartition by pair.
    """
    keyed = turns.withColumn("key", xxhash64("pair_id"))
    oversized_keys = Lookup.of(
        keyed.groupBy("key").count().filter(col("count") > max_rows)
    )
    if not oversized_keys.rows:
        return turns
    flagged = oversized_keys.joined_to(keyed, ["key"], "left")
    oversized_turns = flagged.filter(isnotnull("count")).groupBy(
        "pair_id", "side", "turn"
    )
    deduplicated = oversized_turns.agg(F.min("said").alias("said"))
    return flagged.filter(isnull("count")).select(*turns.columns).union(deduplicated)


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render preference pairs from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    ``side`` is "chosen" or "rejected", and both sides use the same turn numbering. Returns one row
    per pair, regardless of length: ``pair_id``, ``prompt``, ``prompt_turns``, and each side's
    completion and loss mask in code points, e.g. ``chosen`` and ``chosen_spans``. The prompt is
    excluded from the loss, and prompt plus completion is the full conversation. Identical
    conversations produce two empty completions.

    Texts are never modified. A pair containing the template's own markers could inject turns and is
    flagged as ``has_markers``. A pair is ``usable`` only if it is not flagged and both completions
    have at least one loss span.

    Rows with a null ``pair_id``, a null ``turn`` or an invalid ``side`` are dropped. A null text is
    treated as empty, and a null role defaults to the template's ``missing_role``. Duplicate rows
    for the same side and turn resolve to the minimum by role and text. Other columns are ignored,
    and empty input returns no rows.
    """
    side_columns = (
        F.min(when(col("side") == side, col("said"))).alias(side) for side in SIDES
    )
    valid_turns = _deduplicate_oversized_pairs(
        _select_valid_turns(turns, template), _MAX_ROWS_PER_PAIR
    ).repartition("pair_id")
    turn_window = Window.partitionBy("pair_id").orderBy("turn")
    has_diverged = bool_or(~col("chosen").eqNullSafe(col("rejected"))).over(turn_window)
    aligned_turns = (
        valid_turns.groupBy("pair_id", "turn")
        .agg(*side_columns)
        .withColumn("forked", has_diverged)
    )

    def concat_turns(text: Column) -> Column:
        sorted_turns = sort_array(collect_list(struct("turn", text.alias("text"))))
        return array_join(sorted_turns["text"], "")

    completion_columns = []
    for side in SIDES:
        completion_turn = when(col("forked"), col(side))
        end_offset = F.sum(length(template.render(completion_turn))).over(turn_window)
        aligned_turns = aligned_turns.withColumn(
            f"{side}_span", template.loss_span(completion_turn, end_offset)
        )
        spans = sort_array(collect_list(f"{side}_span"))
        completion_columns += [
            concat_turns(template.render(completion_turn)).alias(side),
            spans.alias(f"{side}_spans"),
        ]
    pairs = aligned_turns.groupBy("pair_id").agg(
        concat_turns(template.render(when(~col("forked"), col("chosen")))).alias(
            "prompt"
        ),
        count_if(~col("forked")).cast("int").alias("prompt_turns"),
        *completion_columns,
        bool_or(or_(*(template.has_markers(col(side)) for side in SIDES))).alias(
            "has_markers"
        ),
    )
    has_loss_spans_expr = " AND ".join(f"size({side}_spans) > 0" for side in SIDES)
    return pairs.withColumn(
        "usable", expr(f"{has_loss_spans_expr} AND NOT has_markers")
    )
