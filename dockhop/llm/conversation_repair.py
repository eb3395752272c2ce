"""Validate conversations and repair their structure with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. Each conversation is reduced to a signature of roles and defects. Only distinct
signatures are solved, using an automaton of their shared suffixes, and the edits are joined back
to the turns.

Texts are collected in chunks (``piece``) of a bounded number of turns. Longer conversations are
sorted and validated across multiple tasks; only their signature and audit string, a few bytes per
turn, are ever held in full by one task.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, reverse, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.llm import batches
from dockhop.llm.frames import Lookup
from dockhop.llm.repair_automaton import EditCosts, SuffixAutomaton
from dockhop.operators.skew import rank_rows
from dockhop.runtime import materialize

_TURN_ORDER = ("turn", "role", "text")
_LAST_CHARACTER = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
_TURN_SYMBOL = f"""concat(
    if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o'),
    CASE WHEN {_LAST_CHARACTER} = '' THEN 'B'
         WHEN is_first IS NOT TRUE THEN 'D'
         WHEN {_LAST_CHARACTER} NOT IN ('.', '!', '?') THEN 'T' ELSE '-' END)"""
_DEFECT_PATTERNS = {
    "blank": "B",
    "duplicate": "D",
    "truncated": "T",
    "illegal": "(?!s.u|u.a|a.u)[suao](?=..)",
}
# Reset a task's automaton above this size. Signatures arrive sorted, so little reuse is lost.
_MAX_AUTOMATON_NODES = 4_000_000


class RepairResult(NamedTuple):
    """A ``report`` with one row per conversation, and ``turns`` with one row per repaired turn."""

    report: DataFrame
    turns: DataFrame


def _with_turn_positions(
    turns_df: DataFrame, turns_per_piece: int
) -> tuple[DataFrame, list[str]]:
    """Add ``position`` and the first-occurrence flag ``is_first``; also return the chunk keys."""
    position_expr = f"bigint(row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(_TURN_ORDER)}))"
    is_first_expr = "position = min(position) OVER (PARTITION BY conv_id, role, text)"

    def rank_with_window(df: DataFrame) -> DataFrame:
        return df.withColumns(columns(position=position_expr)).withColumns(
            columns(is_first=is_first_expr)
        )

    long_convs = Lookup.of(
        turns_df.groupBy("conv_id").count().where(col("count") > turns_per_piece)
    )
    if not long_convs.rows:
        return rank_with_window(turns_df), ["conv_id"]
    flagged_df = long_convs.joined_to(turns_df, ["conv_id"], "left")
    long_df = rank_rows(
        flagged_df.where("count IS NOT NULL"), ["conv_id"], _TURN_ORDER, "position"
    )
    first_seen_df = long_df.groupBy("conv_id", "role", "text").agg(
        *to_aliased_columns(position="min(position)")
    )
    first_seen_df = first_seen_df.selectExpr("conv_id", "position", "true AS is_first")
    long_df = long_df.join(first_seen_df, ["conv_id", "position"], "left")
    ranked_df = rank_with_window(flagged_df.where("count IS NULL")).unionByName(long_df)
    chunk_id = expr(f"(position - 1) div {turns_per_piece}")
    return materialize(ranked_df.withColumn("piece", chunk_id)), ["conv_id", "piece"]


def _build_conversation_signatures(
    ranked_df: DataFrame, chunk_keys: list[str]
) -> DataFrame:
    """Compute each conversation's ``signature`` and ``gaps``. A turn number may span two chunks."""
    chunk_summary = """struct(min(position) AS position, min(turn) AS low, max(turn) AS high,
        size(collect_set(turn)) AS turns,
        concat_ws('', sort_array(collect_list(struct(position, symbol))).symbol) AS symbols)"""
    new_turns = "own.turns - if(own.low = get(pieces, n - 1).high, 1, 0)"
    distinct_turns = f"aggregate(transform(pieces, (own, n) -> {new_turns}), 0L, (sum, more) -> sum + more)"
    turn_span = (
        "cast(array_max(pieces.high) AS decimal(20)) - array_min(pieces.low) + 1"
    )
    return (
        ranked_df.withColumn("symbol", expr(_TURN_SYMBOL))
        .groupBy(*chunk_keys)
        .agg(*to_aliased_columns(outline=chunk_summary))
        .groupBy("conv_id")
        .agg(*to_aliased_columns(pieces="sort_array(collect_list(outline))"))
        .selectExpr(
            "conv_id",
            "concat_ws('', pieces.symbols) AS signature",
            f"bigint(least(nvl({turn_span} - {distinct_turns}, 0), {2**63 - 1})) AS gaps",
        )
    )


def compute_min_cost_edits(signatures_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``cost`` and ``audit`` of each distinct ``signature``.

    Sorting by reversed signature makes shared suffixes adjacent, so each suffix node is computed
    once. Only suffixes that cross a partition boundary are computed by both tasks.
    """

    def solve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in filter(len, record_batches):
            repairs = []
            for signature in batch["signature"].to_pylist():
                if len(automaton) > _MAX_AUTOMATON_NODES:
                    automaton = SuffixAutomaton(costs)
                repairs.append(automaton.repair(signature))
            cost, audit = zip(*repairs)
            yield pa.record_batch(
                {"signature": batch["signature"], "cost": cost, "audit": audit}
            )

    sorted_df = (
        signatures_df.select("signature").distinct().orderBy(reverse("signature"))
    )
    return sorted_df.mapInArrow(
        solve_partition, "signature string, cost long, audit string"
    )


def _explode_edits(audits_df: DataFrame, turns_per_piece: int) -> DataFrame:
    """Return one row per repaired turn, with its ``edit``, source turn and expected speaker."""

    def explode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            edits, offsets = batches.from_binary(batch["audit"])
            row_idx = batches.offsets_to_row_indices(offsets)
            keep_mask = edits != ord("D")
            input_pos = batches.lengths_to_offsets(edits != ord("I"))
            output_pos = batches.lengths_to_offsets(keep_mask)
            source_idx = np.maximum(input_pos[1:] - input_pos[offsets[row_idx]] - 1, 0)
            edit_columns = {
                "conv_id": batch["conv_id"].take(row_idx),
                "piece": source_idx // turns_per_piece,
                "source": (source_idx % turns_per_piece).astype(np.int32),
                "turn": output_pos[:-1] - output_pos[offsets[row_idx]],
                "edit": batches.to_binary(edits, np.arange(len(edits) + 1)).cast(
                    pa.string()
                ),
                "answers": (output_pos[offsets[row_idx + 1]] - output_pos[1:]) % 2 == 0,
            }
            yield pa.record_batch(edit_columns).filter(keep_mask)

    id_type = dict(audits_df.dtypes)["conv_id"]
    schema = f"conv_id {id_type}, piece long, source int, turn long, edit string, answers boolean"
    return audits_df.select("conv_id", "audit").mapInArrow(explode_partition, schema)


def repair_conversations(
    turns_df: DataFrame,
    expected_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    turns_per_piece: int = 4096,
) -> RepairResult:
    """Validate and repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Rows are ordered by turn number (nulls first), then role and text. Only a row's first matching
    defect counts: ``blank`` (whitespace only), ``duplicate`` (role and text seen earlier) or
    ``truncated`` (not ending in ``.``, ``!`` or ``?``). Roles are matched by first letter. Each row
    is kept (K), reassigned to user or assistant (R), or deleted (D). Blank and duplicate rows are
    always deleted, and empty turns may be inserted (I).

    The ``report`` counts those defects, the ``gaps`` in the turn numbers (capped at the maximum
    long value) and the ``illegal`` role transitions. ``audit`` is the minimum-cost edit script in
    those letter codes, with ties broken lexicographically, and ``cost`` is its total cost. The
    repaired ``turns`` are numbered from 0 and include their ``edit`` and ``source_turn``.

    A null role or text is treated as empty, long texts are not truncated, and repeated rows count
    as duplicates. Rows with a null ``conv_id`` are dropped. A ``conv_id`` in ``expected_df`` with
    no turns is reported with zero counts and an empty audit; otherwise empty input produces empty
    output. Other columns are ignored. ``turns_per_piece`` limits how many turns a task collects
    per chunk and does not affect the result.
    """
    if turns_per_piece < 1:
        raise ValueError("turns_per_piece must be positive")
    string_exprs = (f"nvl(string({name}), '') AS {name}" for name in ("role", "text"))
    cleaned_df = turns_df.selectExpr(
        "conv_id", "bigint(turn) AS turn", *string_exprs
    ).where("conv_id IS NOT NULL")
    ranked_df, chunk_keys = _with_turn_positions(cleaned_df, turns_per_piece)
    signatures_df = _build_conversation_signatures(ranked_df, chunk_keys)
    if expected_df is not None:
        expected_ids_df = (
            expected_df.select("conv_id").where("conv_id IS NOT NULL").distinct()
        )
        signatures_df = signatures_df.join(expected_ids_df, "conv_id", "full").fillna(
            {"signature": "", "gaps": 0}
        )
    signatures_df = materialize(signatures_df)

    join_key = xxhash64("signature").alias("key")
    repairs = compute_min_cost_edits(signatures_df, costs).select("*", join_key)
    repairs = Lookup.of(repairs.withColumnRenamed("signature", "own"))
    audited_df = repairs.joined_to(signatures_df.select("*", join_key), ["key"]).where(
        "own = signature"
    )
    defect_counts = (
        f"bigint(regexp_count(signature, '{pattern}')) AS {name}"
        for name, pattern in _DEFECT_PATTERNS.items()
    )
    report_df = audited_df.selectExpr(
        "conv_id", "gaps", *defect_counts, "cost", "audit"
    )

    turns_agg = to_aliased_columns(
        said=f"sort_array(collect_list(struct(position, {', '.join(_TURN_ORDER)})))"
    )
    repaired_df = _explode_edits(report_df, turns_per_piece).join(
        ranked_df.groupBy(*chunk_keys).agg(*turns_agg), chunk_keys
    )
    role_expr = (
        "if(edit = 'K', said[source].role, if(answers, 'assistant', 'user')) AS role"
    )
    text_expr = "if(edit = 'I', '', said[source].text) AS text"
    source_turn_expr = "if(edit = 'I', NULL, said[source].turn) AS source_turn"
    return RepairResult(
        report_df,
        repaired_df.selectExpr(
            "conv_id", "turn", role_expr, text_expr, "edit", source_turn_expr
        ),
    )


def compute_transcript_digests(turns_df: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each repaired conversation's newline-joined ``role:text`` lines.

    The hash cannot be merged from partial results, so each conversation is streamed through a
    single task in turn order.
    """
    id_type = turns_df.schema["conv_id"].dataType
    schema = pa.schema({"conv_id": to_arrow_type(id_type), "sha256": pa.string()})

    def iter_digests(record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lines = (
            row for batch in record_batches for row in zip(*batch.to_pydict().values())
        )
        for conv_id, conv_lines in groupby(lines, key=itemgetter(0)):
            checksum = hashlib.sha256()
            for _, line in conv_lines:
                checksum.update(line)
            yield {"conv_id": conv_id, "sha256": checksum.hexdigest()}

    def hash_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(record_batches)
        while records := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(records, schema)

    return (
        turns_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .selectExpr(
            "conv_id",
            r"binary(concat(if(turn = 0, '', '\n'), role, ':', text)) AS line",
        )
        .mapInArrow(hash_partition, f"conv_id {id_type.simpleString()}, sha256 string")
    )
