"""Mix corpus sources to target weights by upsampling and downsampling documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate.
Sources are kept in a DataFrame, so their number is unbounded, and documents are shuffled only if
the rate table is too large to broadcast.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from dockhop.llm.frames import Lookup, pack_row, unpack_row
from dockhop.operators.skew import rank_rows
from dockhop.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _size_column(size: Column | None) -> Column:
    return (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )


def _source_key() -> Column:
    """Return a non-null key that sorts sources by code point, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        keys = array(*(lit("1" if name is None else f"0{name}") for name in weights))
        weight = try_element_at(map_from_arrays(keys, weight_array), _source_key())
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = rank_rows(sources.withColumn("key", _source_key()), [], ["key"], "rank")
    weight = weight_array[((col("rank") - 1) % len(values)).cast("int")]
    return materialize(ranked.select(*sources.columns, weight.alias("weight")))


def _allocate_targets(sources: DataFrame, volume: float, most_repeats: float) -> Column:
    """Return ``min(scale * weight, cap)``, scaled so the targets sum to the requested volume.

    Uses water-filling: each iteration redistributes the budget left over by capped sources, until
    no additional source reaches its cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap = when(size > 0, size * float(most_repeats)).otherwise(0.0)
    scale, prev_count = 0.0, None
    while True:
        is_uncapped = weight * scale < cap
        total_size, capped_size, uncapped_weight, uncapped_count = sources.agg(
            F.sum(size),
            F.sum(when(is_uncapped, 0.0).otherwise(cap)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_count:
            return least(weight * scale, cap)
        scale = max(scale, (volume * total_size - capped_size) / uncapped_weight)
        prev_count = uncapped_count


def compute_source_rates(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    most_repeats: float = math.inf,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` and sampling ``rate`` for each ``source``.

    A budget of ``volume`` times the corpus size is split across sources by weight. ``weights`` is
    either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled
    over the sources in code point order, nulls last. Each target is capped at ``most_repeats``
    times the source's size, and the excess is redistributed by weight. Null is a valid source, and
    a source of size 0 has rate 0.

    ``size`` is a document's token count and defaults to the word count of ``text``. A null size is
    treated as 0.
    """
    if not (0 <= volume < math.inf and most_repeats >= 0):
        raise ValueError(
            "volume must be finite, and neither it nor most_repeats negative"
        )
    sizes = documents.groupBy("source").agg(
        F.sum(_size_column(size)).alias("source_size")
    )
    sources = _with_source_weights(materialize(sizes), weights)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets_df = sources.withColumn(
        "target", _allocate_targets(sources, volume, most_repeats)
    )
    return targets_df.withColumn("rate", rate)


def _with_copy_counts(documents: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    doc_hash = xxhash64(lit(seed), "doc_id")
    if "text" in documents.columns:
        doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    uniform_draw = shiftrightunsigned(doc_hash, 11) / float(1 << 53)
    # Join on a 128-bit hash of the source so the lookup's row size is independent of name length.
    join_keys = {half: xxhash64(lit(half), _source_key()) for half in ("high", "low")}
    lookup = Lookup.of(
        rates.withColumns(join_keys).select(*join_keys, "source_size", "target", "rate")
    )
    joined_df = lookup.joined_to(
        pack_row(documents, **join_keys, draw=uniform_draw), [*join_keys], "left"
    )
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    return joined_df.withColumn("copies", coalesce(copies, lit(0)))


def mix_sources(
    documents: DataFrame, rates: DataFrame, seed: int = 0, explain: bool = False
) -> DataFrame:
    """Resample rows at the per-``source`` rates from ``compute_source_rates``, keeping all columns.

    The draw for the extra copy depends only on ``seed`` and ``doc_id`` (or ``text`` if the id is
    null), so reruns are deterministic and duplicate rows are treated identically. Sources without a
    rate are dropped. Empty input returns no rows.

    With ``explain``, the output also has ``source_size``, ``target``, ``copies`` and a 1-based
    ``copy`` number, replacing any input columns with those names. Rows that would be dropped appear
    once, with ``copy`` set to 0.
    """
    copies_df = _with_copy_counts(documents, rates, seed)
    if not explain:
        copies_df = copies_df.filter("copies > 0")
    mixed_df = copies_df.withColumn(
        "copy", explode(expr("sequence(least(1L, copies), copies)"))
    )
    return unpack_row(
        mixed_df, *(("source_size", "target", "copies", "copy") if explain else ())
    )
