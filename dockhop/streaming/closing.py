"""Stateful occupancy aggregation over a stream of readings, with state for open windows only.

While a window is open, its per-station aggregates are kept in streaming state. An event-time
timeout closes it once readings from ``grace`` after its end have been seen; its aggregates are then
written to a table and its state is evicted. Late readings for a closed window are merged directly
into that table. State therefore stays bounded and late data is never dropped. The final aggregates
do not depend on when windows close.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dockhop.functions.expressions import (
    timestamp_literal,
    interval_literal,
    to_aliased_columns,
)
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.stations import with_fill_ratios
from dockhop.settings import MICROSECOND, Schedule
from dockhop.sources.store import Table

WATERMARK_DELAY = timedelta(minutes=15)

_GROUP_KEYS = ["start", "station_id"]
# The aggregates kept per window and station, and the function that merges each one.
_ADDITIVE_COLUMNS = ("readings", "sizes", "total_size", "trips")
_AGGREGATIONS = {
    "max_bikes": "max",
    "max_docks": "max",
    **dict.fromkeys(_ADDITIVE_COLUMNS, "sum"),
}
_STATE_COLUMNS = [*_GROUP_KEYS, *_AGGREGATIONS]
_STATE_SCHEMA = ", ".join(f"{name} bigint" for name in _STATE_COLUMNS)
# Replaces null counts so that pandas keeps an integer dtype. Smaller than any real count.
_NULL_COUNT_SENTINEL = -(1 << 62)
_BATCHES_PER_MERGE = 50


def _merge_partial_aggregates(partials: Iterable[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(partials).groupby(_GROUP_KEYS, as_index=False).agg(_AGGREGATIONS)


def _preaggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate a partition's readings before the shuffle to avoid skew by station or hour.

    Spark drops rows that are behind the watermark, but never those with a null event time. The
    aggregates therefore have a null event time, and a separate row with the latest one advances the
    watermark. That row does not affect the aggregates, so it can safely be dropped.
    """
    batches = filter(len, batches)
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        readings = pd.concat(chunk, ignore_index=True)
        yield _merge_partial_aggregates([readings]).assign(seen=None)
        yield readings.loc[[readings["seen"].idxmax()]].assign(
            **dict.fromkeys(_ADDITIVE_COLUMNS, 0)
        )


def aggregate_windows(
    readings: DataFrame,
    schedule: Schedule,
    grace: timedelta = WATERMARK_DELAY,
    trips: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a stream of windowed readings by ``window_start`` and station.

    An open window that has ``changed`` emits its cumulative aggregates. Aggregates flagged as
    ``closed`` are emitted only once: the window's totals when it times out, and after that the
    increments from late readings.

    An optional stream of windowed ``trips`` is counted under station 0, without affecting that
    station's reading aggregates. Whichever stream is ahead then drives the watermark.
    """
    window_length_us = schedule.length // MICROSECOND

    def update_window_state(
        key: tuple, partials: Iterable[pd.DataFrame], state: GroupState
    ):
        state_values = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        aggregates = pd.DataFrame(
            state_values.reshape(-1, len(_STATE_COLUMNS)), columns=_STATE_COLUMNS
        )
        for partial in () if state.hasTimedOut else partials:
            aggregates = _merge_partial_aggregates(
                [aggregates, partial[_STATE_COLUMNS]]
            )
        timeout_ms = int(key[0] + window_length_us) // 1000 + 1
        is_closed = state.hasTimedOut or timeout_ms < state.getCurrentWatermarkMs()
        if is_closed:
            state.remove()
        else:
            state.update((aggregates.to_numpy(np.int64).tobytes(),))
            state.setTimeoutTimestamp(timeout_ms)
        yield aggregates.assign(closed=is_closed, changed=not state.hasTimedOut)

    # Timeouts need zoned timestamps. Offsets from the first window keep them time-zone independent.
    origin = timestamp_literal(schedule.first)
    one_microsecond = interval_literal(MICROSECOND)
    events = readings.selectExpr(
        *WINDOW_KEY, "station_id", "observed_at", "bikes", "docks", "0L trips"
    )
    if trips is not None:
        events = events.union(
            trips.selectExpr(*WINDOW_KEY, "0L", "pickup_at", "NULL", "NULL", "1L")
        )
    counts = events.selectExpr(
        f"(window_start - {origin}) DIV {one_microsecond} AS start",
        "station_id",
        *(
            f"nvl({column}, {_NULL_COUNT_SENTINEL}L) AS max_{column}"
            for column in ("bikes", "docks")
        ),
        "1 - trips AS readings",
        "bigint(bikes + docks IS NOT NULL) AS sizes",
        "nvl(bikes + docks, 0L) AS total_size",
        "trips",
        f"(observed_at - {origin}) DIV {one_microsecond} AS seen",
    )
    output_schema = f"{_STATE_SCHEMA}, closed boolean, changed boolean"
    return (
        counts.where("station_id IS NOT NULL")
        .mapInPandas(_preaggregate_partition, f"{_STATE_SCHEMA}, seen bigint")
        .selectExpr(*_STATE_COLUMNS, "timestamp_micros(seen) AS seen")
        .withWatermark("seen", f"{grace // MICROSECOND} microseconds")
        .groupBy("start")
        .applyInPandasWithState(
            update_window_state,
            output_schema,
            "sums binary",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            f"{origin} + start * {one_microsecond} AS window_start", "* EXCEPT (start)"
        )
    )


def _merge_window_aggregates(aggregates: DataFrame) -> DataFrame:
    agg_exprs = {
        name: f"{function}({name})" for name, function in _AGGREGATIONS.items()
    }
    return aggregates.groupBy(*WINDOW_KEY, "station_id").agg(
        *to_aliased_columns(**agg_exprs)
    )


def compute_occupancy(totals: DataFrame) -> DataFrame:
    """Compute fill ratios from the window totals of each station that has a reading."""
    station_stats_df = totals.where("readings > 0").selectExpr(
        *WINDOW_KEY,
        "station_id",
        *(
            f"nullif({name}, {_NULL_COUNT_SENTINEL}L) AS {name}"
            for name in ("max_bikes", "max_docks")
        ),
        "try_divide(total_size, sizes) AS mean_size",
    )
    return with_fill_ratios(station_stats_df)


class ClosedWindows:
    """A table of the aggregates of closed windows, with one row per window and station."""

    def __init__(self, spark: SparkSession, path: str):
        schema = _STATE_SCHEMA.replace("start bigint", "window_start timestamp_ntz")
        self.table = Table(spark, path, schema=schema, day_of="window_start")

    def take_over(self, aggregates: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's closed aggregates into the table, unless already committed."""
        closed_df = aggregates.where("closed").select(*self.table.schema.names)
        if batch_id != self.table.notes.get("batch_id") and (
            days := self.table.days_of(closed_df)
        ):
            merged_df = _merge_window_aggregates(self.table.read(days).union(closed_df))
            self.table.replace(merged_df, days, batch_id=batch_id)

    def totals(self, windows: DataFrame, aggregates: DataFrame) -> DataFrame:
        """Return the cumulative aggregates of ``windows``. Call ``take_over`` on the batch first."""
        closed_df = self.table.read(self.table.days_of(windows))
        combined_df = closed_df.union(
            aggregates.where("NOT closed").select(*closed_df.columns)
        )
        return _merge_window_aggregates(
            combined_df.join(windows, list(WINDOW_KEY), "left_semi")
        )

    def occupancy(self, windows: DataFrame, aggregates: DataFrame) -> DataFrame:
        """Compute station occupancy from the ``totals`` of the given windows."""
        return compute_occupancy(self.totals(windows, aggregates))
