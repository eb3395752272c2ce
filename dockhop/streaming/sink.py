"""Shared ``foreachBatch`` sink helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockhop.runtime import empty_frame, materialize
from dockhop.sources.store import Table


def _start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def write_micro_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each non-empty micro-batch and its id.

    The checkpoint is stored next to the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            write_batch(batch_df, batch_id)

    return _start_query(stream_df, process_batch, table, trigger_interval)


def write_stateful_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each non-empty micro-batch of a stateful stream and its id."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the batch's session; the union rebinds it to the caller's session.
        rebound_df = empty_frame(table.spark, batch_df.schema).union(batch_df)
        # Materialize once and in full, so state is committed however often ``write_batch`` reads it.
        updates_df = materialize(rebound_df.hint("rebalance"))
        if not updates_df.isEmpty():
            write_batch(updates_df, batch_id)

    return _start_query(stream_df, process_batch, table, trigger_interval)


def write_changed_groups(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with the groups updated by each micro-batch.

    The checkpoint is stored next to the table.
    """
    return write_stateful_batches(
        aggregated_df,
        lambda updates_df, _batch_id: write_batch(updates_df),
        table,
        trigger_interval,
    )
