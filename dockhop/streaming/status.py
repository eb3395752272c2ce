"""Streaming jobs for station status: raw feed ingestion, latest readings and stock-out alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from dockhop.functions.expressions import interval_literal, to_aliased_columns
from dockhop.operators import readings
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.runtime import materialize
from dockhop.sources.deliveries import explode_readings, parse_messages
from dockhop.sources.store import Table
from dockhop.streaming.sink import write_micro_batches, write_changed_groups

_READING_SCHEMA = """station_id bigint, observed_at timestamp_ntz, bikes bigint, docks bigint,
    state string, received_at timestamp_ntz"""


def feed_readings(spark: SparkSession, folder: str) -> Table:
    """Return the table of readings parsed from the feed, partitioned by message arrival date."""
    schema = f"message_id bigint, entry_no int, {_READING_SCHEMA}"
    return Table(spark, f"{folder}/feed_readings", schema=schema, day_of="received_at")


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of invalid messages and their rejection reasons."""
    schema = (
        "message_id bigint, received_at timestamp_ntz, payload string, reason string"
    )
    return Table(
        spark, f"{folder}/feed_quarantine", schema=schema, day_of="received_at"
    )


def latest_status(spark: SparkSession, folder: str) -> Table:
    """Return the table of each station's latest reading."""
    return Table(spark, f"{folder}/latest_status", schema=_READING_SCHEMA)


def stockout_alerts(spark: SparkSession, folder: str) -> Table:
    """Return the table of stock-out alerts that are valid given all readings so far."""
    schema = "station_id bigint, started_at timestamp_ntz, kind string, alert_at timestamp_ntz"
    return Table(spark, f"{folder}/stockout_alerts", schema=schema, day_of="started_at")


def start_feed(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Parse raw JSON messages into typed readings, deduplicating by id with no lateness limit.

    A redelivered message keeps its original arrival time, so it is checked only against the stored
    ids in that day's partition. This avoids keeping every message id in streaming state.
    """
    readings_table = feed_readings(messages.sparkSession, folder)
    quarantine_table = get_quarantine_table(messages.sparkSession, folder)
    schema = "message_id bigint, received_at timestamp_ntz"
    processed_ids_table = Table(
        readings_table.spark,
        f"{readings_table.path}_messages",
        schema=schema,
        day_of="received_at",
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # After parsing, keep the raw payload only for messages that will be quarantined.
        quarantined_payload = expr("if(reason IS NULL, NULL, payload)")
        parsed_df = parse_messages(batch_df).withColumn("payload", quarantined_payload)
        deduplicated_df = materialize(parsed_df.dropDuplicates(["message_id"]))
        days = processed_ids_table.days_of(deduplicated_df)
        processed_df = processed_ids_table.read(days)
        step = processed_ids_table.notes.get("step", 0) + 1
        new_df = deduplicated_df.join(processed_df, "message_id", "left_anti")
        # Commit the ids last, so that an interrupted batch is retried with the same step number.
        readings_table.append_batch(explode_readings(new_df), step)
        quarantine_table.append_batch(new_df.filter("reason IS NOT NULL"), step)
        processed_ids_table.replace(
            processed_df.union(new_df.select(*processed_df.columns)), days, step=step
        )

    return write_micro_batches(messages, write_batch, readings_table, every)


def start_latest_status(
    status: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each station's latest reading; an older one that arrives late never replaces it."""
    table = latest_status(status.sparkSession, folder)

    def write_batch(updates_df: DataFrame) -> None:
        table.merge(updates_df, scope=updates_df.select("station_id"))

    return write_changed_groups(
        readings.latest_readings(status), write_batch, table, every
    )


def _expand_affected_hours(
    station_hours: DataFrame, hours_before: int, hours_after: int
) -> DataFrame:
    shifted_df = station_hours.selectExpr(
        "*", f"explode(sequence({-hours_before}, {hours_after})) AS shift"
    )
    return shifted_df.groupBy(
        "station_id", *to_aliased_columns(hour_no="hour_no + shift")
    ).agg(
        *to_aliased_columns(
            moment=f"min(moment + shift * {interval_literal(readings.MAX_READING_GAP)})"
        )
    )


def _refresh_alerts(
    batch_df: DataFrame, readings_table: Table, alerts_table: Table
) -> None:
    """Recompute the alerts around the station-hours that received new readings.

    An alert depends only on readings from 60 minutes before its start to 90 minutes after it. A
    reading can therefore affect alerts that start from two hours before its own hour to one hour
    after, and recomputing those requires three hours of readings on either side.
    """
    join_keys = list(readings.STATION_HOUR_KEY)

    def with_hour_no(df: DataFrame, time_column: str) -> DataFrame:
        return df.withColumn("hour_no", expr(readings.hour_no_expr(time_column)))

    updated_hours = materialize(
        with_hour_no(batch_df, "observed_at")
        .groupBy(*join_keys)
        .agg(*to_aliased_columns(moment="min(observed_at)"))
    )
    affected_hours = _expand_affected_hours(updated_hours, 2, 1)
    input_hours = _expand_affected_hours(updated_hours, 3, 3)

    logged_df = readings_table.read(
        readings_table.days_of(input_hours.selectExpr("moment AS observed_at"))
    )
    lookup_size_bytes = 7 * estimate_size_bytes(updated_hours)
    keyed_df = with_hour_no(logged_df, "observed_at")
    input_readings = lookup_join(
        keyed_df, input_hours, join_keys, lookup_size_bytes, ["observed_at"]
    )
    candidate_alerts = readings.stockout_alerts(
        readings.dedupe_readings(input_readings)
    )
    recomputed_alerts = with_hour_no(candidate_alerts, "started_at").join(
        affected_hours, join_keys, "left_semi"
    )

    days = alerts_table.days_of(affected_hours.selectExpr("moment AS started_at"))
    unchanged_alerts = with_hour_no(alerts_table.read(days), "started_at").join(
        affected_hours, join_keys, "left_anti"
    )
    alerts_table.replace(unchanged_alerts.unionByName(recomputed_alerts), days)


def start_stockout_alerts(
    status: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each 30-minute stock-out, retracting any that late data invalidates.

    A late reading can merge, split or cancel episodes, so readings are logged to a table
    partitioned by day, and only the hours around new readings are recomputed.
    """
    alerts_table = stockout_alerts(status.sparkSession, folder)
    readings_table = Table(
        alerts_table.spark,
        f"{alerts_table.path}_readings",
        schema=_READING_SCHEMA,
        day_of="observed_at",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.append_batch(batch_df, batch_id)
        if batch_id == 0:
            alerts_table.replace(
                readings.stockout_alerts(
                    readings.dedupe_readings(readings_table.read())
                )
            )
        else:
            _refresh_alerts(batch_df, readings_table, alerts_table)

    valid_df = status.filter(readings.HAS_PLAUSIBLE_TIME)
    return write_micro_batches(valid_df, write_batch, alerts_table, every)
