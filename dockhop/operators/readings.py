"""Time-series operators for station readings: deduplication, gaps, flows and stock-outs.

The data is skewed: one station may send a third of all readings, so no step puts a station's whole
series in one task. Readings are sorted only within hourly buckets, which are then merged using
summaries of their boundaries. This is correct because an hour is also the maximum allowed gap
within a continuous series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.clock import seconds_between, time_bucket
from dockhop.functions.expressions import columns, interval_literal, to_aliased_columns
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.operators.stations import filter_active
from dockhop.runtime import materialize

MAX_DELAY = timedelta(days=30)
MAX_READING_GAP = timedelta(hours=1)
ALERT_THRESHOLD = timedelta(minutes=30)

HAS_PLAUSIBLE_TIME = f"(observed_at <= received_at AND received_at - observed_at <= {interval_literal(MAX_DELAY)})"
HAS_VALID_COUNTS = "(bikes >= 0 AND docks >= 0)"

# Deduplication keeps the version of a reading that is greatest by these columns, in this order.
DEDUPE_ORDER = ("received_at", "bikes", "docks", "state")

STATION_HOUR_KEY = ("station_id", "hour_no")

_READING_COLUMNS = (
    "station_id",
    "observed_at",
    "bikes",
    "docks",
    "state",
    "received_at",
)
_MAX_GAP_INTERVAL = interval_literal(MAX_READING_GAP)
_STATION_HOUR_WINDOW = "OVER (PARTITION BY hour_no, station_id ORDER BY observed_at)"


def hour_no_expr(timestamp: str) -> str:
    """Return a SQL expression for the index of the hourly bucket containing ``timestamp``."""
    return time_bucket(timestamp, MAX_READING_GAP)


def _with_hour_no(readings: DataFrame) -> DataFrame:
    return readings.withColumn("hour_no", expr(hour_no_expr("observed_at")))


def _max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the greatest row per key, compared by ``order_by``.

    Uses an aggregate rather than a ranking window to get partial aggregation before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(
        *to_aliased_columns(best=f"max(struct({', '.join(order_by)}))", **extra_aggs)
    )
    return max_rows.select(*keys, "best.*", *extra_aggs)


def dedupe_readings(status: DataFrame) -> DataFrame:
    """Deduplicate plausible readings by station and ``observed_at``, counting ``versions``."""
    plausible = status.filter(HAS_PLAUSIBLE_TIME)
    deduped = _max_row_per_key(
        plausible, ["observed_at", "station_id"], DEDUPE_ORDER, versions="count(*)"
    )
    return deduped.select(*_READING_COLUMNS, "versions")


def latest_readings(status: DataFrame) -> DataFrame:
    """Return the latest plausible reading for each station. Also supports streaming DataFrames."""
    plausible = status.filter(HAS_PLAUSIBLE_TIME)
    return _max_row_per_key(
        plausible, ["station_id"], ["observed_at", *DEDUPE_ORDER]
    ).select(*_READING_COLUMNS)


def status_gaps(status: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a station's consecutive plausible readings."""
    previous_last_at = "lag(last_at) OVER (PARTITION BY station_id ORDER BY hour_no)"
    return (
        _with_hour_no(status.filter(HAS_PLAUSIBLE_TIME))
        .groupBy("station_id", "hour_no")
        .agg(
            *to_aliased_columns(first_at="min(observed_at)", last_at="max(observed_at)")
        )
        .selectExpr(
            "station_id", f"{previous_last_at} AS gap_start", "first_at AS gap_end"
        )
        .filter(f"gap_end - gap_start > {_MAX_GAP_INTERVAL}")
        .withColumn("gap_seconds", expr(seconds_between("gap_start", "gap_end")))
    )


def station_net_flows(readings: DataFrame) -> DataFrame:
    """Compute daily bike arrivals, departures and net flow per station from deduplicated readings.

    A step is the change between two consecutive active readings at most an hour apart. It is
    attributed to the date of the later reading.
    """
    hourly_summaries = (
        _with_hour_no(filter_active(readings).filter("bikes >= 0"))
        .withColumns(
            columns(
                change=f"bikes - lag(bikes) {_STATION_HOUR_WINDOW}",
                closes=f"lead(bikes) {_STATION_HOUR_WINDOW} IS NULL",
            )
        )
        .groupBy("hour_no", "station_id")
        .agg(
            *to_aliased_columns(
                first_at="min(observed_at)",
                last_at="max(observed_at)",
                first_bikes="max(bikes) FILTER (WHERE change IS NULL)",
                last_bikes="max(bikes) FILTER (WHERE closes)",
                steps="count(change)",
                rises="sum(greatest(change, 0))",
                falls="sum(greatest(-change, 0))",
            )
        )
    )
    station_window = "OVER (PARTITION BY station_id ORDER BY hour_no)"
    within_max_gap = f"first_at - lag(last_at) {station_window} <= {_MAX_GAP_INTERVAL}"
    boundary_change = (
        f"if({within_max_gap}, first_bikes - lag(last_bikes) {station_window}, NULL)"
    )
    return (
        hourly_summaries.withColumn("change", expr(boundary_change))
        .groupBy("station_id", *to_aliased_columns(flow_date="date(first_at)"))
        .agg(
            *to_aliased_columns(
                steps="sum(steps) + count(change)",
                arrivals="sum(rises + greatest(change, 0))",
                departures="sum(falls + greatest(-change, 0))",
            )
        )
        .filter("steps > 0")
        .withColumn("net_flow", expr("arrivals - departures"))
    )


def _find_stockout_runs(readings: DataFrame) -> DataFrame:
    """Return readings where a station is empty or full, with a run number within each hour."""
    kind = """
        CASE WHEN bikes = 0 AND docks > 0 THEN 'empty'
             WHEN docks = 0 AND bikes > 0 THEN 'full' END"""
    return (
        _with_hour_no(filter_active(readings).filter(HAS_VALID_COUNTS))
        .selectExpr(*STATION_HOUR_KEY, "observed_at", f"{kind} AS kind")
        .withColumns(
            columns(
                opens=f"lag(observed_at) {_STATION_HOUR_WINDOW} IS NULL",
                closes=f"lead(observed_at) {_STATION_HOUR_WINDOW} IS NULL",
                starts_run=f"NOT (kind <=> lag(kind) {_STATION_HOUR_WINDOW})",
            )
        )
        .filter("kind IS NOT NULL")
        .withColumn("run_no", expr(f"count_if(starts_run) {_STATION_HOUR_WINDOW}"))
    )


def _merge_runs_into_episodes(stockout_readings: DataFrame) -> DataFrame:
    runs = (
        stockout_readings.groupBy("hour_no", "station_id", "run_no", "kind")
        .agg(
            *to_aliased_columns(
                started_at="min(observed_at)",
                last_seen_at="max(observed_at)",
                readings="count(*)",
                opens="any(opens)",
                closes="any(closes)",
            )
        )
        .drop("run_no")
    )
    # Only an hour's first and last runs can extend into another hour, so they share one partition
    # per station (a null ``lane``). Interior runs can be numerous and stay partitioned by hour.
    lane_window = "OVER (PARTITION BY station_id, lane ORDER BY started_at)"
    continues_episode = (
        f"opens AND lag(closes) {lane_window} AND kind = lag(kind) {lane_window}"
        f" AND started_at - lag(last_seen_at) {lane_window} <= {_MAX_GAP_INTERVAL}"
    )
    return (
        runs.withColumn("lane", expr("if(opens OR closes, NULL, hour_no)"))
        .withColumn("starts_episode", expr(f"({continues_episode}) IS NOT TRUE"))
        .withColumn("episode_no", expr(f"count_if(starts_episode) {lane_window}"))
        .groupBy("station_id", "lane", "episode_no", "kind")
        .agg(
            *to_aliased_columns(
                started_at="min(started_at)",
                last_seen_at="max(last_seen_at)",
                readings="sum(readings)",
            )
        )
        .select("station_id", "started_at", "kind", "last_seen_at", "readings")
    )


def stockout_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize deduplicated readings into episodes where a station stays ``empty`` or ``full``.

    Inactive readings and invalid counts are skipped. Any other reading of a different kind, or a
    gap of more than an hour, ends the episode.
    """
    return _merge_runs_into_episodes(_find_stockout_runs(readings))


def stockout_alerts(readings: DataFrame) -> DataFrame:
    """Return the stock-out episodes that lasted at least ``ALERT_THRESHOLD``.

    ``alert_at`` is the time of the first reading at or after the threshold.
    """
    stockout_readings = materialize(_find_stockout_runs(readings))
    due_alerts = materialize(
        _merge_runs_into_episodes(stockout_readings)
        .withColumn("due_at", expr(f"started_at + {interval_literal(ALERT_THRESHOLD)}"))
        .filter("last_seen_at >= due_at")
        .selectExpr(
            "station_id",
            "started_at",
            "due_at",
            "last_seen_at",
            f"explode(array({hour_no_expr('due_at')}, {hour_no_expr('due_at')} + 1)) AS hour_no",
        )
    )
    return (
        lookup_join(
            stockout_readings,
            due_alerts,
            STATION_HOUR_KEY,
            estimate_size_bytes(due_alerts),
            ["observed_at"],
        )
        .filter("observed_at >= due_at AND observed_at <= last_seen_at")
        .groupBy("station_id", "started_at", "kind")
        .agg(*to_aliased_columns(alert_at="min(observed_at)"))
    )


def readings_as_of(moments: DataFrame, status: DataFrame) -> DataFrame:
    """As-of join each ``station_id`` and ``moment`` to the counts of its latest reading.

    The lookback is one hour. Moments with no reading in that range are dropped.
    """
    lookback_hours = f"explode(array({hour_no_expr('moment')} - 1, {hour_no_expr('moment')})) AS hour_no"
    probes = materialize(
        moments.select("station_id", "moment")
        .distinct()
        .selectExpr("*", lookback_hours)
    )
    readings = _with_hour_no(status.filter(HAS_PLAUSIBLE_TIME))
    candidates = lookup_join(
        readings, probes, STATION_HOUR_KEY, estimate_size_bytes(probes), ["observed_at"]
    )
    within_lookback = candidates.filter(
        f"observed_at <= moment AND moment - observed_at <= {_MAX_GAP_INTERVAL}"
    )
    latest = _max_row_per_key(
        within_lookback, ["moment", "station_id"], ["observed_at", *DEDUPE_ORDER[:-1]]
    )
    return latest.select("station_id", "moment", "bikes", "docks")
