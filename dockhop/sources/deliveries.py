"""Parsers for raw input: CSV trip lines and JSON station reading messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from dockhop.sources.tables import TRIP_FIELDS

# The required format for each data type. Spark's casts alone are far more permissive.
_TYPE_PATTERNS = {
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "int": "[0-9]{1,9}",
    "double": "-?[0-9]++(?:[.][0-9]++)?",
}
_PADDING_PATTERN = r"[ \r]*+"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "fault",
}
_ENVELOPE_SCHEMA = """fault string,
    body array<struct<seal: boolean, _record_timestamp: string, _stations: array<string>>>"""
_ENTRY_SCHEMA = """_station_id string, _available_bike_count string, _available_dock_count string,
    _status string"""


def classify_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``blank``, ``header``, ``field_count``, ``bad_value`` or ``ok``.

    Spaces and carriage returns around a field are ignored, and fields may be empty. Quoting is not
    supported, and values are validated for format only, not range.
    """

    def full_match_expr(expr: str, pattern: str) -> str:
        return rf"{expr} RLIKE r'\A{_PADDING_PATTERN}{pattern}\z'"

    line_pattern = f",{_PADDING_PATTERN}".join(
        f"(?:{_TYPE_PATTERNS[data_type]})?{_PADDING_PATTERN}"
        for data_type in TRIP_FIELDS.values()
    )
    timestamp_exprs = (
        f"substring_index(substring_index(line_text, ',', {n}), ',', -1)"
        for n in (1, 2)
    )
    timestamps_valid = " AND ".join(
        f"(try_cast({expr} AS timestamp_ntz) IS NOT NULL OR {full_match_expr(expr, '')})"
        for expr in timestamp_exprs
    )
    verdict_expr = f"""
        CASE WHEN {full_match_expr("line_text", line_pattern)} THEN if({timestamps_valid}, 'ok', 'bad_value')
             WHEN line_text IS NULL OR {full_match_expr("line_text", "")} THEN 'blank'
             WHEN {full_match_expr("line_text", "(?is)pickup_datetime" + _PADDING_PATTERN + "(,.*)?")} THEN 'header'
             WHEN size(split(line_text, ',')) != {len(TRIP_FIELDS)} THEN 'field_count'
             ELSE 'bad_value' END"""
    return lines_df.withColumn("verdict", F.expr(verdict_expr))


def parse_trip_lines(valid_lines_df: DataFrame) -> DataFrame:
    """Parse lines already classified as ``ok`` into the nine typed trip columns."""
    cast_exprs = (
        f"try_cast(get(fields, {index}) AS {data_type}) AS {name}"
        for index, (name, data_type) in enumerate(TRIP_FIELDS.items())
    )
    split_df = valid_lines_df.withColumn("fields", split("line_text", ","))
    return split_df.selectExpr("line_id", "file_name", *cast_exprs)


def _strip_string_marker(value: Column) -> Column:
    return when(value.startswith("_"), substr(value, lit(2)))


def _parse_reading(entry: Column) -> Column:
    """Parse an entry, nulling fields of the wrong JSON type: neither "5" nor 5.0 is an integer."""

    def parse_integer(key: str) -> Column:
        return when(entry[key].rlike(r"\A-?[0-9]+\z"), entry[key].try_cast("bigint"))

    return struct(
        parse_integer("_station_id").alias("station_id"),
        parse_integer("_available_bike_count").alias("bikes"),
        parse_integer("_available_dock_count").alias("docks"),
        _strip_string_marker(entry["_status"]).alias("state"),
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add each message's ``observed_at`` and ``entries``, plus a ``reason`` if it is invalid.

    The reason is ``not_json`` unless the payload is a single complete JSON object within Spark's
    nesting limit (fewer than 1,000 levels). The other reasons are ``bad_time`` and
    ``no_station_list``. Unknown fields of any size are ignored, and duplicate keys resolve to the
    last value.
    """
    # Spark can read any JSON value as a string, so prefix every real string, keys included, with a
    # marker to tell them apart. This also stops the payload from forging the ``seal`` sentinel,
    # which the parser only reaches if the payload is exactly one JSON value.
    marked_payload = regexp_replace("payload", _JSON_STRING_PATTERN, '"_$1"')
    wrapped_payload = concat(
        lit('{"body": ['), marked_payload, lit(', {"seal": true}]}')
    )
    message = get("envelope.body", 0)
    raw_timestamp = _strip_string_marker(message["_record_timestamp"])
    has_valid_format = raw_timestamp.rlike(rf"\A{_TYPE_PATTERNS['timestamp_ntz']}\z")
    entry_structs = transform(
        message["_stations"],
        lambda entry: when(
            entry.startswith("{"), from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    reason_expr = """
        CASE WHEN (size(envelope.body) = 2 AND get(envelope.body, 1).seal) IS NOT TRUE
                  THEN 'not_json'
             WHEN observed_at IS NULL THEN 'bad_time'
             WHEN entries IS NULL THEN 'no_station_list'
             WHEN envelope.fault IS NOT NULL THEN 'not_json' END"""
    # Wrap from_json in a generator so it is evaluated once, regardless of downstream filters.
    envelope = explode(
        array(from_json(wrapped_payload, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    return (
        messages_df.withColumn("envelope", envelope)
        .withColumn(
            "observed_at",
            when(has_valid_format, raw_timestamp.try_cast("timestamp_ntz")),
        )
        .withColumn("entries", transform(entry_structs, _parse_reading))
        .withColumn("reason", F.expr(reason_expr))
        .drop("envelope")
    )


def explode_readings(parsed_df: DataFrame) -> DataFrame:
    """Return one reading per entry with an integer station id; other invalid fields are null."""
    return (
        parsed_df.filter("reason IS NULL")
        .selectExpr("*", "posexplode(entries) AS (place, entry)")
        .selectExpr(
            *("message_id", "place + 1 AS entry_no", "entry.station_id", "observed_at"),
            *("entry.bikes", "entry.docks", "entry.state", "received_at"),
        )
        .filter("station_id IS NOT NULL")
    )
