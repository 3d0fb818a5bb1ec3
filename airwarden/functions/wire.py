"""Encoders and decoders that convert between the four topics' wire formats and typed columns.

Decoders add columns to a DataFrame of messages; malformed values become null and their rows are kept. Encoders return
``topic``, ``msg_key`` and ``msg_value``, ready to publish to a channel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.functions import clock
from airwarden.functions.computed import with_computed_columns
from airwarden.functions.json_fields import (
    json_integer,
    json_number,
    json_number_or_numeric_text,
    json_string,
    quote_json_string,
    unquote_json_string,
    with_payload,
)
from airwarden.functions.text import is_full_match, parse_iso_timestamp, decode_utf8
from airwarden.settings import (
    HUMIDITY_ALERT_SUFFIX,
    READINGS_SUFFIX,
    TEMPERATURE_ALERT_SUFFIX,
)

# Columns that uniquely identify a message in the broker's log. Rows with the same values are duplicates.
MESSAGE_POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")

READING_PAYLOAD_SCHEMA = "id variant, sensor_id variant, timestamp variant, temperature variant, humidity variant"
THRESHOLD_ALERT_PAYLOAD_SCHEMA = "timestamp variant, incident_timestamp variant, temperature variant, humidity variant"
WINDOW_ALERT_PAYLOAD_SCHEMA = (
    "window struct<start variant, end variant>, t_avg variant, h_avg variant, "
    "code variant, message variant, timestamp variant"
)

# The fast path matches standard sensor fields in order, and only numbers that casts and the JSON parser read alike.
_SHORT_INTEGER_PATTERN = "(?:0|-?[1-9][0-9]{0,8})"
_FAST_PATH_FIELD_PATTERNS = {
    "id": "(?:0|[1-9][0-9]{0,17})",
    "timestamp": r"[1-9][0-9]{0,11}(?:\.[0-9]{1,9})?",
    "temperature": _SHORT_INTEGER_PATTERN,
    "humidity": _SHORT_INTEGER_PATTERN,
}
_USUAL_ID, *_USUAL_REST = (
    f'"{name}": ?{pattern}' for name, pattern in _FAST_PATH_FIELD_PATTERNS.items()
)
# The id is optional because simple sensors omit it.
_FAST_PATH_READING_PATTERN = rf"\{{(?:{_USUAL_ID}, ?)?{', ?'.join(_USUAL_REST)}\}}"

_OMIT_NULLS = {"ignoreNullFields": "true", "timeZone": "UTC"}
_KEEP_NULLS = {"ignoreNullFields": "false"}


def _payload_field(name: str) -> Column:
    return F.col(f"payload.{name}")


def _extract_sensor_id() -> Column:
    return F.coalesce(
        *(json_integer(_payload_field(name), "bigint") for name in ("id", "sensor_id"))
    )


def _extract_with_fast_path(name: str, data_type: str, fallback: Column) -> Column:
    """Extract a field by its position from the end of a fast-path payload, or use ``fallback`` for other payloads."""
    suffix = F.substring_index(
        "_usual",
        ":",
        list(_FAST_PATH_FIELD_PATTERNS).index(name) - len(_FAST_PATH_FIELD_PATTERNS),
    )
    value = F.rtrim(F.substring_index(suffix, ",", 1), F.lit("}")).cast(data_type)
    if name == "id":
        value = F.when(F.col("_usual").startswith('{"id"'), value)
    return F.when(F.col("_usual").isNotNull(), value).otherwise(fallback)


def _build_message_columns(topic: Column, key: Column, value: Column) -> list[Column]:
    return [
        topic.alias("topic"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def _strip_topic_suffix(topic: Column, *suffixes: str) -> Column:
    return F.regexp_replace(topic, rf"(?:{'|'.join(suffixes)})\z", "")


def tenant_topic_with_suffix(suffix: Column | str) -> Column:
    """Derive another topic name for the same tenant by replacing the readings suffix with ``suffix``."""
    return F.concat(_strip_topic_suffix(F.col("topic"), READINGS_SUFFIX), F.lit(suffix))


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Return the broker metadata along with the key and value decoded as text. JSON string keys are unquoted."""
    keyed_df = with_computed_columns(
        messages, key_text=unquote_json_string(decode_utf8("msg_key"))
    )
    return keyed_df.select(
        *MESSAGE_POSITION_COLUMNS,
        "broker_ts",
        "key_text",
        quote_json_string(F.col("key_text")).alias("key_json"),
        decode_utf8("msg_value").alias("value_text"),
    )


def decode_as_text(messages: DataFrame) -> DataFrame:
    """Decode the key and value as UTF-8 text without further parsing."""
    return messages.withColumns(
        {"msg_key": decode_utf8("msg_key"), "msg_value": decode_utf8("msg_value")}
    )


def decode_readings(
    messages: DataFrame, *fields: str, fractional: bool = False
) -> DataFrame:
    """Decode sensor readings, adding ``is_object`` and the requested fields.

    Supported fields are ``sensor_id``, ``temperature``, ``humidity``, ``epoch_seconds`` (the raw sensor timestamp),
    ``event_ts`` (truncated to seconds, null if out of range) and ``exact_ts`` (microsecond precision, any year).
    Metric values must be 32-bit JSON integers, or any JSON number if ``fractional`` is set.

    Nearly all payloads share one layout and take a regex fast path. Only the rest go through the JSON parser.
    """
    parse_measure, measure_type = (
        (json_number, "double") if fractional else (json_integer, "int")
    )
    timestamp = _payload_field("timestamp")
    decimal_type = "decimal(19,6)"
    decoders = {
        "sensor_id": lambda: _extract_with_fast_path(
            "id", "bigint", _extract_sensor_id()
        ),
        "temperature": lambda: _extract_with_fast_path(
            "temperature", measure_type, parse_measure(_payload_field("temperature"))
        ),
        "humidity": lambda: _extract_with_fast_path(
            "humidity", measure_type, parse_measure(_payload_field("humidity"))
        ),
        "epoch_seconds": lambda: _extract_with_fast_path(
            "timestamp", "double", json_number_or_numeric_text(timestamp)
        ),
        "exact_ts": lambda: F.timestamp_micros(
            (
                _extract_with_fast_path(
                    "timestamp", decimal_type, json_number(timestamp, decimal_type)
                )
                * clock.SECOND
            ).try_cast("bigint")
        ),
    }
    required_fields = dict.fromkeys(
        "epoch_seconds" if name == "event_ts" else name for name in fields
    )
    text = F.col("msg_value").cast("string")
    tagged_df = with_computed_columns(
        messages, _usual=F.when(is_full_match(text, _FAST_PATH_READING_PATTERN), text)
    )
    decoded_df = with_computed_columns(
        with_payload(tagged_df, READING_PAYLOAD_SCHEMA, only=F.col("_usual").isNull()),
        is_object=F.col("_usual").isNotNull() | F.col("payload").isNotNull(),
        **{name: decoders[name]() for name in required_fields},
    ).drop("_usual", "payload")
    if "event_ts" in fields:
        decoded_df = decoded_df.withColumn(
            "event_ts", clock.event_time(F.col("epoch_seconds"))
        )
    return decoded_df


def decode_readings_lenient(messages: DataFrame) -> DataFrame:
    """Decode readings with safe type coercion, adding ``sensor_id``, both metrics, ``event_ts`` and ``time_source``.

    Metric values may be any finite number, quoted or not. The event time is truncated to seconds and taken from the
    first valid source: the sensor timestamp as ``seconds``, ``milliseconds`` or ``iso`` text, then the ``broker`` time.
    """

    def parse_finite_number(name: str) -> Column:
        value = json_number_or_numeric_text(_payload_field(name))
        return F.when(F.abs(value) < float("inf"), value)

    decoded_df = with_computed_columns(
        with_payload(messages, READING_PAYLOAD_SCHEMA),
        sensor_id=_extract_sensor_id(),
        temperature=parse_finite_number("temperature"),
        humidity=parse_finite_number("humidity"),
        clock_number=json_number_or_numeric_text(_payload_field("timestamp")),
        clock_instant=parse_iso_timestamp(json_string(_payload_field("timestamp"))),
    )
    timestamps_by_source = {
        "seconds": clock.event_time(F.col("clock_number")),
        "milliseconds": clock.event_time(F.col("clock_number") / 1000),
        "iso": clock.period_start("clock_instant", clock.SECOND),
        "broker": clock.period_start("broker_ts", clock.SECOND),
    }
    source = F.coalesce(
        *(
            F.when(timestamp.isNotNull(), name)
            for name, timestamp in timestamps_by_source.items()
        )
    )
    timestamped_df = decoded_df.withColumns(
        {"event_ts": F.coalesce(*timestamps_by_source.values()), "time_source": source}
    )
    return timestamped_df.drop("payload", "clock_number", "clock_instant")


def encode_readings(readings: DataFrame, topic: str) -> DataFrame:
    """Encode readings in the sensor wire format, with a random quoted UUID key and fractional epoch seconds."""
    epoch_seconds = (
        F.unix_micros("event_ts").cast("decimal(19,0)") / clock.SECOND
    ).cast("decimal(19,6)")
    record = F.struct(
        F.col("sensor_id").alias("id"),
        epoch_seconds.alias("timestamp"),
        "temperature",
        "humidity",
    )
    key = F.concat(F.lit('"'), F.uuid(), F.lit('"'))
    return readings.select(
        *_build_message_columns(F.lit(topic), key, F.to_json(record, _OMIT_NULLS))
    )


def encode_compact(readings: DataFrame, topic: str) -> DataFrame:
    """Encode only temperature and humidity, keeping the original key. Drop readings where both are null."""
    value = F.to_json(F.struct("temperature", "humidity"), _OMIT_NULLS)
    non_empty_readings = readings.where(
        F.coalesce("temperature", "humidity").isNotNull()
    )
    return non_empty_readings.select(
        *_build_message_columns(F.lit(topic), F.col("msg_key"), value)
    )


def encode_threshold_alerts(breaches: DataFrame, detected_at: Column) -> DataFrame:
    """Encode each breach for its tenant's temperature or humidity alert topic, keeping the reading's key."""
    is_temperature = F.col("metric") == "temperature"
    topic = tenant_topic_with_suffix(
        F.when(is_temperature, TEMPERATURE_ALERT_SUFFIX).otherwise(
            HUMIDITY_ALERT_SUFFIX
        )
    )
    # JSON numbers cannot represent infinity.
    incident_seconds = F.when(
        F.abs("epoch_seconds") < float("inf"), F.col("epoch_seconds")
    )

    def serialize(metric: str) -> Column:
        timestamps = detected_at.cast("double").alias(
            "timestamp"
        ), incident_seconds.alias("incident_timestamp")
        return F.to_json(
            F.struct(*timestamps, F.col("measure").alias(metric)), _KEEP_NULLS
        )

    return breaches.select(
        *_build_message_columns(
            topic,
            F.col("msg_key"),
            F.when(is_temperature, serialize("temperature")).otherwise(
                serialize("humidity")
            ),
        )
    )


def decode_threshold_alerts(
    messages: DataFrame, *, fractional: bool = False
) -> DataFrame:
    """Filter to the temperature and humidity alert topics and decode their messages.

    Adds ``tenant`` and ``metric`` from the topic name, and ``is_object``, ``detected_at``, ``incident_timestamp``
    and ``measure`` from the payload. ``measure`` must be an integer unless ``fractional`` is set.
    """
    topic = F.col("topic")
    is_temperature = topic.endswith(TEMPERATURE_ALERT_SUFFIX)
    alerts = messages.where(is_temperature | topic.endswith(HUMIDITY_ALERT_SUFFIX))
    measure = F.when(is_temperature, _payload_field("temperature")).otherwise(
        _payload_field("humidity")
    )
    # JSON numbers cannot represent infinity, so it is serialized as a string.
    fractional_measure = F.coalesce(
        json_number(measure), json_string(measure).try_cast("double")
    )
    return with_computed_columns(
        with_payload(alerts, THRESHOLD_ALERT_PAYLOAD_SCHEMA),
        tenant=_strip_topic_suffix(
            topic, TEMPERATURE_ALERT_SUFFIX, HUMIDITY_ALERT_SUFFIX
        ),
        metric=F.when(is_temperature, "temperature").otherwise("humidity"),
        is_object=F.col("payload").isNotNull(),
        detected_at=json_number(_payload_field("timestamp")),
        incident_timestamp=json_number(_payload_field("incident_timestamp")),
        measure=fractional_measure if fractional else json_integer(measure),
    ).drop("payload")


def _serialize_window_alert(*extra_fields: Column | str) -> Column:
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    ).alias("window")
    fields = (
        window,
        "t_avg",
        "h_avg",
        "code",
        "message",
        F.col("run_time").alias("timestamp"),
    )
    return F.to_json(F.struct(*fields, *extra_fields), _OMIT_NULLS)


def _parse_window_alert_fields() -> dict[str, Column]:
    return {
        "window_start": parse_iso_timestamp(
            _payload_field("window.start").try_cast("string")
        ),
        "window_end": parse_iso_timestamp(
            _payload_field("window.end").try_cast("string")
        ),
        "t_avg": json_number(_payload_field("t_avg")),
        "h_avg": json_number(_payload_field("h_avg")),
        "code": json_string(_payload_field("code")),
        "message": json_string(_payload_field("message")),
        "run_time": json_string(_payload_field("timestamp")),
    }


def encode_window_alerts(alerts: DataFrame, topic: Column | str) -> DataFrame:
    """Encode window alerts as JSON with random unquoted UUID keys.

    Consumers identify an alert by its window and code, not by the message key.
    """
    return alerts.select(
        *_build_message_columns(F.lit(topic), F.uuid(), _serialize_window_alert())
    )


def decode_window_alerts(messages: DataFrame) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``t_avg``, ``h_avg``, ``code``, ``message`` and ``run_time``."""
    return with_computed_columns(
        with_payload(messages, WINDOW_ALERT_PAYLOAD_SCHEMA),
        **_parse_window_alert_fields(),
    ).drop("payload")


def encode_alert_changes(changes: DataFrame, topic: str) -> DataFrame:
    """Encode window alert changes with the matched ``metric``, the ``action``, its ``batch`` and the rules' ``edition``.

    The key is a hash of the alert's identifying columns, formatted as a UUID. All changes to an alert therefore stay
    ordered within one partition, and a compacted topic retains the latest.
    """
    value = _serialize_window_alert(
        "metric", "action", F.col("batch_no").alias("batch"), "edition"
    )
    return changes.select(
        *_build_message_columns(
            F.lit(topic), _build_alert_key("metric", "code", "rule_no"), value
        )
    )


def encode_alert_corrections(corrections: DataFrame, topic: str) -> DataFrame:
    """Encode corrections like ``encode_alert_changes``, for alerts keyed only by window and code."""
    value = _serialize_window_alert("action", F.col("batch_no").alias("batch"))
    return corrections.select(
        *_build_message_columns(F.lit(topic), _build_alert_key("code"), value)
    )


def _build_alert_key(*key_columns: str) -> Column:
    window_bounds = (
        F.unix_micros(name).alias(name) for name in ("window_start", "window_end")
    )
    digest = F.sha2(F.to_json(F.struct(*window_bounds, *key_columns), _OMIT_NULLS), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def decode_alert_changes(messages: DataFrame) -> DataFrame:
    """Add the window alert columns plus ``action``, ``batch_no``, ``edition``, ``metric`` and its ``mean_value``."""
    payload_schema = f"{WINDOW_ALERT_PAYLOAD_SCHEMA}, metric variant, action variant, batch variant, edition variant"
    decoded_df = with_computed_columns(
        with_payload(messages, payload_schema),
        **_parse_window_alert_fields(),
        metric=json_string(_payload_field("metric")),
        action=json_string(_payload_field("action")),
        batch_no=json_integer(_payload_field("batch"), "bigint"),
        edition=json_integer(_payload_field("edition")),
    )
    mean = F.expr(
        "CASE metric WHEN 'temperature' THEN t_avg WHEN 'humidity' THEN h_avg END"
    )
    return decoded_df.drop("payload").withColumn("mean_value", mean)
