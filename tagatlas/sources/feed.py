"""Decoding of raw feed messages, each expected to be a single JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import is_blank, evaluate_once
from tagatlas.functions.strict_json import (
    is_json_object,
    json_number,
    json_string,
    parse_object,
)

POST_COLUMNS = ("post_id", "ts", "text", "lang", "lat", "lon")
REJECT_SCHEMA = (
    "message_id BIGINT, received_at TIMESTAMP, status STRING, payload STRING"
)

# Parsed as VARIANT to preserve each field's JSON type, so numbers are not coerced to strings.
_SCALAR_FIELDS = ("text", "id_str", "lang", "timestamp_ms")
_END_OF_YEAR_9999_MILLIS = 253_402_300_799_999


def _parse_event_time(timestamp_ms: Column) -> Column:
    digits = timestamp_ms.try_cast("string")
    millis = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("long"))
    return F.timestamp_millis(F.when(millis <= _END_OF_YEAR_9999_MILLIS, millis))


def _parse_payload(payload: Column) -> Column:
    """Parse the relevant payload fields, or return null if it is not a single JSON object.

    VARIANT does not support objects with duplicate keys. If parsing all fields at once fails,
    fall back to parsing each separately so that only the invalid fields are lost.
    """
    names = [*_SCALAR_FIELDS, "coordinates", "limit"]
    parsed = parse_object(payload, ", ".join(f"`{name}` VARIANT" for name in names))

    def parse_field(name: str, data_type: str = "VARIANT") -> Column:
        return parse_object(payload, f"`{name}` {data_type}")[name]

    fallback = F.struct(
        *(parse_field(name).alias(name) for name in _SCALAR_FIELDS),
        F.to_variant_object(
            parse_field("coordinates", "STRUCT<coordinates: VARIANT>")
        ).alias(names[-2]),
        F.to_variant_object(parse_field("limit", "STRUCT<track: STRING>")).alias(
            names[-1]
        ),
    )
    return F.coalesce(
        parsed, F.when(parse_object(payload, "text STRING").isNotNull(), fallback)
    )


def decode_feed(messages: DataFrame) -> DataFrame:
    """Decode a batch or streaming DataFrame of feed messages, returning one row per message.

    ``status`` is 'blank', 'malformed', 'no_text' or 'post'. Posts populate the post columns, with
    invalid fields set to null, except that ``ts`` falls back to ``received_at``. All other
    messages retain their ``payload``, and ``limit_notice`` flags the feed's rate-limit notices.
    """
    payload = F.col("payload")
    body = F.col("body")
    text = F.col("text")
    parsed = messages.withColumn("body", evaluate_once(_parse_payload(payload)))
    is_post = text.isNotNull()
    status = (
        F.when(is_post, "post")
        .when(body.isNotNull(), "no_text")
        .when(is_blank(payload), "blank")
        .otherwise("malformed")
    )

    def get_coordinate(index: int) -> Column:
        path = f"$.coordinates[{index}]"
        return json_number(F.try_variant_get(body["coordinates"], path, "variant"))

    post_fields = {
        "post_id": json_string(body["id_str"]),
        "ts": F.coalesce(_parse_event_time(body["timestamp_ms"]), "received_at"),
        "text": text,
        "lang": json_string(body["lang"]),
        "lat": get_coordinate(1),
        "lon": get_coordinate(0),
    }
    return parsed.withColumn("text", json_string(body["text"])).select(
        "message_id",
        "received_at",
        status.alias("status"),
        *(F.when(is_post, post_fields[name]).alias(name) for name in POST_COLUMNS),
        F.when(~is_post, payload).alias("payload"),
        (~is_post & is_json_object(body["limit"])).alias("limit_notice"),
    )


def deleted_post_id() -> Column:
    """Extract the post id from a decoded deletion notice, or null for other messages."""
    notice = parse_object(
        F.col("payload"), "delete STRUCT<status: STRUCT<id_str: VARIANT>>"
    )
    return F.when(
        F.col("status") == "no_text", json_string(notice["delete"]["status"]["id_str"])
    )


def select_posts(decoded: DataFrame) -> DataFrame:
    """Filter decoded messages to posts."""
    return decoded.filter(F.col("status") == "post").drop(
        "status", "payload", "limit_notice"
    )


def select_rejects(decoded: DataFrame) -> DataFrame:
    """Return non-post messages with their payload and rejection reason."""
    rejects = decoded.filter(F.col("status") != "post")
    return rejects.select("message_id", "received_at", "status", "payload")
