"""Strict JSON parsing that rejects malformed objects and does not coerce between JSON types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}


def parse_object(text: Column, fields: str) -> Column:
    """Parse a struct with the DDL ``fields``; return null unless the text is a single JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is parsed as the middle element of an array, between two sentinels that contain its hash. The
    sentinels are at the expected indices only if there is exactly one value between them.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items ARRAY<STRUCT<{fields}, _seal STRING>>, _damage STRING"

    def extract_payload(parsed: Column) -> Column:
        leading, payload, trailing = (
            F.get(parsed["items"], index) for index in range(3)
        )
        sentinels_match = (leading["_seal"] == digest) & (
            trailing["_seal"] == leading["_seal"]
        )
        return F.when(
            parsed["_damage"].isNull() & sentinels_match, payload.dropFields("_seal")
        )

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_payload
    )[0]


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def is_json_object(value: Column) -> Column:
    """Return whether a variant is a JSON object; false for SQL null."""
    return value.isNotNull() & F.schema_of_variant(value).startswith("OBJECT")


def is_json_absent(value: Column) -> Column:
    """Return whether a variant is SQL null or JSON null."""
    return value.isNull() | F.is_variant_null(value)
