"""Expressions that turn wire messages into post records.

A message value is a post object as JSON text, usually encoded as a JSON string
once or twice more.  Unwrapping and parsing are plain column expressions, so the
decode is a narrow projection: no shuffle, no Python, and bad input becomes
nulls instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How many JSON-string layers are peeled off at most.
MAX_STRING_LAYERS = 3

_STARTS_AS_STRING = r'^[ \t\n\r]*"'


def is_one_value(value: Column) -> Column:
    """True for text that is one complete JSON value with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def unwrap_string_layer(value: Column) -> Column:
    """Peel one JSON-string layer when the value is a valid JSON string literal.

    Anything else, including a literal cut short or followed by more text, is
    returned unchanged.
    """
    is_literal = value.rlike(_STARTS_AS_STRING) & is_one_value(value)
    return F.when(is_literal, F.coalesce(F.get_json_object(value, "$"), value)).otherwise(value)


def unwrap_payload(value: Column | str, layers: int = MAX_STRING_LAYERS) -> Column:
    """The post JSON text under up to `layers` string encodings; null stays null.

    Written as one fold over the layer count, so each layer is evaluated once per
    row instead of the expression tree growing with every layer.
    """
    v = F.col(value) if isinstance(value, str) else value
    steps = F.array(*[F.lit(i) for i in range(layers)])
    return F.aggregate(steps, v, lambda acc, _: unwrap_string_layer(acc))


def parse_object(payload: Column | str) -> Column:
    """The JSON object in the text as a variant; null for anything but one complete object."""
    p = F.col(payload) if isinstance(payload, str) else payload
    parsed = F.try_parse_json(p)
    return F.when(is_one_value(p) & F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def string_field(obj: Column, path: str) -> Column:
    """A field as text; null when it is absent or has no text form."""
    return F.try_variant_get(obj, path, "string")


def integer_field(obj: Column, path: str) -> Column:
    """A field that is written as an integer; null for any other kind of value."""
    whole = F.schema_of_variant(F.try_variant_get(obj, path, "variant")) == "BIGINT"
    return F.when(whole, F.try_variant_get(obj, path, "bigint"))


def post_fields(obj: Column) -> Column:
    """The fields that the jobs read, each on its own: an odd one is null and spoils no other."""
    return F.struct(
        integer_field(obj, "$.id").alias("id"), string_field(obj, "$.text").alias("text"),
        string_field(obj, "$.created_at").alias("created_at"), string_field(obj, "$.lang").alias("lang"),
        F.struct(string_field(obj, "$.user.screen_name").alias("screen_name"),
                 integer_field(obj, "$.user.followers_count").alias("followers_count")).alias("user"))


def is_post(obj: Column) -> Column:
    """An object is a post when its id is an integer and its text a string."""
    has_text = F.schema_of_variant(F.try_variant_get(obj, "$.text", "variant")) == "STRING"
    return F.coalesce(integer_field(obj, "$.id").isNotNull() & has_text, F.lit(False))
