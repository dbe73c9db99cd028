"""Raw topic messages: byte decoding, JSON status and field extraction.

Messages are parsed once into a VARIANT, which keeps every field of the body
(integers above 2^53 stay exact, nesting and JSON nulls survive) without a
fixed schema.  Type checks use the variant's own type, so a number in ``text``
is not mistaken for a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_NO_TEXT = "no_text"
STATUS_MALFORMED = "malformed"

#: Variant type names that count as JSON integers.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

_END = "end of message"
_OBJECT_START = r"\A[ \t\n\r]*\{"


def decode_utf8(value: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_object(value_text: Column) -> Column:
    """The message body as a VARIANT when it is one JSON object, else null.

    The parser ignores what follows the first value, so the body is parsed as
    the first of two list items: anything after the object moves or breaks the
    second one.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value_text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(value_text.rlike(_OBJECT_START) & whole, F.try_variant_get(pair, "$[0]", "variant"))


def field_type(obj: Column, path: str) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT``, ``VOID`` for JSON null), null if absent."""
    return F.schema_of_variant(F.try_variant_get(obj, path, "variant"))


def string_field(obj: Column, path: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    return F.when(field_type(obj, path) == "STRING", F.try_variant_get(obj, path, "string"))


def integer_field(obj: Column, path: str) -> Column:
    """A field's value when it is a JSON integer that fits 64 bits, else null."""
    return F.when(field_type(obj, path).isin(*INTEGER_TYPES), F.try_variant_get(obj, path, "bigint"))


def field_path(name: str) -> str:
    """Path of a top-level field."""
    return f"$['{name}']"


def message_status(obj: Column, text_field: str = "text") -> Column:
    """'malformed' unless one JSON object; 'no_text' unless its top-level text field is a string; else 'ok'."""
    return (
        F.when(obj.isNull(), F.lit(STATUS_MALFORMED))
        .when(F.coalesce(field_type(obj, field_path(text_field)) != "STRING", F.lit(True)), F.lit(STATUS_NO_TEXT))
        .otherwise(F.lit(STATUS_OK))
    )


def with_field(obj: Column, name: str, value: Column) -> Column:
    """JSON text of object ``obj`` with top-level ``name`` set to string ``value``.

    Every other field keeps its value; an old ``name`` is replaced, so the
    result has exactly one such key.
    """
    fields = obj.try_cast("map<string,variant>")
    kept = F.map_filter(fields, lambda k, _v: k != F.lit(name))
    added = F.to_variant_object(F.struct(value.alias(name))).try_cast("map<string,variant>")
    return F.to_json(F.map_concat(kept, added))


def feed_timestamp(s: Column) -> Column:
    """Parse the feed date form ``Www Mmm dd HH:mm:ss +hhmm yyyy`` to a UTC timestamp, else null."""
    form = (
        r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
        r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
    )
    return F.when(s.rlike(form), F.try_to_timestamp(F.substr(s, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy")))
