"""JSON column functions: classify, decode and encode message values.

All work stays in Spark's JVM-side JSON functions. A value is decoded against a
fixed schema; a value that is not a JSON object decodes to null, and a field of
the wrong type decodes to null while the other fields are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_unparsed"

# Reasons a message value is not a JSON object.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_NOT_OBJECT = "not_object"
KIND_OBJECT = "object"


_STRICT = {"allowSingleQuotes": "false"}


def _is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value.

    Spark's parser stops after the first value, so trailing text would pass. As the first
    of two array elements, the value has to end where the text does.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def value_kind(value: Column) -> Column:
    """Classify a binary message value.

    Returns "object" for a UTF-8 JSON object, otherwise the rejection reason:
    "null", "empty" (zero bytes), "malformed" (not valid UTF-8 JSON, truncated
    text included) or "not_object" (valid JSON of another kind).
    """
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(F.length(value) == 0, F.lit(REASON_EMPTY))
        .when(~F.is_valid_utf8(value), F.lit(REASON_MALFORMED))
        .when(~_is_json(text), F.lit(REASON_MALFORMED))
        .when(F.json_object_keys(text).isNotNull(), F.lit(KIND_OBJECT))
        .otherwise(F.lit(REASON_NOT_OBJECT))
    )


def decode_object(value: Column, schema: StructType) -> Column:
    """Decode a binary JSON value into a struct of ``schema``, or null.

    A clean parse of well-formed JSON is an object; only rows that Spark flags as
    imperfect (a mistyped field, or not an object at all) pay for another look that
    tells the two apart. Invalid UTF-8 and malformed JSON never decode.
    """
    text = value.cast("string")
    with_marker = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType())])
    parsed = F.from_json(text, with_marker, {"columnNameOfCorruptRecord": _CORRUPT, **_STRICT})

    def fields(found: Column) -> Column:
        clean = found.isNotNull() & found[_CORRUPT].isNull()
        is_object = F.is_valid_utf8(value) & _is_json(text) & (clean | F.json_object_keys(text).isNotNull())
        return F.when(is_object, F.struct(*[found[f.name].alias(f.name) for f in schema.fields]))

    # As an argument of a lambda function the text is parsed once, not at each use of the result.
    return F.get(F.transform(F.array(parsed), fields), F.lit(0))


def encode_object(columns: Sequence[str]) -> Column:
    """Serialise columns as one JSON object, writing nulls as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
