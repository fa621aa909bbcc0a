"""Strict JSON field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "__seal"


def extract_integer_field(document: Column, field_name: str) -> Column:
    """Return a JSON object's top-level field if it is a 64-bit integer literal, otherwise null.

    Spark stops parsing after the first JSON value, so it accepts ``{"k": 1} junk``. To reject
    trailing content, the document is wrapped in an array that ends with a sentinel (a hash of the
    document). The document is valid only if the second parsed element holds that sentinel.
    """
    sentinel = F.xxhash64(document)
    wrapped = F.concat(
        F.lit("["), document, F.format_string(f',{{"{_SENTINEL_FIELD}":%d}}]', sentinel)
    )
    element_schema = (
        StructType().add(field_name, LongType()).add(_SENTINEL_FIELD, LongType())
    )
    parsed = F.from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)

    def extract_if_valid(values: Column) -> Column:
        return F.when(
            F.get(values, 1)[_SENTINEL_FIELD] == sentinel, F.get(values, 0)[field_name]
        )

    # Bind the parsed value to a lambda variable so the document is parsed once for both uses.
    return F.transform(F.array(parsed), extract_if_valid)[0]
