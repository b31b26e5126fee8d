"""Strict JSON parsing that distinguishes missing keys, nulls and empty objects.

Declare a field as ``variant`` where the distinction matters: it is SQL null only when its key is missing.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_object(text: Column | str, struct_type: str) -> Column:
    """Parse ``text`` as ``struct_type``, returning null unless it is exactly one complete JSON object.

    Spark's parsers stop after the first value, so the input is wrapped in an array between two sentinels. Both
    appear at their expected indices only if there is no trailing content. Each sentinel contains a hash of the
    input, so the input cannot spoof one. The typed parser does not distinguish syntax errors from type mismatches,
    so the few rows that fail are reparsed as a variant, where a type mismatch nulls only the affected field.
    """
    digest = F.xxhash64(text)
    sentinel = F.concat(F.lit('{"_seal":'), digest.cast("string"), F.lit("}"))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields = f"items: array<{struct_type.replace('<', '<_seal: bigint, ', 1)}>"

    def extract_payload(parsed: Column) -> Column:
        start_sentinel, payload, end_sentinel = (
            F.get(parsed["items"], index) for index in range(3)
        )
        has_valid_sentinels = (start_sentinel["_seal"] == digest) & (
            end_sentinel["_seal"] == digest
        )
        return F.when(has_valid_sentinels, payload.dropFields("_seal"))

    typed_envelope = F.from_json(
        envelope, f"struct<{fields}, unparsed: string>", _STRICT_JSON_OPTIONS
    )
    fallback = _evaluate_once(
        try_cast_variant(F.try_parse_json(envelope), f"struct<{fields}>"),
        extract_payload,
    )
    return _evaluate_once(
        typed_envelope,
        lambda parsed: F.when(
            parsed["unparsed"].isNull(), extract_payload(parsed)
        ).otherwise(fallback),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.get(F.transform(F.array(value), func), 0)


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null for a JSON null or a failed cast."""
    return F.try_variant_get(value, "$", data_type)


def extract_string(value: Column, path: str = "$") -> Column:
    """Return the string at ``path`` in a variant, or null if it is missing or a JSON null."""
    return F.try_variant_get(value, path, "string")


def is_json_null(value: Column, path: str) -> Column:
    """Check whether ``path`` exists in a variant and holds a JSON null."""
    return F.is_variant_null(F.try_variant_get(value, path, "variant"))


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_non_empty_object(value: Column) -> Column:
    """Check whether a variant is an object with at least one key. The result is never null."""
    keys_only = try_cast_variant(value, "map<string, struct<>>")
    return F.coalesce(F.size(keys_only) > 0, F.lit(False))


def to_string_array(value: Column) -> Column:
    """Convert a variant to a string array, wrapping a scalar string in a single-element array."""
    return F.coalesce(
        try_cast_variant(value, "array<string>"),
        F.when(is_json_string(value), F.array(extract_string(value))),
    )
