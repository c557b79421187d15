"""Strict JSON parsing.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value, and
may return partial results for malformed documents. The text is therefore wrapped in an envelope
with a trailing sentinel, which is only reached if the text is exactly one JSON value.

The parser also normalizes numbers read as strings: 1.50 becomes 1.5. Numbers are quoted before
parsing to preserve their original formatting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.evaluation import with_columns_evaluated_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "__end_of_document"
_RAW_NUMBER_PREFIX = "__number_as_sent:"

# In valid JSON, a quote after a word character closes a string, which is a key if a colon
# follows. Only complete number tokens are replaced, so the text's validity is unaffected.
_KEY_SEPARATOR = r'("(?<=\w")\s*+:\s*+)'
_NUMBER = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+)"
_NO_PLAIN_INTEGER = r"(?=-0|-?+\d++[.eE])"


def quote_numbers(text: Column) -> Column:
    """Quote the numeric field values of JSON objects so they are parsed as strings."""
    return F.regexp_replace(text, _KEY_SEPARATOR + _NUMBER, '$1"$2"')


def escape_numbers(text: Column) -> Column:
    """Escape numeric field values so parsing preserves them. Reverse with `restore_numbers`."""
    return F.regexp_replace(
        text,
        _KEY_SEPARATOR + _NO_PLAIN_INTEGER + _NUMBER,
        f'$1"{_RAW_NUMBER_PREFIX}$2"',
    )


def restore_numbers(part: Column) -> Column:
    """Reverse `escape_numbers` in a parsed value or nested JSON string."""
    restored = F.regexp_replace(part, f'"?{_RAW_NUMBER_PREFIX}([^"]*+)"?', "$1")
    return F.when(part.contains(_RAW_NUMBER_PREFIX), restored).otherwise(part)


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value of any type."""
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')),
        "ARRAY<STRING>",
        STRICT_JSON_OPTIONS,
    )
    return F.get(values, 1).eqNullSafe(_END_SENTINEL)


def with_parsed_json(df: DataFrame, text: Column, schema_ddl: str) -> DataFrame:
    """Parse the JSON object in `text` into `document` using `schema_ddl`, and add two flags.

    `is_json` is true if the text is strict JSON; otherwise `document` is null. `fits` is true if
    no field conflicts with the schema. Mismatched or missing fields are null and do not affect
    other fields. Text that matches the schema is parsed only once.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')),
        f"values ARRAY<STRUCT<{schema_ddl}, {_END_SENTINEL} BOOLEAN>>, misfit STRING",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    values = F.col("_envelope.values")
    matches_schema = (
        F.col("_envelope.misfit").isNull() & F.get(values, 1)[_END_SENTINEL].isNotNull()
    )
    parsed_df = with_columns_evaluated_once(
        df.withColumn("_envelope", envelope),
        fits=matches_schema,
        is_json=matches_schema | is_json(text),
    )
    document = F.when(F.col("is_json"), F.get(values, 0))
    return parsed_df.withColumn("document", document).drop("_envelope")
