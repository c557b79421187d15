"""Extract fields from an observation item's JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raincheck.functions.json import STRICT_JSON_OPTIONS, is_json, quote_numbers

# The provider's standard item layout: these six fields in this order, with no escape sequences.
_FAST_PATH_PATTERN = (
    r'\A\{"baseDate": ?+"[0-9]*+", ?+"baseTime": ?+"[0-9]*+", ?+"category": ?+"\w*+",'
    r' ?+"nx": ?+[1-9][0-9]*+, ?+"ny": ?+[1-9][0-9]*+, ?+"obsrValue": ?+"[-.0-9]*+"\}\z'
)
# Which quotation mark (1-based) closes each string field's value in that layout.
_CLOSING_QUOTE_INDEX = {"baseDate": 4, "baseTime": 8, "category": 12, "obsrValue": 20}


def parse_item_fields(text: Column, *names: str) -> Column:
    """Return a struct of the named fields' raw values, or null if not a strict JSON object.

    Item parsing dominates ingest and load time. Text matching the standard layout is known to be
    valid, so a fast path extracts its values as substrings. Other text falls back to `from_json`.
    """

    def extract_field(name: str) -> Column:
        prefix = F.substring_index(text, '"', _CLOSING_QUOTE_INDEX[name])
        return F.substring_index(prefix, '"', -1).alias(name)

    schema = ", ".join(f"{name} STRING" for name in names)
    parsed = F.from_json(quote_numbers(text), schema, STRICT_JSON_OPTIONS)
    return F.when(
        text.rlike(_FAST_PATH_PATTERN), F.struct(*map(extract_field, names))
    ).when(is_json(text), parsed)
