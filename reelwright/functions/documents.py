"""Strict parsing of JSON documents."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomly generated per run to avoid collisions with document content. Never appears in the output.
_SENTINEL = f"_{uuid.uuid4().hex}"

# Captures everything up to the next number outside a string, then the number if it is a complete JSON value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

# Matches any document that contains a number other than a plain integer.
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse a string containing exactly one JSON value of ``data_type``. Return null for anything else.

    ``from_json`` alone ignores trailing content and returns partial results for malformed
    documents. Wrapping the input in an envelope detects both. Input that closes the envelope
    early either adds an extra key or displaces the sentinel key.
    """
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":{"content":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
        ),
        f"parts map<string, array<{data_type}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        content = F.get(F.map_values(parsed["parts"]), 0)
        is_valid = (
            F.map_keys(parsed["parts"]) == F.lit(["content", _SENTINEL])
        ) & parsed["damage"].isNull()
        return F.when(is_valid & (F.size(content) == 1), F.get(content, 0))

    # Bind the envelope to a lambda variable so it is parsed once, although ``unwrap_envelope`` uses it four times.
    return F.get(F.transform(F.array(envelope), unwrap_envelope), 0)


def parse_json_fields(text: Column) -> Column:
    """Parse a JSON object into a map. Strings are decoded; other values stay JSON with number formatting preserved.

    Spark would reformat ``12345678.90`` as ``1.23456789E7``, so numbers are parsed as sentinel-tagged strings.
    """
    tagged = parse_strict_json(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}<$2>"'),
        "map<string,string>",
    )
    restored = F.transform_values(
        tagged,
        lambda _, value: F.regexp_replace(value, f'"?{_SENTINEL}<([^>]+)>"?', "$1"),
    )
    return F.when(text.rlike(_REFORMATTABLE_NUMBER_PATTERN), restored).otherwise(
        parse_strict_json(text, "map<string,string>")
    )
