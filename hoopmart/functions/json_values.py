"""SQL expressions that extract typed values from loosely typed JSON and never fail on bad input."""

from collections.abc import Sequence
from typing import Literal

# Accepted string formats for numbers and timestamps.
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_objects(text: str) -> str:
    """Parse the JSON objects in `text` into an array of variant maps for `extract_single_object`.

    The parser stops after one value and ignores trailing content. Wrapping the text in brackets
    forces it to keep reading.
    """
    ends_with_brace = rf"{text} RLIKE r'\}}\s*\z'"
    parsed = f"from_json('[' || {text} || ']', 'array<map<string, variant>>', {_STRICT_JSON_OPTIONS})"
    return f"IF({ends_with_brace}, {parsed}, NULL)"


def extract_single_object(objects: str) -> str:
    """Return the field map if `objects` contains exactly one JSON object, otherwise null."""
    return f"IF(array_size({objects}) = 1, {objects}[0], NULL)"


def first_non_empty(fields: str, keys: Sequence[str]) -> str:
    """Return the first value among `keys` that is not missing, null or ''. Zero is not empty."""
    values = [f"{fields}['{key}']" for key in keys]
    cases = (f"WHEN try_cast({value} AS string) <> '' THEN {value}" for value in values)
    return f"CASE {' '.join(cases)} END"


def as_text(value: str) -> str:
    """Return a JSON string unchanged, or null for any other type."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def as_integer(value: str, rounding: Literal["drop", "nearest"]) -> str:
    """Cast a JSON number or plain decimal string to bigint. Any other value becomes null.

    `rounding` either truncates ("drop") or rounds half away from zero ("nearest").
    """
    text = f"string({value})"
    value_type = f"schema_of_variant({value})"
    # One decimal place is enough for either mode, and truncating there keeps long numbers exact.
    truncated = rf"regexp_extract({text}, r'[+-]?[0-9]+(\.[0-9])?', 0)"
    number = f"""CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({truncated} AS decimal(38, 18))
                      WHEN {value_type} = 'DOUBLE' THEN try_cast({value} AS decimal(38, 18)) END"""
    return f"try_cast({number if rounding == 'drop' else f'round({number})'} AS bigint)"


def as_local_time(value: str) -> str:
    """Cast a JSON string (valid date, space or 'T', time of day) to timestamp_ntz, else null."""
    text = f"string({value})"
    return f"IF({text} RLIKE r'{_DATETIME_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
