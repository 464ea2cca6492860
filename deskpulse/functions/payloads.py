"""Parsers for the JSON and dict strings embedded in export columns.

Parsers return null on invalid input instead of raising. Use ``is_malformed_json`` to diagnose nulls.
"""

from deskpulse.functions.sql import first_match, literal

_STANDARD_JSON = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'error')"
)
_IS_VALID_JSON = "(doc.closed AND doc.error IS NULL AND size(doc.items) = 1) IS TRUE"

_JSON_NULL = literal(r"^[ \t\r\n]*null[ \t\r\n]*\z")
_PERSON_FAST_PATH_PATTERN = literal(r'^\{"type": "\w*+", "id": "\w*+"\}\z')
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\s*\z"


def _parse_with_envelope(text: str, value_type: str) -> str:
    """Parse text inside a JSON envelope, returning a one-element array for a SQL lambda to inspect.

    On its own, ``from_json`` ignores trailing content and returns partial results after a syntax
    error. In either case, the envelope fails to parse to completion with exactly one item.

    An unmatched ``]`` could close the envelope early, so text containing ``]`` must also parse without
    the enclosing array. The first unmatched closing delimiter always fails one of the two parses.
    """
    object_envelope = f"""concat('{{"item":', {text}, ',"closed":true}}')"""
    parsed_object = f"from_json({object_envelope}, 'closed BOOLEAN, error STRING', {_STANDARD_JSON})"
    is_safe_to_wrap = f"NOT contains({text}, ']') OR {parsed_object} = named_struct('closed', true, 'error', string(NULL))"
    array_envelope = f"""IF({is_safe_to_wrap}, concat('{{"items":[', {text}, '],"closed":true}}'), NULL)"""
    schema = f"items ARRAY<{value_type}>, closed BOOLEAN, error STRING"
    return f"array(from_json({array_envelope}, '{schema}', {_STANDARD_JSON}))"


def json_value(text: str, value_type: str) -> str:
    """Parse standard JSON as ``value_type``; null if it is malformed or does not match the schema."""
    return f"transform({_parse_with_envelope(text, value_type)}, doc -> IF({_IS_VALID_JSON}, doc.items[0], NULL))[0]"


def is_malformed_json(text: str) -> str:
    """Check for non-null text that is not exactly one standard JSON value. The result is never null."""
    is_valid = (
        f"exists({_parse_with_envelope(text, 'STRING')}, doc -> {_IS_VALID_JSON})"
    )
    return f"({text} IS NOT NULL AND NOT ({text} RLIKE {_PERSON_FAST_PATH_PATTERN} OR {is_valid}))"


def is_json_null(text: str) -> str:
    """Check whether the text is the JSON literal ``null``."""
    return f"({text} RLIKE {_JSON_NULL})"


def person(text: str) -> str:
    """Parse an author or assignee as ``struct<id, type>``, with numeric ids as strings.

    Nearly all author payloads share one format, so a fast path extracts their fields as substrings.
    This is several times cheaper than the JSON parser, which is the fallback for other formats.
    """
    person_id = f"""substring_index(substring_index({text}, '"', 8), '"', -1)"""
    person_type = f"""substring_index(substring_index({text}, '"', 4), '"', -1)"""
    return (
        f"CASE WHEN {text} RLIKE {_PERSON_FAST_PATH_PATTERN} THEN named_struct('id', {person_id}, 'type', {person_type}) "
        f"ELSE {json_value(text, 'STRUCT<id: STRING, type: STRING>')} END"
    )


def parse_rating(text: str) -> str:
    """Parse a rating object's ``rating``, ``remark`` and ``created_at`` fields as strings."""
    return json_value(
        text, "STRUCT<rating: STRING, remark: STRING, created_at: STRING>"
    )


def extract_teammate_id(text: str, parsed_rating: str) -> str:
    """Extract a rating's ``teammate.id``, given the result of ``parse_rating`` for the same text."""
    return (
        f"IF({parsed_rating} IS NULL, NULL, get_json_object({text}, '$.teammate.id'))"
    )


def tag_names(text: str) -> str:
    """Extract ``name`` from each element of a JSON array, in order; null for elements without one."""
    struct_names = f"{json_value(text, 'ARRAY<STRUCT<name: STRING>>')}.name"
    name_by_path = f"get_json_object({text}, concat('$[', position, '].name'))"
    fallback_names = f"transform({json_value(text, 'ARRAY<STRING>')}, (tag, position) -> {name_by_path})"
    return f"coalesce({struct_names}, {fallback_names})"


def nearest_int(text: str) -> str:
    """Parse a numeric string as an int, rounding half away from zero; null on invalid input or overflow."""
    return f"try_cast(try_cast({first_match(text, _NUMBER_PATTERN)} AS DECIMAL(18, 0)) AS INT)"


def extract_dict_text_field(text: str, key: str) -> str:
    """Extract a key's first non-empty quoted value from a dict string such as ``{'id': '7', 'type': None}``."""
    return first_match(text, rf"'{key}':\s*'([^']+)'", group=1)
