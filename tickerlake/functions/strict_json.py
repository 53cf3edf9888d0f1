"""Strict JSON parsing, so that a corrupt file never yields partial results.

Parsing one nesting level at a time returns every value as a string, which makes a string containing
JSON indistinguishable from an object. To avoid this, the input is first *tagged*: every string,
including keys, is prefixed with ``s``. The first character of a tagged value identifies its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    sha1,
    size,
    substr,
    transform_keys,
    when,
)

from tickerlake.functions.binding import let

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
_TYPES_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    "s": "string",
    "t": "boolean",
    "f": "boolean",
}


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one valid JSON value of type ``data_type``, or return null.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text as the
    first of two object members makes trailing content a syntax error. Both keys are the text's own
    hash, which it cannot contain, so the input cannot close or reopen the wrapper object.
    """

    def parse(text_hash: Column) -> Column:
        wrapped = concat(
            lit('{"frame": {"'),
            text_hash,
            lit('": '),
            text,
            lit(', "'),
            text_hash,
            lit('": null}}'),
        )

        def unwrap(parsed: Column) -> Column:
            is_valid = parsed["rejected"].isNull() & (
                map_keys(parsed["frame"]) == array(text_hash, text_hash)
            )
            return when(is_valid, map_values(parsed["frame"])[0])

        schema = f"frame map<string, {data_type}>, rejected string"
        return let(from_json(wrapped, schema, _OPTIONS), unwrap)

    return let(sha1(text), parse)


def object_members(text: Column) -> Column:
    """Parse a JSON object into a map of strings, or null if it is not a valid object."""
    return parse_strict(text, "map<string, string>")


def array_elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings, or null if it is not a valid array."""
    return parse_strict(text, "array<string>")


def tagged_members(text: Column) -> Column:
    """Parse a JSON object into a map of tagged values, or null if it is not a valid object."""
    return let(object_members(_tag_strings(text)), _untag_keys)


def tagged_elements(text: Column) -> Column:
    """Parse a JSON array into an array of tagged values, or null if it is not a valid array."""
    return array_elements(_tag_strings(text))


def parse_tagged_object(tagged: Column) -> Column:
    """Parse a tagged value into a map of tagged values, or null if it is not an object."""
    members = from_json(when(tagged.startswith("{"), tagged), "map<string, string>")
    return let(members, _untag_keys)


def decode_object(tagged: Column, schema: str) -> Column:
    """Parse a tagged value into a struct. Non-objects yield all-null fields; null stays null."""
    untagged = regexp_replace(tagged, f'"s{_REST_OF_STRING}', '"$1')
    return from_json(
        when(tagged.startswith("{"), untagged).when(tagged.isNotNull(), "{}"), schema
    )


def json_type(tagged: Column) -> Column:
    """Return a tagged value's JSON type: object, array, string, boolean, null or number."""
    type_expr = when(tagged.isNull(), "null")
    for prefix, type_name in _TYPES_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(tagged.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def deduplicate_map_keys(map_column: Column) -> Column:
    """Keep the last value for each map key, since ``from_json`` preserves duplicate JSON keys."""
    keys = map_keys(map_column)
    unique_entries = let(
        reverse(keys),
        lambda reversed_keys: F.filter(
            reverse(map_entries(map_column)),
            lambda entry, index: array_position(reversed_keys, entry["key"])
            == index + 1,
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(unique_entries)).otherwise(map_column)


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, f'"{_REST_OF_STRING}', '"s$1')


def _untag_keys(members: Column) -> Column:
    return transform_keys(
        deduplicate_map_keys(members), lambda key, _: substr(key, lit(2))
    )
