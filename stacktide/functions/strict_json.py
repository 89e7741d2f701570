"""Type-checked access to untrusted JSON.

`from_json` coerces numbers to strings and can't distinguish a missing key from a null value. Variants
preserve both distinctions. The `as_*` functions return null on a type mismatch.

Some valid documents can't be parsed as a variant: deeply nested or very large ones, and those with
an oversized number or a duplicate key. These are first pruned to the keys and nesting levels that the
caller reads. For duplicate keys the last value is used, regardless of the session configuration.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    json_array_length,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from stacktide.functions.binding import let

WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)(?:\.0+)?\s*\z"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Spark's variant functions are recursive, and a few hundred levels overflow an executor's stack.
MAX_DEPTH = 100
PARSER_MAX_DEPTH = 1000
PARSER_MAX_DIGITS = 1000

# Enable strict parsing and lift the limits of `from_json`, which is not recursive.
PRUNING_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
UP_TO_BRACKET = rf'(?:[^"\[\]{{}}]++|{JSON_STRING})*+[\[\]{{}}]?'
TRUNCATION_DEPTH = PARSER_MAX_DEPTH - 10
SCAN_STATE_SCHEMA = "struct<depth: int, start: int, end: int, kept: string>"
# Prefixed to every JSON string, so strings can still be identified after all values are read as text.
STRING_MARKER = "s"


def parse_array(text: Column, keys: Iterable[str]) -> Column:
    """Parse `text` as an array of variants. Return null unless it is exactly one complete JSON array.

    `keys` lists the keys that will be read from its elements.
    """
    marked_json = _mark_strings(text)
    elements = let(
        marked_json, lambda value: _parse_elements(when(value.startswith("["), value))
    )
    pruned = transform(elements, lambda element: _prune_to_variant(element, "{[", keys))
    return coalesce(_parse(text, "", "array<variant>"), pruned)


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse `text` and apply `as_object`. Return null unless it is exactly one complete JSON object."""
    pruned = _prune_to_variant(_mark_strings(text), "{[", keys)
    return coalesce(
        _parse(text, "", _build_struct_schema(keys)), as_object(pruned, keys)
    )


def parse_member(text: Column, key: str, item_keys: Iterable[str] = ()) -> Column:
    """Parse `text` and apply `get_member`. Return null unless it is exactly one complete JSON object.

    If the member is an array of objects, `item_keys` lists the keys that will be read from them.
    """
    pruned = _prune_to_variant(
        _mark_strings(text), "{[{[" if item_keys else "{[", [key, *item_keys]
    )
    return coalesce(_parse(text, f".{key}", "variant"), get_member(pruned, key))


def as_array(value: Column) -> Column:
    """Return the elements of an array as variants."""
    return try_variant_get(value, "$", "array<variant>")


def as_object(value: Column, keys: Iterable[str]) -> Column:
    """Extract `keys` from an object as a struct of variants. Missing keys become null fields."""
    return try_variant_get(value, "$", _build_struct_schema(keys))


def get_member(value: Column, key: str) -> Column:
    """Return an object's value for `key` as a variant."""
    return try_variant_get(value, f"$.{key}", "variant")


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_absent_or_null(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    return when(is_string(value), as_text(value))


def as_string_list(value: Column) -> Column:
    """Return the array if it is empty or contains only strings, otherwise null."""
    strings = try_variant_get(value, "$", "array<string>")
    has_valid_type = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(has_valid_type & forall(strings, isnotnull), strings)


def as_whole_number(value: Column, sql_type: str) -> Column:
    """Cast an integer written as `12`, `12.0` or `"12"` to `sql_type`. Return null on overflow."""
    variant_type = schema_of_variant(value)
    number = try_variant_get(value, "$", sql_type)
    return (
        when(variant_type == "BIGINT", number)
        .when(
            variant_type == "DOUBLE",
            when(try_variant_get(value, "$", "double") == number, number),
        )
        .otherwise(regexp_extract(as_text(value), WHOLE_NUMBER, 1).try_cast(sql_type))
    )


def as_decimal_number(value: Column) -> Column:
    """Cast a number, or a string containing only a decimal number, to double."""
    return regexp_extract(as_text(value), DECIMAL_NUMBER, 0).try_cast("double")


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other non-null values as JSON."""
    return try_variant_get(value, "$", "string")


def _build_struct_schema(keys: Iterable[str]) -> str:
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    return f"struct<{fields}>"


def _parse(text: Column, path: str, sql_type: str) -> Column:
    """Extract the value at `path` from a complete JSON document.

    Spark stops parsing after the first value and would accept `{} and so on`. To reject trailing
    content, wrap the text in an array with its hash as a sentinel, which must be the second element.
    """

    def extract_if_complete(array: Column) -> Column:
        has_sentinel = try_variant_get(array, "$[1]", "string") == _sentinel(text)
        return when(has_sentinel, try_variant_get(array, f"$[0]{path}", sql_type))

    return let(
        when(_is_within_max_depth(text), try_parse_json(_wrap_with_sentinel(text))),
        extract_if_complete,
    )


def _sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(","), _sentinel(text), lit("]"))


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with `STRING_MARKER`. Return null unless `text` is a complete document."""
    values = _parse_elements(
        regexp_replace(
            let(_wrap_with_sentinel(text), _truncate_nesting),
            JSON_STRING,
            f'"{STRING_MARKER}$1',
        )
    )
    return let(
        values,
        lambda elements: when(get(elements, 1) == _sentinel(text), get(elements, 0)),
    )


def _truncate_nesting(text: Column) -> Column:
    """Empty the arrays and objects at `TRUNCATION_DEPTH` in a single pass over the brackets in `text`."""

    def scan(state: Column, segment: Column) -> Column:
        end = state["end"] + length(segment)
        bracket = right(segment, lit(1))
        depth = (
            state["depth"]
            + bracket.isin("[", "{").cast("int")
            - bracket.isin("]", "}").cast("int")
        )
        was_truncating = state["depth"] >= TRUNCATION_DEPTH
        appended = concat(
            state["kept"], substr(text, state["start"], end - state["start"] + 1)
        )
        output = when(
            ~was_truncating & (depth == TRUNCATION_DEPTH), appended
        ).otherwise(state["kept"])
        return struct(
            depth, when(was_truncating, end).otherwise(state["start"]), end, output
        ).cast(SCAN_STATE_SCHEMA)

    return aggregate(
        regexp_extract_all(text, lit(UP_TO_BRACKET), 0),
        expr("(0, 1, 0, '')").cast(SCAN_STATE_SCHEMA),
        scan,
        lambda state: concat(state["kept"], substr(text, state["start"])),
    )


def _parse_elements(array: Column) -> Column:
    return from_json(array, "array<string>", PRUNING_OPTIONS)


def _prune_to_variant(marked_json: Column, levels: str, keys: Iterable[str]) -> Column:
    """Convert JSON from `_mark_strings` to a variant, keeping only `keys` in its objects.

    `levels` holds the expected opening bracket at each depth. Any other array or object is
    emptied, so it still fails the caller's type check.
    """
    key_names = split(lit(" ".join(dict.fromkeys(keys))), " ")

    def prune(value: Column, levels: str) -> Column:
        def format_member(name: Column, entries: Column) -> Column:
            matches = F.filter(
                entries, lambda entry: entry["key"] == concat(lit(STRING_MARKER), name)
            )
            last_match = F.slice(matches["value"], -1, 1)
            return transform(
                last_match,
                lambda x: format_string('"%s":%s', name, prune(x, levels[1:])),
            )

        contents = {"[": lit(""), "{": lit("")}
        if levels.startswith("["):
            contents["["] = array_join(
                transform(_parse_elements(value), lambda x: prune(x, levels[1:])), ","
            )
        elif levels:
            entries = map_entries(
                from_json(value, "map<string, string>", PRUNING_OPTIONS)
            )
            members = let(
                entries,
                lambda items: transform(
                    key_names, lambda name: format_member(name, items)
                ),
            )
            contents["{"] = array_join(flatten(members), ",")
        quoted = btrim(to_json(F.array(substr(value, lit(2)))), lit("[]"))
        scalar = when(length(value) < PARSER_MAX_DIGITS, value).otherwise(
            value.try_cast("double").cast("string")
        )
        return (
            when(value.startswith(STRING_MARKER), quoted)
            .when(value.startswith("["), format_string("[%s]", contents["["]))
            .when(value.startswith("{"), format_string("{%s}", contents["{"]))
            .otherwise(
                coalesce(replace(scalar, lit("Infinity"), lit("1e999")), lit("null"))
            )
        )

    return let(marked_json, lambda value: from_json(prune(value, levels), "variant"))


def _is_within_max_depth(text: Column) -> Column:
    """Check whether the nesting depth of `text` is at most `MAX_DEPTH`.

    Most documents have too few brackets to exceed it. The rest are wrapped in enough extra brackets
    that anything deeper hits the depth limit of a non-recursive parser.
    """
    has_few_arrays, has_few_objects = [
        substring_index(text, bracket, MAX_DEPTH // 2) == text for bracket in "[{"
    ]
    padding = PARSER_MAX_DEPTH - MAX_DEPTH
    padded = concat(lit("[" * padding), text, lit("]" * padding))
    return (has_few_arrays & has_few_objects) | json_array_length(padded).isNotNull()
