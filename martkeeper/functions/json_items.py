"""Parse the ``items`` array of an API response, preserving document order.

An item's keys are collected from all nested objects, the last occurrence takes precedence, and nested documents
keep their key order. Spark structs, maps and variants do not preserve that order, so this step uses Python's JSON
decoder. Objects are decoded to tuples of key-value pairs, and numbers keep their source text.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Mapping
from json.encoder import encode_basestring_ascii
from json.scanner import py_make_scanner

from pyspark.sql import Column

from martkeeper.functions.python_udf import apply_parser_udf

Fields = Mapping[str, tuple[str, Callable]]


class _JsonNumber(str):
    """A JSON number stored as its source text."""


_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    _JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}
_JSON_LITERALS = {True: "true", False: "false", None: "null"}
# A timestamp is a signed 64-bit count of microseconds.
_MAX_EPOCH_SECONDS = 2**63 // 10**6


def _reject_constant(word: str):
    raise ValueError(f"{word} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def as_json(value) -> str:
    """Serialize a value to ASCII-only JSON with a space after each separator."""
    value_type = type(value)
    if value_type is str:
        return encode_basestring_ascii(value)
    if value_type is tuple:
        return (
            "{"
            + ", ".join(
                [
                    f"{encode_basestring_ascii(key)}: {as_json(child)}"
                    for key, child in value
                ]
            )
            + "}"
        )
    if value_type is list:
        return "[" + ", ".join([as_json(element) for element in value]) + "]"
    return value if value_type is _JsonNumber else _JSON_LITERALS[value]


def as_string(value) -> str | None:
    """Return the value of a JSON string, or None for any other type."""
    return _sanitize_surrogates(value) if type(value) is str else None


def as_epoch(value) -> str | None:
    """Return the value if it is a number of epoch seconds within the timestamp range, otherwise None."""
    return (
        value
        if type(value) is _JsonNumber
        and -_MAX_EPOCH_SECONDS <= float(value) < _MAX_EPOCH_SECONDS + 1
        else None
    )


def as_joined_list(value) -> str | None:
    """Join list elements with '|', skipping nulls and serializing other non-strings as JSON."""
    if type(value) is not list:
        return None
    return "|".join(
        [
            _sanitize_surrogates(item) if type(item) is str else as_json(item)
            for item in value
            if item is not None
        ]
    )


def as_type_name(value) -> str:
    return _JSON_TYPES[type(value)]


def _collect_pairs(pairs: tuple, acc: list) -> list:
    for pair in pairs:
        acc.append(pair)
        if type(pair[1]) is tuple:
            _collect_pairs(pair[1], acc)
    return acc


def _collect_typed_paths(pairs: tuple, prefix: str, acc: set) -> set:
    for key, value in pairs:
        acc.add((prefix + key, _JSON_TYPES[type(value)]))
        if type(value) is tuple:
            _collect_typed_paths(value, f"{prefix}{key}.", acc)
    return acc


def _parse_items(
    body: Column | str, convert: Callable[[list], list], row_type: str
) -> Column:
    """Apply ``convert`` to the ``items`` array. Return null unless the body is a valid JSON object containing one."""

    def decode_items(text: str, use_python_scanner: bool = False) -> list | None:
        decoder = json.JSONDecoder(
            object_pairs_hook=tuple,
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=_reject_constant,
        )
        if use_python_scanner:
            decoder.scan_once = py_make_scanner(decoder)
        try:
            response = decoder.decode(text)
        except ValueError:
            return None
        items = dict(response).get("items") if type(response) is tuple else None
        return convert(items) if type(items) is list else None

    def parse(text: str) -> list | None:
        try:
            return decode_items(text)
        except RecursionError:
            # Python-to-Python calls use no native stack, so the pure-Python scanner is safe at any nesting depth.
            original_limit = sys.getrecursionlimit()
            sys.setrecursionlimit(
                original_limit + 2 * (text.count("[") + text.count("{"))
            )
            try:
                return decode_items(text, use_python_scanner=True)
            finally:
                sys.setrecursionlimit(original_limit)

    return apply_parser_udf(parse, body, f"array<{row_type}>")


def _map_items(body: Column | str, convert: Callable, item_type: str) -> Column:
    return _parse_items(
        body, lambda items: [convert(item) for item in items], item_type
    )


def item_texts(body: Column | str) -> Column:
    """Return each item as a JSON string."""
    return _map_items(body, as_json, "string")


def extract_item_fields(
    body: Column | str, required: Fields, optional: Fields
) -> Column:
    """Parse each item into a struct of strings, given a key and an ``as_*`` converter per field.

    Missing keys yield null. If any ``required`` field is null, the item's JSON is included as ``faulty_text``.
    """
    fields = {**required, **optional}
    field_specs = list(fields.values())

    def extract_fields(item) -> tuple:
        flattened = dict(_collect_pairs(item, [])) if type(item) is tuple else {}
        values = [
            convert(flattened[key]) if key in flattened else None
            for key, convert in field_specs
        ]
        return *values, as_json(item) if None in values[: len(required)] else None

    return _map_items(
        body,
        extract_fields,
        f"struct<{' string, '.join(fields)} string, faulty_text string>",
    )


def item_entries(body: Column | str) -> Column:
    """Return each item's distinct keys, with the last value and occurrence count of each key."""

    def build_entries(item) -> list | None:
        if type(item) is not tuple:
            return None
        pairs, occurrences = _collect_pairs(item, []), {}
        for key, _ in pairs:
            occurrences[key] = occurrences.get(key, 0) + 1
        return [
            (_sanitize_surrogates(key), as_json(value), occurrences[key])
            for key, value in dict(pairs).items()
        ]

    return _map_items(
        body,
        build_entries,
        "array<struct<field string, value_json string, occurrences int>>",
    )


def count_key_paths(body: Column | str) -> Column:
    """Count items by dotted key path and JSON type. A null path represents the item itself."""

    def count_paths(items: list) -> list:
        counts = Counter()
        for item in items:
            if type(item) is tuple:
                counts.update(_collect_typed_paths(item, "", {(None, "object")}))
        return [
            (path and _sanitize_surrogates(path), json_type, count)
            for (path, json_type), count in counts.items()
        ]

    return _parse_items(
        body, count_paths, "struct<path string, json_type string, item_count int>"
    )
