"""Parsing of document payloads, which are either JSON or the ``repr`` of a Python dict.

Spark parses ordinary JSON natively. It can't parse Python literals, so a UDF handles the remaining payloads
and only converts them to JSON. Payloads are parsed, never executed.

Values that JSON can't represent (tuples, sets, bytes, infinity) are encoded as lists that start with a type tag.
This keeps them distinct and prevents them from being mistaken for a string, a number or an alert.
"""

import ast
import json
import math
import re
import sys
import warnings
from contextlib import suppress
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    pandas_udf,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# String literals that use only escapes common to Python and JSON, and the tokens allowed between them.
_PLAIN_STRING = re.compile(
    r"""('(?:[^'\\]++|\\[\\bfnrt])*+'|"(?:[^"\\]++|\\[\\bfnrt])*+")"""
)
_PLAIN_SYNTAX = re.compile(r"(?:[-+0-9.e,: {}\[\]\0]++|None|True|False)*+")

# Type tags start with a reserved Unicode noncharacter.
_TYPE_TAG_PREFIX = chr(0xFDD0)
_STRING_OR_HUGE_NUMBER = re.compile(
    r'"(?:[^"\\]++|\\.)*+"|(-?[0-9.]+e\+[0-9]+|-?Infinity)'
)
# Very large, very small or high-precision numbers have equivalent notations that Spark would treat as different.
_UNUSUAL_NUMBER = r"[:,\[]\s*+-?(?:[0-9.]{17}|[0-9.]++[eE]|0\.0000)"


def _reject_non_literal(what: str) -> None:
    raise ValueError(f"{what} is not a literal")


def _as_json_value(value: Any) -> Any:
    if value is None or isinstance(value, str | int | float):
        return value
    if isinstance(value, dict):
        return {str(key): _as_json_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_as_json_value(item) for item in value]
    if isinstance(value, tuple | set):
        normalized_items = (
            int(item) if isinstance(item, float) and item.is_integer() else item
            for item in value
        )
        members = [_as_json_value(item) for item in normalized_items]
    else:
        members = [repr(value)]
    return [
        _TYPE_TAG_PREFIX + type(value).__name__,
        *(sorted(members, key=json.dumps) if isinstance(value, set) else members),
    ]


def _expand_large_float(token: re.Match) -> str:
    """Format a large float in fixed-point notation so it matches the equal integer but never parses as a BIGINT."""
    if not token[1]:
        return token[0]
    if math.isinf(number := float(token[1])):
        return json.dumps([_TYPE_TAG_PREFIX + "float", repr(number)])
    return f"{number:.1f}" if abs(number) <= 2**63 else f"{number:.0f}"


def read_json(text: str) -> Any:
    """Parse strict JSON, rejecting the NaN and Infinity constants."""
    return json.loads(text, parse_constant=_reject_non_literal)


def read_literal(text: str) -> Any:
    """Parse any Python literal into a JSON-serializable value."""
    tree = ast.parse(text.strip(), mode="eval")
    # literal_eval rejects all calls except set(), so check for them explicitly.
    if "(" in text and any(isinstance(node, ast.Call) for node in ast.walk(tree)):
        _reject_non_literal("a call")
    return _as_json_value(ast.literal_eval(tree))


def read_plain_literal(text: str) -> Any:
    """Parse a Python literal that differs from JSON only in quotes and keywords (fast path for ``read_literal``)."""
    parts = _PLAIN_STRING.split(text)
    unquoted_text = "\0".join(parts[::2])
    if "\0" in text or not _PLAIN_SYNTAX.fullmatch(unquoted_text):
        raise ValueError("not a plain literal")
    parts[::2] = unquoted_text.replace("None", "null").lower().split("\0")
    parts[1::2] = [
        '"' + string[1:-1].replace('"', '\\"') + '"' for string in parts[1::2]
    ]
    return read_json("".join(parts))


def to_json_text(payload: str) -> str | None:
    """Convert a payload to JSON. Return None unless the entire text is a single JSON value or Python literal."""
    for parser in (read_json, read_plain_literal, read_literal):
        with suppress(
            ValueError,
            TypeError,
            SyntaxError,
            OverflowError,
            RecursionError,
            MemoryError,
        ):
            text = json.dumps(parser(payload))
            return (
                _STRING_OR_HUGE_NUMBER.sub(_expand_large_float, text)
                if "e+" in text or "Infinity" in text
                else text
            )
    return None


def _to_json_texts(payloads: pd.Series) -> pd.Series:
    # Convert each distinct payload once: a vendor's users share the same payload, so most rows are duplicates.
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        json_by_payload = {
            payload: to_json_text(payload) for payload in set(payloads.dropna())
        }
    return pd.Series(
        [json_by_payload.get(payload) for payload in payloads], dtype=object
    )


def try_parse_json_object(payload: Column) -> Column:
    """Parse the payload as a variant if it is an ordinary JSON object; otherwise return null."""
    # Spark's parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = xxhash64(payload)
    parsed_pair = try_parse_json(
        concat(lit("["), payload, lit(","), sentinel.cast("string"), lit("]"))
    )

    def extract_valid_body(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        )

    is_plain_json = payload.rlike(r'\A\s*+\{\s*+"') & ~payload.rlike(_UNUSUAL_NUMBER)
    return when(is_plain_json, transform(array(parsed_pair), extract_valid_body)[0])


def with_parsed_body(documents_df: DataFrame) -> DataFrame:
    """Add a ``body`` column with ``payload`` parsed as a variant, or null if it can't be parsed."""
    # Marked non-deterministic only so that the optimizer doesn't duplicate the UDF call inside filters.
    to_json_udf = pandas_udf(_to_json_texts, StringType()).asNondeterministic()
    fallback_json = to_json_udf(when(col("body").isNull(), col("payload")))
    parsed_df = documents_df.withColumn("body", try_parse_json_object(col("payload")))
    return parsed_df.withColumn("body", coalesce("body", try_parse_json(fallback_json)))
