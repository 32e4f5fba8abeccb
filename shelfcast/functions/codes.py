"""Identifier parsing, alias normalization and code lookups.

String matching is always exact, including case and whitespace.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: Any, data_type: str | DataType) -> Column:
    """Convert a nested list or dict to a ``data_type`` column that Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_codes(
    column: Column, codes: Mapping[str, Any], value_type: str = "int"
) -> Column:
    """Look up each value in a small mapping, returning null for unmapped values."""
    return F.try_element_at(
        nested_literal(dict(codes), f"map<string, {value_type}>"), column
    )


def canonicalize(column: Column, aliases: Mapping[str, str]) -> Column:
    """Replace exact alias matches with their canonical form, leaving other values unchanged."""
    return F.coalesce(map_codes(column, aliases, "string"), column)


def id_prefix(column: Column, length: int = 2) -> Column:
    """Return up to the first ``length`` characters of an identifier."""
    return F.substring(column, 1, length)


def id_char(column: Column, position: int = 3) -> Column:
    """Return the character at the 1-based ``position``, or null if the identifier is too short."""
    return F.nullif(F.substring(column, position, 1), F.lit(""))
