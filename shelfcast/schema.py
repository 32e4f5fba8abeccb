"""Schemas, column names and domain constants for the retail tables."""

import re
from collections.abc import Mapping

from shelfcast.runtime.scratch import quoted

ROW_ID = "row_id"
LINE_KEY = "line_key"
SOURCE = "source"
SALES = "item_outlet_sales"
TRAIN = "train"
TEST = "test"

ROW_KEY = (SOURCE, ROW_ID)
PAIR_KEY = ("item_identifier", "outlet_identifier")

ATTRIBUTE_SCHEMA = {
    "item_identifier": "string",
    "item_weight": "double",
    "item_fat_content": "string",
    "item_visibility": "double",
    "item_type": "string",
    "item_mrp": "double",
    "outlet_identifier": "string",
    "outlet_establishment_year": "bigint",
    "outlet_size": "string",
    "outlet_location_type": "string",
    "outlet_type": "string",
}
LABELLED_SCHEMA = {**ATTRIBUTE_SCHEMA, SALES: "double"}
REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    **ATTRIBUTE_SCHEMA,
}
REPORT_SCHEMA = {
    "report_id": "bigint",
    "reported_at": "timestamp_ntz",
    **LABELLED_SCHEMA,
}

# Alternative spellings of fat content, and encodings for fat content and item identifier prefix.
FAT_ALIASES = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}
FAT_CODES = {"Low Fat": 0, "Regular": 1}
CATEGORY_CODES = {"FD": 0, "DR": 1, "NC": 2}

# Reference year for outlet ages, and the edges of the age bands.
AS_OF_YEAR = 2013
AGE_EDGES = (0, 10, 20, 30)

# Fallback for imputing outlet size when no comparable outlet has one.
DEFAULT_SIZE = "Medium"

# The header of a predictions export.
PREDICTION_HEADER = ("Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    names = (
        name if re.fullmatch(r"[A-Za-z_]+", name) else quoted(name) for name in schema
    )
    return ", ".join(f"{name} {dtype}" for name, dtype in zip(names, schema.values()))
