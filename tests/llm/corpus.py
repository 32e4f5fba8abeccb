"""Helpers for building small document DataFrames. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count fingerprint component_id start length spans score n_tokens words anchors rank row "
    "block epoch position group parcel part seq _range _salt"
).split()


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(df):
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: F.lit("x")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in existing_columns
        }
    )


def make_edge_case_rows():
    """Return rows with null, empty and long text, unusual characters, duplicates and extreme ids."""
    return [
        (-(2**63), generate_text(1, 40)),
        (-3, None),
        (0, ""),
        (1, " \t\n\x0b\x0c\r "),
        (2, "One"),
        (3, "Two  WORDS"),
        (4, "ÉCOLE école İstanbul ΟΔΟΣ straße 日本語 🙂 x y\x1cz \x00 it's 12.5%"),
        (5, generate_text(2, 30_000)),
        (6, "x" * 20_000),
        (7, generate_text(3, 50)),
        (7, generate_text(3, 50)),
        (8, generate_text(4, 50)),
        (8, generate_text(5, 50)),
        (None, generate_text(3, 50)),
        (2**63 - 1, generate_text(1, 40)),
    ]


def index_documents_by_id(rows):
    """Map id to text, dropping null ids and deduplicating as the keyed operators do."""
    valid_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(valid_rows)
