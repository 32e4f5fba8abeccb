"""Flag rows that would break preprocessing or training, each with a rejection reason."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.tables import require_columns, union_sources
from shelfcast.runtime.scratch import quoted
from shelfcast.schema import (
    AGE_EDGES,
    AS_OF_YEAR,
    ATTRIBUTE_SCHEMA,
    CATEGORY_CODES,
    FAT_ALIASES,
    FAT_CODES,
    LABELLED_SCHEMA,
    LINE_KEY,
    ROW_ID,
    SALES,
    SOURCE,
    TRAIN,
)

REASON = "reason"

# Row-level rules, in evaluation order. NaN sorts above infinity, so it fails the upper bounds too.
ATTRIBUTE_RULES = {
    "identifier": (
        f"length(item_identifier) >= 3 AND left(item_identifier, 2) IN {tuple(CATEGORY_CODES)}"
    ),
    "fat": f"item_fat_content IN {(*FAT_CODES, *FAT_ALIASES)}",
    "type": "item_type IS NOT NULL AND outlet_type IS NOT NULL",
    "visibility": "item_visibility >= 0 AND item_visibility < double('inf')",
    "price": "item_mrp > -1 AND item_mrp < double('inf')",
    "year": (
        f"outlet_establishment_year >= {AS_OF_YEAR - AGE_EDGES[-1]}"
        f" AND outlet_establishment_year < {AS_OF_YEAR - AGE_EDGES[0]}"
    ),
}
VALID_SALES_CONDITION = f"{SALES} > -1 AND {SALES} < double('inf')"
ROW_RULES = {
    **ATTRIBUTE_RULES,
    "label": f"{SOURCE} <> '{TRAIN}' OR ({VALID_SALES_CONDITION})",
}


def build_extra_column_rules(extra_columns: Sequence[str]) -> dict[str, str]:
    """Build the rule that user-supplied feature columns must be finite. It is checked first."""
    all_finite = " AND ".join(
        f"abs({quoted(name)}) < double('inf')" for name in extra_columns
    )
    return {"extra": all_finite} if extra_columns else {}


def union_inputs(
    train_df: DataFrame, test_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Check that both inputs have the required columns and types, then union them."""
    key_schema = dict.fromkeys(
        [ROW_ID, *{LINE_KEY}.intersection(train_df.columns, test_df.columns)], "bigint"
    )
    extra_schema = dict.fromkeys(extra_columns, "double")
    return union_sources(
        require_columns(
            train_df, key_schema | LABELLED_SCHEMA | extra_schema, "the training table"
        ),
        require_columns(
            test_df, key_schema | ATTRIBUTE_SCHEMA | extra_schema, "the scoring table"
        ),
        SALES,
    )


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of a row's first failed rule, or null. A rule that evaluates to null fails."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return F.expr(f"CASE {cases} END")


def passes_rules(rules: Mapping[str, str]) -> Column:
    """Return a filter for rows that pass every rule, in a form that allows predicate pushdown."""
    return F.expr(" AND ".join(f"({rule})" for rule in rules.values()))


@dataclass(frozen=True)
class ValidationResult:
    """The unioned input rows, unchanged, plus a ``reason`` column that is null for valid rows."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows that pass every rule."""
        return self.rows.where(F.isnull(REASON)).drop(REASON)

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail a rule, with their rejection reason."""
        return self.rows.where(F.isnotnull(REASON))

    def summary(self) -> DataFrame:
        """Count rows and sum sales by source and ``verdict`` (a rejection reason or 'accepted')."""
        verdict = F.coalesce(REASON, F.lit("accepted")).alias("verdict")
        return self.rows.groupBy(SOURCE, verdict).agg(
            F.count("*").alias("row_count"),
            F.sum(finite(F.col(SALES))).alias("sales_total"),
        )

    def quarantine(self, path: str) -> None:
        """Write the rejected rows to Parquet, overwriting any previous output."""
        self.rejected.write.parquet(path, mode="overwrite")


def validate_rows(train_df: DataFrame, test_df: DataFrame) -> ValidationResult:
    """Validate every row of both inputs.

    The 'weight' rule runs after the row-level rules: at least one otherwise valid row of the same
    item type must have a weight, or that type's missing weights could not be imputed.
    """
    checked_df = union_inputs(train_df, test_df).withColumn(
        REASON, first_failed_rule(ROW_RULES)
    )
    has_weight = F.bool_or(F.isnull(REASON) & finite(F.col("item_weight")).isNotNull())
    type_lookup = Lookup.aggregate(
        checked_df, ["item_type"], has_weight.alias("_weighed")
    )
    reason = F.coalesce(REASON, F.when(~F.col("_weighed"), "weight"))
    return ValidationResult(
        type_lookup.attach(checked_df).withColumn(REASON, reason).drop("_weighed")
    )
