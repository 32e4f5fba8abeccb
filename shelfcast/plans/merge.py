"""Upsert sales reports into a training table with one current labelled row per item and outlet."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.latest import latest_per_key
from shelfcast.operators.tables import null_non_finite, require_columns
from shelfcast.plans.validation import (
    REASON,
    VALID_SALES_CONDITION,
    first_failed_rule,
    passes_rules,
)
from shelfcast.runtime.scratch import quoted
from shelfcast.schema import LABELLED_SCHEMA, PAIR_KEY, ROW_ID, to_ddl
from shelfcast.sources.batch_tables import KeyedTable

_VALIDATION_RULES = {
    "identifier": "item_identifier IS NOT NULL",
    "outlet": "outlet_identifier IS NOT NULL",
    "label": VALID_SALES_CONDITION,
}

# Deduplication order: for each item-outlet pair, keep the row that sorts last by these columns.
_PRECEDENCE_COLUMNS = {
    "is_report": "boolean",
    "reported_at": "timestamp_ntz",
    "id": "bigint",
}


class TrainingTable:
    """A persisted training table. Merges are idempotent and independent of batching and order.

    Each row records its source and timestamp, so a late-arriving older report never overwrites a
    newer one. Rows missing an identifier or a valid sales value are quarantined. Additional numeric
    columns are kept if listed in ``extra_columns``, and are then required in every input.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
    ):
        self._columns = LABELLED_SCHEMA | dict.fromkeys(extra_columns, "double")
        self._names = list(map(quoted, self._columns))
        ddl = to_ddl(self._columns | _PRECEDENCE_COLUMNS)
        rows_ddl = f"{ddl}, initial boolean"
        quarantine_ddl = f"{ddl}, {REASON} string"
        self._rows = KeyedTable(
            spark, f"{folder}/rows", rows_ddl, PAIR_KEY, _get_latest_records
        )
        self._quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            quarantine_ddl,
            ["is_report", "id"],
            DataFrame.distinct,
        )
        self._pending: list[DataFrame] | None = None

    @contextmanager
    def one_batch(self) -> Iterator[None]:
        """Buffer loads and merges and write them as one batch on exit, or discard them on error.

        The rows are deduplicated once, rather than once per input and again on read.
        """
        outer_pending, pending_dfs = self._pending, []
        self._pending = pending_dfs
        try:
            yield
        finally:
            self._pending = outer_pending
        if pending_dfs:
            self._upsert(reduce(DataFrame.unionByName, pending_dfs))

    def load_initial(self, train_df: DataFrame) -> None:
        """Load the initial labelled data, keeping the last row for each item-outlet pair."""
        df = require_columns(
            train_df, {ROW_ID: "bigint", **self._columns}, "the training table"
        )
        lineage = (
            "false AS is_report",
            "CAST(NULL AS timestamp_ntz) AS reported_at",
            "row_id AS id",
        )
        self._upsert(df.selectExpr(*self._names, *lineage))

    def merge_reports(self, reports_df: DataFrame) -> None:
        """Upsert the latest sales report per item-outlet pair, breaking ties by highest id."""
        require_columns(
            reports_df, {"report_id": "bigint", **self._columns}, "the table of reports"
        )
        lineage = (
            "true AS is_report",
            "reported_at::timestamp_ntz AS reported_at",
            "report_id AS id",
        )
        self._upsert(reports_df.selectExpr(*self._names, *lineage))

    def read(self) -> DataFrame:
        """Return the current rows with an ``origin`` column: 'kept', 'updated' or 'inserted'."""
        origin_expr = "if(is_report, if(initial, 'updated', 'inserted'), 'kept')"
        return self._rows.read().selectExpr(*self._names, f"{origin_expr} AS origin")

    def set_aside(self) -> DataFrame:
        """Return the distinct quarantined rows with their rejection reason."""
        return self._quarantine.read()

    def _upsert(self, rows: DataFrame) -> None:
        if self._pending is not None:
            self._pending.append(rows)
            return
        rejected_df = rows.withColumn(
            REASON, first_failed_rule(_VALIDATION_RULES)
        ).dropna(subset=REASON)
        self._quarantine.append(rejected_df, self._quarantine.next_batch())
        valid_df = null_non_finite(rows.where(passes_rules(_VALIDATION_RULES)))
        flagged_df = valid_df.withColumn("initial", ~F.col("is_report"))
        self._rows.append(flagged_df, self._rows.next_batch())


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, PAIR_KEY, list(_PRECEDENCE_COLUMNS), initial=F.bool_or("initial")
    )
