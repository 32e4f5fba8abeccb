"""Feature engineering job: clean, encode and scale the raw training and scoring tables."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.draws import SEED
from shelfcast.functions.numeric import finite, log_transform
from shelfcast.operators.encoding import OneHot
from shelfcast.operators.scaling import Scale
from shelfcast.operators.tables import split_by_source
from shelfcast.plans.preparation import (
    LABEL_ENCODED_COLUMNS,
    ONE_HOT_COLUMNS,
    JITTER,
    NUMERIC_FEATURES,
    ONE_HOT_INDICES,
    SCALED_FEATURES,
    FeatureStats,
    VisibilityJitter,
    Preparation,
    ImputationStats,
)
from shelfcast.plans.statistics import Summaries
from shelfcast.plans.validation import (
    REASON,
    ROW_RULES,
    ValidationResult,
    build_extra_column_rules,
    first_failed_rule,
    passes_rules,
    union_inputs,
)
from shelfcast.runtime import files
from shelfcast.runtime.scratch import (
    quoted,
    new_scratch_path,
    ensure_min_partitions,
    materialize_at,
)
from shelfcast.runtime.session import run_in_parallel
from shelfcast.runtime.versions import add_version, get_current_version
from shelfcast.schema import (
    LABELLED_SCHEMA,
    LINE_KEY,
    PAIR_KEY,
    ROW_KEY,
    SALES,
    SOURCE,
    TEST,
    TRAIN,
)

log = logging.getLogger(__name__)

_FINITE_COUNT_SQL = "count_if(abs({}) < double('inf'))"
_RESERVED_NAMES = {
    *ROW_KEY,
    *LABELLED_SCHEMA,
    *NUMERIC_FEATURES,
    *LABEL_ENCODED_COLUMNS,
}
_RESERVED_NAMES |= {LINE_KEY, JITTER, ONE_HOT_INDICES, REASON, "features", "label"}


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings.

    ``jitter`` is the standard deviation of the noise on imputed visibility values; 0 disables it.
    ``extra_columns`` lists additional numeric input columns to use as unscaled features. Rows with
    a null or non-finite value in any of them are quarantined.
    """

    jitter: float = 0.01
    log_target: bool = True
    seed: int = SEED
    extra_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in self.extra_columns:
            if name.lower() in _RESERVED_NAMES or name.startswith("_"):
                raise ValueError(
                    f"{name} cannot be an extra column, as the name is reserved"
                )


REPRODUCIBLE_SETTINGS = FeatureSettings(jitter=0.0)


class CleanedInputs:
    """Train and test inputs, validated and imputed with statistics from the valid rows of both.

    Statistics are fitted lazily, so callers compute only the ones they need.
    """

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self._stacked = union_inputs(train, test, settings.extra_columns)
        self._rules = build_extra_column_rules(settings.extra_columns) | ROW_RULES
        weight = finite(F.col("item_weight"))
        self._passed = self._stacked.where(passes_rules(self._rules)).withColumn(
            "item_weight", weight
        )
        self._noise = VisibilityJitter(settings.jitter, settings.seed)

    @cached_property
    def summaries(self) -> Summaries:
        """The input aggregates from which all statistics are derived."""
        return Summaries.of(self._passed, self._noise)

    @property
    def validation(self) -> ValidationResult:
        """Every input row with its rejection reason, if any."""
        reason = F.coalesce(
            first_failed_rule(self._rules), F.when(~F.col("_weighed"), "weight")
        )
        flagged_df = self.summaries.weights.mark_fillable(self._stacked, "_weighed")
        return ValidationResult(
            flagged_df.select(*map(quoted, self._stacked.columns), reason.alias(REASON))
        )

    @cached_property
    def repair(self) -> ImputationStats:
        """The imputation statistics used to build ``table``."""
        return self.summaries.repair()

    @cached_property
    def derivation(self) -> FeatureStats:
        """The additional feature statistics used to build ``derived``."""
        return self.summaries.derivation()

    @property
    def table(self) -> DataFrame:
        """The imputed rows, with the input columns."""
        return self._repaired(self.summaries).select(*ROW_KEY, *LABELLED_SCHEMA)

    @property
    def derived(self) -> DataFrame:
        """The imputed rows with all numeric features, unscaled."""
        tasks = [partial(self._repaired, self.summaries), lambda: self.derivation]
        imputed_df, feature_stats = run_in_parallel(self._stacked.sparkSession, tasks)
        return feature_stats.apply(imputed_df)

    def _repaired(self, summaries: Summaries) -> DataFrame:
        return self.repair.apply(
            summaries.weights.fillable(ensure_min_partitions(self._passed))
        )


@dataclass(frozen=True)
class Features:
    """The materialized, scaled train and test features, and their fitted preprocessing pipeline."""

    preparation: Preparation
    cleaned: CleanedInputs
    rows: DataFrame
    log_target: bool
    row_counts: dict[str, int]

    @property
    def table(self) -> DataFrame:
        """The feature table: one column per numeric feature, plus a one-hot indicator array."""
        indicators = self.preparation.one_hot.indicators(ONE_HOT_INDICES).alias(
            "indicators"
        )
        numeric_columns = map(quoted, self.preparation.numeric_names)
        return self.rows.select(
            *ROW_KEY, *PAIR_KEY, JITTER, *numeric_columns, indicators, "label"
        )

    def matrix(self, *passthrough_columns: str) -> DataFrame:
        """Return the model input: row keys, ``passthrough_columns``, ``features`` and ``label``."""
        features = self.preparation.features().alias("features")
        return self.rows.select(*ROW_KEY, *passthrough_columns, features, "label")

    def training(self, *passthrough_columns: str) -> DataFrame:
        """Return the labelled training rows of ``matrix``."""
        return split_by_source(self.matrix(*passthrough_columns), ["label"])[0]

    def scoring(self, *passthrough_columns: str) -> DataFrame:
        """Return the scoring rows of ``matrix``, without the label column."""
        return split_by_source(self.matrix(*passthrough_columns), ["label"])[1]

    @property
    def report(self) -> dict[str, Any]:
        """The dimensions of both matrices, the target transform and the ordered feature names."""
        names = self.preparation.feature_names
        return {
            "training_rows": self.row_counts[TRAIN],
            "scoring_rows": self.row_counts[TEST],
            "feature_count": len(names),
            "log_target": self.log_target,
            "feature_names": names,
        }

    def write(self, output_dir: str) -> None:
        """Write the training table, the scoring table, the quarantined rows and the report."""
        spark = self.rows.sparkSession
        training_df, scoring_df = split_by_source(self.table, ["label"])
        write_tasks = [
            lambda: training_df.write.parquet(
                f"{output_dir}/training", mode="overwrite"
            ),
            lambda: scoring_df.write.parquet(f"{output_dir}/scoring", mode="overwrite"),
            lambda: self.cleaned.validation.quarantine(f"{output_dir}/quarantine"),
        ]
        run_in_parallel(spark, write_tasks)
        files.write_json(spark, f"{output_dir}/report.json", self.report)


def build_features(
    train: DataFrame,
    test: DataFrame | None = None,
    settings: FeatureSettings = FeatureSettings(),
    cache_dir: str | None = None,
) -> Features:
    """Fit the preprocessing pipeline on both inputs, or on ``train`` alone, and transform them.

    The input is scanned three times: twice for statistics, and once to write the unscaled features
    as Parquet partitioned by source, so downstream steps read only the rows and columns they need.
    Raises a ``ValueError`` naming the feature if one has null or non-finite values.

    ``cache_dir`` must only be shared by calls with the same rows and settings. The first call to
    finish caches the fitted pipeline and the features there, and later calls reuse them.
    """
    spark = train.sparkSession
    cleaned = CleanedInputs(train, train.limit(0) if test is None else test, settings)
    if cache_dir is None:
        prepared = _prepare(cleaned, settings, new_scratch_path(spark, "features"))
    else:
        prepared = _load_or_prepare(spark, cleaned, settings, cache_dir)
    preparation, unscaled_df, row_counts = prepared
    label = log_transform(F.col(SALES)) if settings.log_target else F.col(SALES)
    scaled_df = preparation.scale(unscaled_df).withColumn("label", label)
    features = Features(
        preparation, cleaned, scaled_df, settings.log_target, row_counts
    )
    log.info("prepared features: %s", features.report)
    return features


class _PreparedData(NamedTuple):
    preparation: Preparation
    unscaled: DataFrame
    row_counts: dict[str, int]


def _load_or_prepare(
    spark: SparkSession,
    cleaned: CleanedInputs,
    settings: FeatureSettings,
    cache_dir: str,
) -> _PreparedData:
    """Load the cached data, or compute and cache it. An incomplete write counts as a cache miss."""
    with suppress(FileNotFoundError):
        version_dir, manifest = get_current_version(spark, cache_dir)
        preparation = Preparation.load(spark, f"{version_dir}/preparation")
        schema = StructType.fromJson(manifest["schema"])
        cached_df = spark.read.schema(schema).parquet(f"{version_dir}/rows")
        return _PreparedData(
            preparation,
            cached_df.select(*map(quoted, schema.names)),
            manifest["row_counts"],
        )
    prepared = None

    def write_version(version_dir: str) -> dict[str, Any]:
        nonlocal prepared
        prepared = _prepare(cleaned, settings, f"{version_dir}/rows")
        prepared.preparation.save(f"{version_dir}/preparation")
        return {
            "schema": prepared.unscaled.schema.jsonValue(),
            "row_counts": prepared.row_counts,
        }

    add_version(spark, cache_dir, write_version)
    return prepared


def _prepare(
    cleaned: CleanedInputs, settings: FeatureSettings, path: str
) -> _PreparedData:
    derived_df = cleaned.derived
    one_hot = OneHot.of_levels(cleaned.derivation.levels.table, ONE_HOT_COLUMNS)
    base_columns = (
        *ROW_KEY,
        *PAIR_KEY,
        "item_type",
        "outlet_type",
        SALES,
        JITTER,
        *NUMERIC_FEATURES,
    )
    extra_columns = map(quoted, settings.extra_columns)
    one_hot_indices = one_hot.places().alias(ONE_HOT_INDICES)
    unscaled_df = materialize_at(
        derived_df.select(*base_columns, *extra_columns, one_hot_indices), path, SOURCE
    )
    stats = unscaled_df.agg(
        *(
            F.count_if(F.col(SOURCE) == source).alias(source)
            for source in (TRAIN, TEST)
        ),
        *(Scale.measure(name).alias(name) for name in SCALED_FEATURES),
        F.expr(
            f"array({', '.join(map(_FINITE_COUNT_SQL.format, NUMERIC_FEATURES))}) AS finite"
        ),
    ).first()
    for name, finite_count in zip(NUMERIC_FEATURES, stats.finite):
        if finite_count < stats[TRAIN] + stats[TEST]:
            raise ValueError(f"feature {name} is missing or not finite in some rows")
    scales = {name: Scale.from_measure(name, stats[name]) for name in SCALED_FEATURES}
    preparation = Preparation(
        cleaned.repair, cleaned.derivation, one_hot, scales, settings.extra_columns
    )
    return _PreparedData(
        preparation, unscaled_df, {source: stats[source] for source in (TRAIN, TEST)}
    )
