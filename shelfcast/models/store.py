"""Persist fitted regressors as JSON and Parquet. Class names are stored, but no code."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import SparkSession

from shelfcast.models.base import RegressionModel
from shelfcast.models.ensembles import StackingModel, VotingModel
from shelfcast.models.linear import LinearModel
from shelfcast.models.outside import SparkMLModel
from shelfcast.models.trees import Tree, TreeEnsembleModel
from shelfcast.runtime.versions import add_version, get_current_version

_TREE_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "feature": pa.list_(pa.int32()),
        "threshold": pa.list_(pa.float64()),
        "left": pa.list_(pa.int32()),
        "value": pa.list_(pa.float64()),
        "depth": pa.int32(),
    }
)


def save_regressor(
    spark: SparkSession, model: RegressionModel, path: str, **notes: Any
) -> None:
    """Save a model and optional ``notes`` as the current version under ``path``.

    Readers continue to load the previous version until the save completes.
    """

    def write_version(version_dir: str) -> dict[str, Any]:
        trees: list[Tree] = []
        model_spec = _describe(model, trees, f"{version_dir}/model")
        if trees:
            rows = [
                {"number": index, **tree._asdict()} for index, tree in enumerate(trees)
            ]
            trees_df = spark.createDataFrame(pa.Table.from_pylist(rows, _TREE_SCHEMA))
            trees_df.write.parquet(f"{version_dir}/trees")
        return {"trees": len(trees), "model": model_spec, "notes": notes}

    add_version(spark, path, write_version)


def load_regressor(
    spark: SparkSession, path: str
) -> tuple[RegressionModel, dict[str, Any]]:
    """Load the model and notes from the last completed ``save_regressor`` call."""
    version_dir, metadata = get_current_version(spark, path)
    trees = _read_trees(spark, f"{version_dir}/trees") if metadata["trees"] else []
    return _restore(metadata["model"], trees, f"{version_dir}/model"), metadata["notes"]


class ModelWriter(MLWriter):
    """Saves a model in the ``PipelineModel`` stage format, within a pipeline or standalone."""

    def __init__(self, model: RegressionModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        save_regressor(self.sparkSession, self.model, path)


class ModelReader(MLReader):
    """Loads a model saved by ``ModelWriter`` or ``save_regressor``."""

    def load(self, path: str) -> RegressionModel:
        return load_regressor(self.sparkSession, path)[0]


def _read_trees(spark: SparkSession, path: str) -> list[Tree]:
    table = spark.read.parquet(path).toArrow().sort_by("number").select(Tree._fields)
    return [
        Tree(*(array.values.to_numpy() for array in arrays), depth.as_py())
        for *arrays, depth in zip(*table.columns)
    ]


def _describe(model: RegressionModel, trees: list[Tree], path: str) -> dict[str, Any]:
    """Serialize a model to a JSON-compatible dict.

    Trees are appended to ``trees``, and Spark ML pipelines are saved under ``path``.
    """

    def serialize_members(members: Mapping[str, RegressionModel]) -> dict[str, Any]:
        return {
            name: _describe(member, trees, f"{path}/{index}")
            for index, (name, member) in enumerate(members.items())
        }

    match model:
        case LinearModel(intercept, coefficients):
            return {
                "kind": "linear",
                "intercept": intercept,
                "coefficients": coefficients,
            }
        case TreeEnsembleModel(base_score, weight, model_trees):
            trees.extend(model_trees)
            tree_range = [len(trees) - len(model_trees), len(trees)]
            return {
                "kind": "trees",
                "start": base_score,
                "weight": weight,
                "range": tree_range,
            }
        case SparkMLModel(pipeline, num_features):
            pipeline.save(path)
            return {"kind": "outside", "width": num_features}
        case VotingModel(members, weights):
            return {
                "kind": "voting",
                "members": serialize_members(members),
                "weights": list(weights),
            }
        case StackingModel(members, combiner):
            combiner_spec = _describe(combiner, trees, path)
            return {
                "kind": "stacking",
                "members": serialize_members(members),
                "combiner": combiner_spec,
            }
    raise TypeError(f"a {type(model).__name__} cannot be saved")


def _restore(spec: dict[str, Any], trees: Sequence[Tree], path: str) -> RegressionModel:
    members = {
        name: _restore(member, trees, f"{path}/{index}")
        for index, (name, member) in enumerate(spec.get("members", {}).items())
    }
    match spec["kind"]:
        case "linear":
            return LinearModel(spec["intercept"], spec["coefficients"])
        case "trees":
            return TreeEnsembleModel(
                spec["start"], spec["weight"], trees[slice(*spec["range"])]
            )
        case "outside":
            return SparkMLModel(PipelineModel.load(path), spec["width"])
        case "voting":
            return VotingModel(members, spec["weights"])
        case "stacking":
            return StackingModel(members, _restore(spec["combiner"], trees, path))
    raise ValueError(f"unknown kind of model: {spec['kind']}")
