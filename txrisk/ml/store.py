"""Saving and loading the anomaly model as two Parquet tables: its trees and its settings."""

import math
import warnings
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.errors import ModelError, ModelTooLargeError
from txrisk.ml.model import AnomalyModel
from txrisk.ml.scaler import SCALER_TYPE, Scaler
from txrisk.parallel import run_concurrently
from txrisk.schema import FEATURES
from txrisk.sources import files
from txrisk.sources.scratch import create_small_dataframe
from txrisk.sources.versions import VersionedFolder

TREES_TABLE = "model_trees.parquet"
PARAMS_TABLE = "model_params.parquet"

TREES_SCHEMA = (
    "tree_id bigint, "
    "nodes array<struct<node_no: int, feature: string, threshold: double, node_size: int>>"
)
PARAMS_SCHEMA = (
    "model_name string, sample_size int, contamination double, score_offset double, "
    f"scaler {SCALER_TYPE}, tree_count int, seed bigint"
)

# Training metadata only. A model saved without these settings still loads.
_OPTIONAL_SETTINGS = {"tree_count", "seed"}

# Size limit for collecting and broadcasting a forest; the default forest has at most 102,200 nodes.
MAX_NODES = 2_000_000
MAX_NODES_SETTING = "spark.txrisk.maxModelNodes"


def build_trees_table(spark: SparkSession, model: AnomalyModel) -> DataFrame:
    """Return a DataFrame with one row per tree."""
    trees = [
        {"tree_id": tree_id, "nodes": nodes}
        for tree_id, nodes in enumerate(model.trees, 1)
    ]
    return create_small_dataframe(spark, trees, TREES_SCHEMA)


def build_params_table(spark: SparkSession, model: AnomalyModel) -> DataFrame:
    """Return a single-row DataFrame with the model's settings and scaler."""
    params = {
        "model_name": model.name,
        "sample_size": model.sample_size,
        "contamination": model.contamination,
        "score_offset": model.score_offset,
        "scaler": model.scaler.entries(),
        "tree_count": len(model.trees),
        "seed": model.seed,
    }
    return create_small_dataframe(spark, [params], PARAMS_SCHEMA)


def write_model_tables(spark: SparkSession, model: AnomalyModel, folder: str) -> None:
    """Write the trees and params tables directly to `folder`, without versioning."""
    tables = {
        TREES_TABLE: build_trees_table(spark, model),
        PARAMS_TABLE: build_params_table(spark, model),
    }
    write_tasks = [
        partial(
            table.coalesce(1).write.parquet, files.join_path(folder, name), "overwrite"
        )
        for name, table in tables.items()
    ]
    run_concurrently(spark, *write_tasks)


def save_model(spark: SparkSession, model: AnomalyModel, folder: str) -> None:
    """Publish the model as a new version in `folder`. Readers see the previous one until the write completes."""
    VersionedFolder(spark, folder).publish(partial(write_model_tables, spark, model))


def load_model(spark: SparkSession, folder: str) -> AnomalyModel:
    """Load and validate the latest model version in `folder`, falling back to unversioned tables."""
    model_path = _resolve_model_path(spark, folder)
    try:
        settings, trees = run_concurrently(
            spark,
            partial(_read_settings, spark, model_path),
            partial(_read_trees, spark, model_path),
        )
    except (PySparkException, Py4JJavaError) as error:
        raise ModelError(f"the model in {folder} cannot be read") from error
    _require(
        settings["tree_count"] in (None, len(trees)), "some of its trees are missing"
    )
    return AnomalyModel(
        name=settings["model_name"],
        scaler=Scaler.from_entries(settings["scaler"]),
        trees=trees,
        sample_size=settings["sample_size"],
        contamination=settings["contamination"],
        score_offset=settings["score_offset"],
        seed=settings["seed"],
    )


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load only the scaler of a saved model."""
    return Scaler.from_entries(
        _read_settings(spark, _resolve_model_path(spark, folder))["scaler"]
    )


def load_model_or_warn(spark: SparkSession, folder: str | None) -> AnomalyModel | None:
    """Load the model, or warn and return None if it is missing or malformed. An oversized model still raises."""
    try:
        if folder is None:
            raise ModelError("no model folder was given")
        return load_model(spark, folder)
    except ModelError as error:
        warnings.warn(
            f"scoring with the heuristic: {error}", RuntimeWarning, stacklevel=2
        )
        return None


def _resolve_model_path(spark: SparkSession, folder: str) -> str:
    latest = VersionedFolder(spark, folder).latest()
    return latest.path if latest else folder


def _open(spark: SparkSession, folder: str, table_name: str, schema: str) -> DataFrame:
    if not files.exists(spark, files.join_path(folder, table_name)):
        raise ModelError(
            f"no model in {folder}: {table_name} is missing; train one first"
        )
    return spark.read.schema(schema).parquet(files.join_path(folder, table_name))


def _read_settings(spark: SparkSession, folder: str) -> dict:
    rows = _open(spark, folder, PARAMS_TABLE, PARAMS_SCHEMA).take(2)
    _require(len(rows) == 1, "it needs exactly one row of settings")
    settings = rows[0].asDict(recursive=True)
    _validate_settings(settings)
    return settings


def _read_trees(spark: SparkSession, folder: str) -> list[list[dict]]:
    table = _open(spark, folder, TREES_TABLE, TREES_SCHEMA)
    node_count = table.agg(F.sum(F.greatest(F.size("nodes"), F.lit(1)))).first()[0]
    _require(node_count is not None, "it has no trees")
    max_nodes = int(spark.conf.get(MAX_NODES_SETTING, str(MAX_NODES)))
    if node_count > max_nodes:
        raise ModelTooLargeError(
            f"the model has {node_count} nodes; raise {MAX_NODES_SETTING} to load it"
        )
    trees = table.toArrow().sort_by("tree_id")["nodes"].to_pylist()
    for tree in trees:
        _validate_tree(tree)
    return trees


def _validate_settings(settings: dict) -> None:
    missing = {name for name, value in settings.items() if value is None}
    _require(missing <= _OPTIONAL_SETTINGS, "a setting is missing")
    _require(settings["sample_size"] > 1, "its sample size is under 2")
    _require(0 <= settings["contamination"] <= 1, "its contamination is not a share")
    _require(_is_finite_number(settings["score_offset"]), "its offset is not a number")
    scaler = settings["scaler"]
    feature_names = [entry and entry["feature"] for entry in scaler]
    _require(
        sorted(feature_names, key=str) == sorted(FEATURES),
        "it must scale the nine features",
    )
    for entry in scaler:
        is_valid = (
            _is_finite_number(entry["mean"])
            and _is_finite_number(entry["scale"])
            and entry["scale"] > 0
        )
        _require(is_valid, f"{entry['feature']} needs a mean and a positive scale")


def _validate_tree(tree: list[dict] | None) -> None:
    _require(bool(tree) and all(tree), "a tree is empty")
    node_ids = {node["node_no"] for node in tree}
    _require(
        None not in node_ids and len(node_ids) == len(tree),
        "node numbers must be unique",
    )
    _require(1 in node_ids, "a tree has no root")
    for node in tree:
        if node["feature"] is None:
            _require(node["node_size"] is not None, "a leaf has no size")
            continue
        _require(node["feature"] in FEATURES, f"unknown feature {node['feature']}")
        _require(_is_finite_number(node["threshold"]), "a split has no threshold")
        left_child = 2 * node["node_no"]
        _require(
            left_child in node_ids and left_child + 1 in node_ids,
            "a split lacks a child",
        )


def _is_finite_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ModelError(f"malformed model: {message}")
