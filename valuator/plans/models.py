"""Queries over the stored tree ensembles: structure checks and importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.operators import importance as I
from valuator.operators import trees as TR
from valuator.plans.common import table


def tree_model_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trees, nodes, leaves, depth, base score and features used per stored model
    version."""
    return TR.tree_model_stats(table(spark, source_dir, "tree_nodes"))


def check_tree_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structural problems in the stored node tables that would make scoring misroute
    rows: missing roots, children, thresholds or leaf values."""
    return I.check_tree_nodes(table(spark, source_dir, "tree_nodes"),
                              table(spark, source_dir, "model_inputs"))


def gain_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average split gain of each feature in each stored version."""
    return I.gain_importance(table(spark, source_dir, "tree_nodes"))


def normalized_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average split gain per feature scaled to sum to one per version, unused features
    at zero."""
    return I.normalized_importance(table(spark, source_dir, "tree_nodes"),
                                   table(spark, source_dir, "model_inputs"))


def top_features(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most important features of each stored version by average gain."""
    return I.top_features(table(spark, source_dir, "tree_nodes"), k)
