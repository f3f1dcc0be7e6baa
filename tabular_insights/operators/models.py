"""Model fitting on Spark MLlib. Each function returns the fitted model; use
``model.transform`` (or :func:`score`) to add predictions."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame


@dataclass
class FitResult:
    """A fitted model with its metrics and the artefacts its reports use
    (coefficients, importances, tree rules, summaries, series) in ``tables``."""

    metrics: DataFrame
    model: Any
    scored: DataFrame
    features: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)


def fit_linear(df: DataFrame, label: str = "label", features: str = "features"):
    """Ordinary least squares with intercept and no regularisation (normal equations)."""
    return LinearRegression(labelCol=label, featuresCol=features, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=False, solver="normal").fit(df)


def fit_logistic(df: DataFrame, label: str = "label", features: str = "features", max_iter: int = 100):
    """Unregularised binary logistic regression with intercept, threshold 0.5."""
    return LogisticRegression(labelCol=label, featuresCol=features, regParam=0.0, maxIter=max_iter,
                              family="binomial", threshold=0.5).fit(df)


def tree_classifier(label="label", features="features", depth=5, bins=32, seed=None):
    kw = {"seed": seed} if seed is not None else {}
    return DecisionTreeClassifier(labelCol=label, featuresCol=features, impurity="gini", maxDepth=depth, maxBins=bins, **kw)


def fit_tree_classifier(df, label="label", features="features", depth=5, bins=32, seed=None):
    """Gini classification tree with every feature continuous."""
    return tree_classifier(label, features, depth, bins, seed).fit(df)


def fit_tree_regressor(df, label="label", features="features", depth=5, bins=32, seed=None):
    """Variance regression tree."""
    kw = {"seed": seed} if seed is not None else {}
    return DecisionTreeRegressor(labelCol=label, featuresCol=features, impurity="variance",
                                 maxDepth=depth, maxBins=bins, **kw).fit(df)


def forest_classifier(label="label", features="features", trees=20, subset="auto", depth=5, bins=32, seed=None):
    kw = {"seed": seed} if seed is not None else {}
    return RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=trees,
                                  featureSubsetStrategy=subset, maxDepth=depth, maxBins=bins, **kw)


def fit_forest(df, label="label", features="features", trees=20, subset="auto", depth=5, bins=32, seed=None):
    """Random forest classifier."""
    return forest_classifier(label, features, trees, subset, depth, bins, seed).fit(df)


def fit_kmeans(df, features="features", k=3, seed=1, max_iter=40, tol=1e-5):
    """Euclidean k-means (k-means|| initialisation)."""
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter, tol=tol,
                  distanceMeasure="euclidean", predictionCol="cluster").fit(df)


def score(model, df: DataFrame) -> DataFrame:
    """Add the model's prediction (or cluster) to each row."""
    return model.transform(df)
