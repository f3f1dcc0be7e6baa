"""Evaluation and model reports.

Metrics are computed in one aggregation pass each and returned as small
``(metric, value)`` DataFrames; model-sized results (coefficients, importances,
tree nodes) are built from the fitted model on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import absolute_error, round_half_up
from .aggregates import describe_columns
from .ordering import prefix_sums


def metric_table(row: DataFrame) -> DataFrame:
    """A one-row DataFrame of numeric columns as ``(metric, value)`` rows."""
    cols = row.columns
    return row.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "metric", "value"
    )


def metrics_of(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """One aggregation pass computing every named metric, as ``(metric, value)``."""
    return metric_table(df.agg(*[c.alias(n) for n, c in aggs.items()]))


def regression_aggs(label: str = "label", prediction: str = "prediction", prefix: str = "", rows: Column | None = None) -> dict[str, Column]:
    """RMSE, MSE and R-squared (1 - SSE / SST) as aggregate expressions, over rows
    where ``rows`` holds."""
    t = rows if rows is not None else F.lit(True)
    err = F.when(t, F.col(label) - F.col(prediction))
    mse = F.avg(err * err)
    sst = F.var_pop(F.when(t, F.col(label))) * F.count_if(t)
    return {
        f"{prefix}rmse": F.sqrt(mse),
        f"{prefix}mse": mse,
        f"{prefix}r2": F.lit(1.0) - F.try_divide(F.sum(err * err), sst),
    }


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE, MSE and R-squared of scored rows."""
    return metrics_of(scored, regression_aggs(label, prediction))


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Add ``residual = label - prediction``."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def error_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Summary statistics of label, prediction and absolute error."""
    return describe_columns(
        scored.withColumn("abs_error", absolute_error(label, prediction)), [label, prediction, "abs_error"]
    )


def rounded_mae(label: str = "label", prediction: str = "prediction", digits: int = 1, rows: Column | None = None) -> Column:
    """Mean of ``|round(label) - round(prediction)|``, rounding half away from zero,
    over rows where ``rows`` holds."""
    error = F.abs(round_half_up(label, digits) - round_half_up(prediction, digits))
    return F.avg(error if rows is None else F.when(rows, error))


def classification_aggs(label: str = "label", prediction: str = "prediction", test: Column | None = None) -> dict[str, Column]:
    """Counts and rates of a scored classifier, over rows where ``test`` holds.

    accuracy and majority_rate are percentages; both are NULL on no rows.
    """
    t = test if test is not None else F.lit(True)
    rows = F.count_if(t)
    pos = F.count_if(t & (F.col(label) == 1))
    correct = F.count_if(t & (F.col(label) == F.col(prediction)))
    return {
        "test_rows": rows,
        "positives": pos,
        "correct": correct,
        "accuracy": F.try_divide(correct * 100.0, rows),
        "majority_rate": F.try_divide(F.greatest(pos, rows - pos) * 100.0, rows),
    }


def accuracy_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, positives, correct rows, percent correct and the majority-class rate."""
    return metrics_of(scored, classification_aggs(label, prediction))


def threshold_hits(cutoff: float = 0.5, label: str = "label", prediction: str = "prediction", rows: Column | None = None) -> dict[str, Column]:
    """Late rows and late rows scored at least ``cutoff``, as aggregate expressions over
    rows where ``rows`` holds."""
    late = F.col(label) == 1 if rows is None else rows & (F.col(label) == 1)
    return {"late": F.count_if(late), "hits": F.count_if(late & (F.col(prediction) >= cutoff))}


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "prediction", label_cutoff: float = 0.5) -> float | None:
    """Exact ROC area with ``score`` as the ranking and ``label > label_cutoff``
    as positive: the share of (positive, negative) pairs in which the positive
    scores higher, a tie counting half (the Mann-Whitney statistic).

    Counts are first reduced to one row per distinct score; the negatives
    scored below each score come from a distributed prefix sum.
    """
    pos = F.col(label) > label_cutoff
    per_score = scored.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count_if(pos).alias("p"), F.count_if(~pos).alias("n")
    )
    ranked = prefix_sums(per_score, [F.col("_s").asc()], ["n"])
    row = ranked.agg(
        F.sum(F.col("p") * (F.col("n_before") + F.col("n") * 0.5)).alias("wins"),
        F.sum("p").alias("P"),
        F.sum("n").alias("N"),
    ).first()
    if not row["P"] or not row["N"]:
        return None
    return float(row["wins"]) / (float(row["P"]) * float(row["N"]))


def coefficient_table(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """``(name, value)`` by signed value descending, then the intercept."""
    coefs = sorted(zip(features, [float(v) for v in model.coefficients]), key=lambda t: -t[1])
    rows = [(i, n, v) for i, (n, v) in enumerate(coefs)] + [(len(coefs), "intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "position int, name string, value double")


def importance_table(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """``(name, value)`` by impurity importance descending."""
    imp = model.featureImportances.toArray()
    rows = sorted(zip(features, [float(v) for v in imp]), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i, n, v) for i, (n, v) in enumerate(rows)], "position int, name string, value double")


_SPLIT = re.compile(r"^(\s*)If \(feature (\d+) <= ([-+0-9.eE]+|-?Infinity)\)")
_LEAF = re.compile(r"^(\s*)Predict: ([-+0-9.eE]+|NaN)")
_TREE = re.compile(r"^\s*Tree (\d+) \(weight")


def tree_rules(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """One row per node of a tree or of every tree in a forest, in pre-order.

    A split sends rows with ``feature <= threshold`` to the left child (the
    next node); a leaf carries its prediction.
    """
    rows = []
    tree, node, base = 0, 0, None
    for line in model.toDebugString.splitlines()[1:]:
        m = _TREE.match(line)
        if m:
            tree, node, base = int(m.group(1)), 0, None
            continue
        s = _SPLIT.match(line)
        leaf = _LEAF.match(line)
        if not (s or leaf):
            continue
        indent = len((s or leaf).group(1))
        base = indent if base is None else base
        depth = indent - base
        if s:
            rows.append((tree, node, depth, "split", features[int(s.group(2))], float(s.group(3)), None))
        else:
            rows.append((tree, node, depth, "leaf", None, None, float(leaf.group(2))))
        node += 1
    return spark.createDataFrame(
        rows, "tree int, node int, depth int, kind string, feature string, threshold double, prediction double"
    )


def classification_error(label: str = "label", prediction: str = "prediction", rows: Column | None = None) -> Column:
    """1 minus the share of correct rows, as an aggregate expression over rows where
    ``rows`` holds."""
    correct = (F.col(label) == F.col(prediction)).cast("double")
    return F.lit(1.0) - F.avg(correct if rows is None else F.when(rows, correct))
