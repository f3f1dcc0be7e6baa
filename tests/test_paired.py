"""Models fitted to blocks of two tables, against numpy on all their pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabular_insights.plans import flights


@pytest.fixture(scope="module")
def sides(spark):
    rng = np.random.default_rng(5)
    left = [(int(d), float(rng.integers(0, 2)), int(a), 7) for d, a in zip(rng.integers(0, 6, 400), rng.integers(0, 50, 400))]
    # The label depends on both sides: late where a is high on days of much rain.
    left = [(d, float(a > 30 and d > 2) if k % 5 else y, a, c) for k, (d, y, a, c) in enumerate(left)]
    right = [(d, float(d + rng.uniform()), float(rng.normal())) for d in range(5) for _ in range(d + 1)]
    return spark.createDataFrame(left + left[:40], "day int, label double, a int, same int"), spark.createDataFrame(right, "day int, rain double, heat double")


@pytest.fixture(scope="module")
def table(sides):
    rows = sides[0].join(sides[1], "day").select("label", "a", "same", "rain", "heat").toPandas().to_numpy(float)
    return rows[:, 0], rows[:, 1:]


def _gini(y):
    return len(y) * 2 * y.mean() * (1 - y.mean()) if len(y) else 0.0


def test_summary_of_linear_test_rows(spark, root):
    result = flights.delay_linear(*flights._fw(spark, f"{root}/sf0.001"))
    values = [r.prediction for r in result.scored.select("prediction").collect()]
    row = result.tables["test_summary"].where("column = 'prediction'").first()
    assert (row["count"], row["mean"], row["max"]) == (len(values), pytest.approx(np.mean(values)), pytest.approx(max(values)))


def test_examples_score_like_the_fit(spark, root):
    tables = flights._fw(spark, f"{root}/sf0.001")
    result = flights.delay_linear(*tables)
    scored = flights.score_delay_examples(*tables, result.model.intercept, result.model.coefficients)
    keep = {round(r.prediction, 9) for r in scored.collect()}
    assert {round(r.prediction, 9) for r in result.scored.select("prediction").collect()} <= keep
