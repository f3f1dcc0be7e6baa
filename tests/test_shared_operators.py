"""Values of operators for use in notebooks and new analyses, on small made-up rows."""

from decimal import Decimal

import pytest
from tabular_insights.operators import aggregates, clustering, evaluation
from tabular_insights.operators.joins import spread


def test_spending_per_outlet_and_payer(spark):
    rows = [("a", "x", Decimal("1.50")), ("a", "y", Decimal("2.00")), ("b", "x", None), ("b", None, None)]
    paid = spark.createDataFrame(rows, "organisation string, media string, amount decimal(18,2)")
    assert {tuple(r) for r in aggregates.spend_by_media(paid).collect()} == {("x", Decimal("1.50")), ("y", Decimal("2.00")), (None, None)}
    assert {tuple(r) for r in aggregates.spend_by_org(paid).collect()} == {("a", Decimal("3.50")), ("b", None)}


def test_outcomes_and_errors_of_scored_rows(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, None)], "label double, prediction double")
    assert tuple(aggregates.outcome_counts(scored).first()) == (4, 2, 2)
    metrics = {r.metric: r.value for r in evaluation.regression_metrics(scored.na.drop()).collect()}
    assert metrics["mse"] == pytest.approx(1 / 3) and metrics["rmse"] == pytest.approx(3**-0.5) and metrics["r2"] == pytest.approx(-0.5)


def test_costs_and_centres_of_clusters(spark):
    points = spark.createDataFrame([([0.0, 0.0],), ([0.0, 2.0],), ([9.0, 0.0],)], "x array<double>")
    assigned, cost = clustering.clustering_cost(points, [[0.0, 1.0], [9.0, 1.0]])
    assert assigned.agg(cost).first()[0] == 3.0
    assert [tuple(r) for r in clustering.cluster_summary(assigned).collect()] == [(0, [0.0, 1.0], 2), (1, [9.0, 0.0], 1)]


def test_partitions_that_are_kept_hold_few_rows(spark):
    rows = spark.range(10_000).repartition(40)
    sizes = spread(rows, part_rows=100).rdd.glom().map(len).collect()
    assert sum(sizes) == 10_000 and max(sizes) <= 110
    assert spread(rows, 10, 5000).rdd.getNumPartitions() == 40
