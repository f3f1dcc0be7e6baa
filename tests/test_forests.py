"""Repeated fits that are grown together, against MLlib's trees on the same splits."""

import pytest
from pyspark.sql import functions as F
from tabular_insights.operators.forests import repeated_accuracy
from tabular_insights.plans import basketball
from tabular_insights.sources.feeds import GAME_STATS


@pytest.fixture(scope="module")
def examples(spark):
    """Made-up rows: the label follows two of three features, with one row in ten against it."""
    rows = spark.range(6000).select("id", *[F.pmod(F.xxhash64("id", F.lit(c)), F.lit(20)).cast("double").alias(c) for c in "abc"])
    late = (F.col("a") > 11) != ((F.col("b") > 6) & (F.col("a") > 4))
    return rows.withColumn("label", (late != (F.pmod(F.xxhash64("id"), F.lit(10)) == 0)).cast("double")).localCheckpoint()


def test_runs_without_examples_or_differences(examples):
    assert repeated_accuracy(examples.limit(0), "abc", ["id"], 2, 0.3, 3, 2, 8) == [(1, None, None), (2, None, None)]
    same = examples.withColumns({c: F.lit(0.0) for c in ("a", "b", "c", "label")})
    assert repeated_accuracy(same, "abc", ["id"], 1, 0.3, 3, 2, 8) == [(1, 100.0, 100.0)]


def test_more_runs_start_no_more_jobs(spark):
    stats = [F.col("id").cast("double").alias(c) for c in GAME_STATS]
    games = spark.range(60).select(F.col("id").alias("game_id"), (F.col("id") % 2).alias("WinLoss"), *stats).localCheckpoint()
    started = []
    for runs in (1, 6):
        spark.sparkContext.setJobGroup(f"stability-{runs}", "repeated fits")
        assert basketball.model_stability(games, runs=runs, trees=2, depth=2).count() == runs
        started.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"stability-{runs}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < started[1] <= started[0] + 2


def test_spread_of_runs_read_back(spark, root):
    runs = basketball.model_stability(basketball.team_games_table(spark, f"{root}/sf0.001"), runs=2).collect()
    spread = {r["column"]: r for r in basketball.run_read_stability_samples(spark, f"{root}/sf0.001", runs=2).collect()}
    for name, values in (("treeSamples", [r.tree_accuracy for r in runs]), ("forestSamples", [r.forest_accuracy for r in runs])):
        assert spread[name]["count"] == 2 and (spread[name]["min"], spread[name]["max"]) == pytest.approx((min(values), max(values)))
