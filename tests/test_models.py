"""Properties of fits, splits and metrics, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.columns import unit_hash
from tabular_insights.operators.evaluation import area_under_roc
from tabular_insights.plans import basketball, flights, media


def test_state_trends_match_numpy(spark, root):
    path = f"{root}/sf0.01"
    got = {r.federalState: r for r in media.run_state_spend_trends(spark, path).collect()}
    pdf = spark.read.parquet(f"{path}/transfers.parquet").toPandas()
    pdf = pdf[(pdf.transferType.isna() | (pdf.transferType != 31)) & pdf.federalState.notna() & pdf.period.notna() & pdf.amount.notna()]
    assert set(got) == set(pdf.federalState)
    for state, g in pdf.groupby("federalState"):
        year = (g.period // 10).to_numpy(float)
        quarter = (g.period % 10).to_numpy(float)
        y = g.amount.astype(float).to_numpy()
        design = np.column_stack([np.ones(len(y)), year, quarter])
        if np.linalg.matrix_rank(design) < 3:
            assert got[state].intercept is None
            continue
        beta, *_ = np.linalg.lstsq(design, y, rcond=None)
        resid = y - design @ beta
        r = got[state]
        scale = max(1.0, float(np.abs(y).mean()))
        assert r.rows == len(y)
        assert [r.intercept, r.b_year, r.b_quarter] == pytest.approx(list(beta), rel=1e-6, abs=1e-6 * scale)
        assert r.rmse == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-6, abs=1e-6 * scale)
        sst = np.sum((y - y.mean()) ** 2)
        if sst > 0:
            assert r.r2 == pytest.approx(1 - resid @ resid / sst, rel=1e-6, abs=1e-6)


def _nearest_own_mean(points, features, cluster="cluster"):
    x = np.array([[float(p[f]) for f in features] for p in points])
    c = np.array([p[cluster] for p in points])
    centres = {k: x[c == k].mean(axis=0) for k in set(c)}
    keys = sorted(centres)
    d = np.array([[np.sum((row - centres[k]) ** 2) for k in keys] for row in x])
    own = np.array([d[i, keys.index(c[i])] for i in range(len(c))])
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)


def test_split_is_reproducible_and_keeps_copies_together(spark, root):
    f = spark.read.parquet(f"{root}/sf0.1/flights.parquet")
    a = flights.flight_example_split(f, 0.7, 42)
    b = flights.flight_example_split(f.repartition(13), 0.7, 42)
    key = [c for c in a.columns if c != "is_train"]
    assert a.exceptAll(b).count() == 0
    # copies of a flight never straddle the split
    assert a.groupBy(*key).agg(F.countDistinct("is_train").alias("n")).filter("n > 1").count() == 0
    n, share = a.agg(F.count(F.lit(1)), F.avg(F.col("is_train").cast("double"))).first()
    assert n >= 100_000 and abs(share - 0.7) <= 0.005
    c = flights.flight_example_split(f, 0.7, 43)
    assert a.exceptAll(c).count() > 0


def test_unit_hash_is_uniform_enough(spark):
    u = spark.range(200_000).select(unit_hash(1, "id").alias("u"))
    mean, lo, hi = u.agg(F.avg("u"), F.min("u"), F.max("u")).first()
    assert abs(mean - 0.5) < 0.005 and lo >= 0 and hi < 1


def test_auc_matches_mann_whitney(spark):
    rng = np.random.default_rng(9)
    label = rng.uniform(0, 3, size=300).round(1)
    score = label + rng.normal(scale=1.0, size=300)
    score = score.round(1)  # ties on purpose
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(label, score)], "label double, prediction double")
    pos = score[label > 0.5]
    neg = score[label <= 0.5]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert area_under_roc(df) == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)


def test_percentiles_within_rank_window(spark, root):
    f = spark.read.parquet(f"{root}/sf0.01/flights.parquet")
    got = {r.AIRLINE_ID: r for r in flights.delay_percentiles(f).collect()}
    pdf = f.filter("CANCELLED = 0 AND DEP_DELAY IS NOT NULL AND NOT isnan(DEP_DELAY)").select("AIRLINE_ID", "DEP_DELAY").toPandas()
    for airline, g in pdf.groupby("AIRLINE_ID"):
        d = np.sort(g.DEP_DELAY.to_numpy())
        n = len(d)
        r = got[airline]
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(d, v, "left"), np.searchsorted(d, v, "right")
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1
        assert r.p50 <= r.p90 <= r.p99


def test_player_model_laws(spark, root):
    players = basketball.players_table(spark, f"{root}/sf0.01")
    n = players.count()
    lin = {r.metric: r.value for r in basketball.points_linear(players).metrics.collect()}
    assert lin["train_rows"] + lin["test_rows"] == n
    assert 0 <= lin["train_r2"] <= 1 and lin["test_mae"] < lin["baseline_mae"]
    tree = {r.metric: r.value for r in basketball.points_tree(players).metrics.collect()}
    assert tree["test_mae"] < tree["baseline_mae"]
    rounded = basketball.points_tree_rounded(players)
    m = {r.metric: r.value for r in rounded.metrics.collect()}
    unrounded = rounded.scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert abs(m["rounded_mae"] - unrounded) <= 0.1


def test_win_forest_and_stability_laws(spark, root):
    games = basketball.team_games_table(spark, f"{root}/sf0.01")
    m = {r.metric: r.value for r in basketball.win_forest(games).metrics.collect()}
    assert m["train_rows"] + m["test_rows"] == games.count() and m["accuracy"] >= 75
    runs = basketball.model_stability(games, runs=3).collect()
    assert [r.run for r in runs] == [1, 2, 3]
    assert all(0 <= r.tree_accuracy <= 100 and 0 <= r.forest_accuracy <= 100 for r in runs)


def test_delay_model_laws(spark, root):
    f, w = flights._fw(spark, f"{root}/sf0.01")
    lin = {r.metric: r.value for r in flights.delay_linear(f, w).metrics.collect()}
    assert 0 <= lin["r2"] <= 1 and lin["hits"] <= lin["late"]
    for fit in (flights.delay_logistic, flights.delay_tree):
        m = {r.metric: r.value for r in fit(f, w).metrics.collect()}
        assert m["accuracy"] >= m["majority_rate"] - 1
    reg = {r.metric: r.value for r in flights.delay_tree_regression(f).metrics.collect()}
    mean = reg["test_label_mean"]
    assert reg["test_rmse"] <= 1.01 * np.sqrt(mean * (1 - mean))


def test_model_comparison_shares_one_test_set(spark, root):
    f, w = flights._fw(spark, f"{root}/sf0.01")
    rows = {r.model: r for r in flights.delay_model_comparison(f, w).collect()}
    assert set(rows) == {"logistic", "tree", "forest"}
    assert len({r.test_rows for r in rows.values()}) == 1
    for r in rows.values():
        assert r.accuracy >= r.majority_rate - 1 and 0 <= r.auc <= 1
