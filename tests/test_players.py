"""Points forecasts against plain means, and their independence of the forecast season."""

import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import players
from tabular_insights.session import read_table
from tabular_insights.sources.feeds import ingest_player_stats


@pytest.fixture(scope="module")
def stats(spark, root):
    return ingest_player_stats(read_table(spark, f"{root}/sf0.1", "player_stat_lines")).rows.cache()


def test_histories_hold_earlier_seasons_only(spark):
    # Made-up players: 1 changed teams in the second season and missed the third, 2 has one season.
    rows = [("s1", 1, 10.0, 20), ("s2", 1, 4.0, 30), ("s2", 1, 8.0, 10), ("s2", 1, 99.0, 0), ("s4", 1, 7.0, 5), ("s4", 2, 3.0, 5)]
    stats = spark.createDataFrame(rows, "season string, ID long, pointsPG double, gamesPlayed int")
    stats = stats.withColumns({c: F.lit(1.0) for c in players.PER_GAME[1:]})
    got = {(r.season, r.ID): (r.points, r.previous, r.usual, r.seasons) for r in players.season_histories(players.player_seasons(stats)).collect()}
    assert got == {("s2", 1): (5.0, 10.0, 10.0, 1.0), ("s4", 1): (7.0, 5.0, pytest.approx(400 / 60), 2.0)}


def test_forecasts_beat_last_season_and_do_not_know_the_next(stats):
    result = players.points_forecast(stats)
    metrics = {r.metric: r.value for r in result.metrics.collect()}
    assert metrics["players"] > 500 and metrics["forecast_mae"] < metrics["previous_mae"]
    last = stats.agg(F.max("season")).first()[0]
    seen = {r.ID for r in stats.where((F.col("season") < last) & (F.col("gamesPlayed") > 0)).collect()}
    rows = {r.ID: r.forecast for r in result.scored.collect()}
    assert set(rows) == {r.ID for r in stats.where((F.col("season") == last) & (F.col("gamesPlayed") > 0)).collect()} & seen
    changed = stats.withColumns({c: F.when(F.col("season") == last, F.col(c) * 3 + 1).otherwise(F.col(c)) for c in players.PER_GAME})
    assert {r.ID: r.forecast for r in players.points_forecast(changed).scored.collect()} == pytest.approx(rows, abs=1e-6)
    assert players.points_forecast(stats.where(F.col("season") == last)) is None
