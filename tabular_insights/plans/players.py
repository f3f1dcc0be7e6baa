"""Players over several seasons: how many points will a player score next season?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.evaluation import metrics_of
from ..operators.features import assemble_features
from ..operators.models import FitResult, fit_linear
from ..session import cached, read_table
from ..sources.feeds import ingest_player_stats

# What a season tells about a player, as means per game.
PER_GAME = ["pointsPG", "assistsPG", "reboundsPG", "minSecPG", "fgPct", "ftPct"]
FORECAST_FEATURES = ["previous", "usual", "seasons", "previous_games", *[f"previous_{c}" for c in PER_GAME[1:]]]


def player_seasons(stats: DataFrame) -> DataFrame:
    """One row per player and season, with means weighted by games played.

    Rows without games are left out; a player who changed teams has several rows a season.
    """
    games = F.col("gamesPlayed")

    def mean(c: str) -> Column:
        known = F.when(~F.isnan(c), games)
        return F.try_divide(F.sum(known * F.col(c)), F.sum(known)).alias(c)

    return stats.where(games > 0).groupBy("season", "ID").agg(F.sum(games).alias("games"), *[mean(c) for c in PER_GAME])


def season_histories(seasons: DataFrame) -> DataFrame:
    """Points of each player's season next to what the player's earlier seasons tell."""
    order = Window.partitionBy("ID").orderBy("season")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    games = F.sum("games").over(earlier)
    past = {
        "previous": F.lag("pointsPG").over(order),
        "usual": F.sum(F.col("pointsPG") * F.col("games")).over(earlier) / games,
        "seasons": F.count(F.lit(1)).over(earlier).cast("double"),
        "previous_games": F.lag("games").over(order).cast("double"),
        **{f"previous_{c}": F.lag(c).over(order) for c in PER_GAME[1:]},
    }
    rows = seasons.where("pointsPG is not null").select("season", "ID", F.col("pointsPG").alias("points"), *[v.alias(k) for k, v in past.items()])
    return rows.where("previous is not null").na.fill(0.0, subset=FORECAST_FEATURES)


def points_forecast(stats: DataFrame) -> FitResult | None:
    """Forecast the points per game of the last season from the seasons before it.

    Least squares on all earlier seasons of players who had played before. ``scored`` has one
    row per player of the last season with an earlier one, ``metrics`` the mean absolute
    errors of the forecast and of the previous season's points. The result is None if no
    player has two seasons before the last.
    """
    with cached(player_seasons(stats)) as seasons:
        last = seasons.agg(F.max("season")).first()[0]
        examples = assemble_features(season_histories(seasons), FORECAST_FEATURES).withColumnRenamed("points", "label")
        known = examples.where(F.col("season") < F.lit(last))
        if known.isEmpty():
            return None
        model = fit_linear(known)
    scored = model.transform(examples.where(F.col("season") == last)).select(
        "season", "ID", "previous", F.col("prediction").alias("forecast"), F.col("label").alias("points")
    )
    errors = {f"{c}_mae": F.avg(F.abs(F.col(c) - F.col("points"))) for c in ("forecast", "previous")}
    return FitResult(metrics_of(scored, {"players": F.count(F.lit(1)), **errors}), model, scored, FORECAST_FEATURES)


def run_points_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual points of the last season's players."""
    result = points_forecast(ingest_player_stats(read_table(spark, tables_dir, "player_stat_lines")).rows)
    return result.scored if result else spark.createDataFrame([], "season string, ID long, previous double, forecast double, points double")
