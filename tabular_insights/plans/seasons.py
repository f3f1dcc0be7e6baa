"""Seasons of team games: how strong is each team, who leads on which day, and who will win
the next game?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.evaluation import accuracy_report, importance_table
from ..operators.features import fit_pipeline
from ..operators.models import FitResult, forest_classifier
from ..session import read_table
from ..sources.feeds import ingest_team_games

# What a team's earlier games tell, as means.
HISTORY = ["WinLoss", "FgPct", "FtAtt", "Ast", "Pts", "Tov", "Stl", "Blk"]
FORECAST_FEATURES = [*HISTORY, *[f"opponent_{c}" for c in HISTORY], "at_home"]


def season_games(spark: SparkSession, tables_dir: str, more: tuple[str, ...]) -> DataFrame:
    """Team games with further fields; lines where one of these does not parse are left out."""
    return ingest_team_games(read_table(spark, tables_dir, "gamelog_lines"), more=more).rows


# --- team strength --------------------------------------------------------------


def linked_groups(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that a chain of edges links it to."""
    group = np.arange(n)
    while True:
        least = np.minimum(group[left], group[right])
        after = group.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if (after == group).all():
            return group
        group = after


def fair_ratings(n: int, team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Least-squares ratings of ``n`` teams, averaging 0 in each group linked by games.

    There is one entry per pair of a team and an opponent, with the number of its games and
    the sum of their margins. The equations are solved by conjugate gradients, which need no
    matrix, so memory grows with the pairs that met.
    """

    def pull(ratings: np.ndarray) -> np.ndarray:
        apart = games * (ratings[team] - ratings[opponent])
        return np.bincount(team, apart, n) - np.bincount(opponent, apart, n)

    ratings = np.zeros(n)
    rest = np.bincount(team, margin, n) - np.bincount(opponent, margin, n)
    met = np.maximum(np.bincount(team, games, n) + np.bincount(opponent, games, n), 1)
    step = rest / met
    size, enough = rest @ step, 1e-24 * (rest @ (rest / met))
    for _ in range(20 * n + 100):
        if size <= enough:
            break
        pulled = pull(step)
        length = size / (step @ pulled)
        ratings += length * step
        rest -= length * pulled
        before, size = size, rest @ (rest / met)
        step = rest / met + size / before * step
    group = linked_groups(n, team, opponent)
    return ratings - (np.bincount(group, ratings, n) / np.maximum(np.bincount(group, minlength=n), 1))[group]


def _rate_season(pairs: pd.DataFrame) -> pd.DataFrame:
    codes, teams = pd.factorize(pd.concat([pairs["team_id"], pairs["opponent_id"]]), sort=True)
    team, opponent = codes[: len(pairs)], codes[len(pairs) :]
    real = team != opponent
    ratings = fair_ratings(len(teams), team[real], opponent[real], pairs["games"].to_numpy(float)[real], pairs["margin"].to_numpy(float)[real])
    counts = {c: np.bincount(team, pairs[c], len(teams)).astype("int64") for c in ("games", "wins")}
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": teams, **counts, "rating": ratings})


def team_strength(games: DataFrame) -> DataFrame:
    """Every team's rating in points, corrected for the opponents it met.

    A team's rating less its opponent's comes as near as possible to the margins of all team
    games of the season. Games are first summed per pair of teams, so the task that rates a
    season sees one row for each two teams that met, however often they did.
    """
    pairs = games.groupBy("season", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("WinLoss") == 1).alias("wins"), F.sum("PlusMinus").alias("margin")
    )
    return pairs.groupBy("season").applyInPandas(_rate_season, "season string, team_id long, games long, wins long, rating double")


# --- standings ------------------------------------------------------------------


def season_standings(games: DataFrame) -> DataFrame:
    """The league table after each day of play, for every team that has played by then."""
    order = Window.partitionBy("season", "team_id").orderBy("game_date", "game_id", "won")
    played = games.select("season", "team_id", "game_date", "game_id", (F.col("WinLoss") == 1).cast("int").alias("won"))
    place = F.row_number().over(order)
    # Games since the last other result belong to one run.
    numbered = played.withColumns({"place": place, "turned": F.when(F.col("won") != F.lag("won").over(order), place)})
    runs = numbered.withColumn("run", F.col("place") - F.coalesce(F.last("turned", True).over(order), F.lit(1)) + 1)
    days = runs.groupBy("season", "team_id", "game_date").agg(
        F.sum("won").alias("day_wins"), F.sum(1 - F.col("won")).alias("day_losses"),
        F.max_by(F.when(F.col("won") == 1, F.col("run")).otherwise(-F.col("run")), "place").alias("day_streak"),
    )
    first = days.groupBy("season", "team_id").agg(F.min("game_date").alias("since"))
    grid = days.select("season", "game_date").distinct().join(first, "season").where("game_date >= since").drop("since")
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date")
    table = grid.join(days, ["season", "team_id", "game_date"], "left").select(
        "season", "game_date", "team_id",
        F.sum(F.coalesce("day_wins", F.lit(0))).over(so_far).alias("wins"),
        F.sum(F.coalesce("day_losses", F.lit(0))).over(so_far).alias("losses"),
        F.last("day_streak", True).over(so_far).cast("int").alias("streak"),
    )
    day = Window.partitionBy("season", "game_date")
    lead = F.col("wins") - F.col("losses")
    return table.select(
        "season", F.col("game_date").alias("date"), "team_id", "wins", "losses",
        F.rank().over(day.orderBy((F.col("wins") / (F.col("wins") + F.col("losses"))).desc())).alias("standing"),
        ((F.max(lead).over(day) - lead) / 2).alias("games_back"), "streak",
    )


# --- forecasts ------------------------------------------------------------------


def histories(games: DataFrame) -> DataFrame:
    """For every team and date it plays or meets an opponent on: the number of its earlier
    games of the season and the means of ``HISTORY`` over them."""
    stats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in HISTORY]
    played = games.select("season", "team_id", "game_date", F.lit(1).alias("n"), *stats)
    asked = games.select("season", F.col("opponent_id").alias("team_id"), "game_date", F.lit(0).alias("n"), *[F.lit(0.0).alias(c) for c in HISTORY])
    days = played.unionByName(asked).groupBy("season", "team_id", "game_date").agg(*[F.sum(c).alias(c) for c in ("n", *HISTORY)])
    before = Window.partitionBy("season", "team_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select("season", "team_id", "game_date", F.sum("n").over(before).alias("games"), *[F.sum(c).over(before).alias(c) for c in HISTORY])
    return sums.where("games > 0").select("season", "team_id", "game_date", "games", *[(F.col(c) / F.col("games")).alias(c) for c in HISTORY])


def forecast_examples(games: DataFrame) -> DataFrame:
    """Team games with what both teams' earlier games tell; neither history is empty."""
    past = histories(games)
    own = past.withColumnRenamed("games", "history_games")
    theirs = past.drop("games").withColumnsRenamed({"team_id": "opponent_id", **{c: f"opponent_{c}" for c in HISTORY}})
    rows = games.select("season", "game_id", "team_id", "opponent_id", "game_date", F.col("WinLoss").alias("won"), (F.col("venue") == "Home").cast("int").alias("at_home"))
    return rows.join(own, ["season", "team_id", "game_date"]).join(theirs, ["season", "opponent_id", "game_date"])


def win_forecast(games: DataFrame, seed: int = 42, trees: int = 100, depth: int = 6, bins: int = 200) -> FitResult | None:
    """Forecast the games of the last season from the seasons before it.

    Every feature is known on the eve of the game. ``scored`` has one row per forecast;
    ``metrics`` the accuracy at a probability of one half. There is no model, and the result
    is None, when only one season has games with a history.
    """
    spark = games.sparkSession
    examples = forecast_examples(games).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = games.agg(F.max("season")).first()[0]
        # Trees are grown from samples that depend on the order of the rows, so it is fixed.
        earlier = examples.where(F.col("season") < F.lit(last)).withColumn("label", F.col("won").cast("double")).orderBy("season", "game_id", "team_id")
        if earlier.isEmpty():
            return None
        forest = forest_classifier(trees=trees, subset="all", depth=depth, bins=bins, seed=seed)
        model = fit_pipeline(earlier, [VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"), forest])
        judged = model.transform(examples.where(F.col("season") == last))
        scored = judged.select(
            "season", "game_id", "team_id", F.col("history_games").cast("long").alias("history_games"), vector_to_array("probability")[1].alias("probability"), "won"
        )
        guess = scored.select(F.col("won").alias("label"), (F.col("probability") > 0.5).cast("int").alias("prediction"))
        result = FitResult(accuracy_report(guess), model, scored, FORECAST_FEATURES)
        result.tables["importances"] = importance_table(spark, model.stages[-1], FORECAST_FEATURES)
        return result
    finally:
        examples.unpersist()


def run_team_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of all teams and seasons."""
    return team_strength(season_games(spark, tables_dir, ("opponent_id",)))


def run_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables of all seasons and days."""
    return season_standings(season_games(spark, tables_dir, ("game_date",)))


def run_win_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of winning for the team games of the last season."""
    result = win_forecast(season_games(spark, tables_dir, ("opponent_id", "game_date", "venue")))
    schema = "season string, game_id long, team_id long, history_games long, probability double, won int"
    return result.scored if result else spark.createDataFrame([], schema)
