"""Basketball analyses: how many points does a player score per game, and does
a team win a game?

Players and team games come from the landed feed lines through
:mod:`tabular_insights.sources.feeds`. Splits hash the player ID or the game
ID with the seed, so all seasons of a player, or both rows of a game, fall on
the same side whatever the partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import absolute_error, as_label, position_code, round_half_up
from ..operators.aggregates import describe_columns, position_averages
from ..operators.evaluation import (
    area_under_roc,
    classification_aggs,
    coefficient_table,
    error_summary,
    regression_aggs,
    rounded_mae,
    importance_table,
    tree_rules,
)
from ..operators.features import assemble_features, assign_split
from ..operators.filters import find_players, model_frame
from ..operators.forests import repeated_accuracy
from ..operators.models import FitResult, fit_forest, fit_linear, fit_tree_regressor
from ..operators.reports import comparison_series, prediction_series, ranked_top
from ..session import read_table, scratch_path
from ..sources.feeds import GAME_STATS, ingest_player_stats, ingest_team_games, read_feed_lines
from ..sources.stability import read_stability_samples, stability_spread, write_stability_samples

# Player features, in the vector order of each model.
LINEAR_PLAYER_FEATURES = ["position", "height", "weight", "gamesPlayed", "minSecPG", "fgPct", "ftPct"]
TREE_PLAYER_FEATURES = ["weight", "height", "position", "fgPct", "ftPct", "minSecPG", "gamesPlayed"]
ROUNDED_TREE_PLAYER_FEATURES = ["gamesPlayed", "minSecPG", "fgPct", "ftPct", "position", "weight", "height"]
PROFILED_PLAYER_COLUMNS = ["pointsPG", "position", "height", "weight", "gamesPlayed", "minSecPG", "fgPct", "ftPct"]

# Box-score features of the win models. The full set includes Pts and
# PtsAgainst, which decide the label (a known leak); the short set does not.
WIN_FEATURES = [
    "Fg2PtMade", "Fg2PtPct", "Fg3PtMade", "Fg3PtPct", "FgMade", "FgPct", "FtAtt", "FtMade", "FtPct",
    "OffReb", "DefReb", "Ast", "Pts", "Tov", "Stl", "Blk", "BlkAgainst", "PtsAgainst", "Fouls", "FoulsDrawn",
]
SHORT_WIN_FEATURES = ["FgPct", "FtAtt", "Ast", "Pts", "Tov", "Stl", "Blk"]


def players_table(spark: SparkSession, tables_dir: str, height_unit: str = "feet_dot_inches") -> DataFrame:
    return ingest_player_stats(read_table(spark, tables_dir, "player_stat_lines"), height_unit).rows


def team_games_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_team_games(read_table(spark, tables_dir, "gamelog_lines")).rows


def _player_examples(players: DataFrame, features, train: float, seed: int) -> DataFrame:
    ex = model_frame(players, "pointsPG", features, ["season", "ID"])
    return assemble_features(assign_split(ex, train, ["ID"], seed), features).drop(*features)


def _fit_regression(players, features, fit, train, seed):
    data = _player_examples(players, features, train, seed).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit(data.filter(F.col("is_train")))
    scored = model.transform(data)
    train_mean = data.filter(F.col("is_train")).agg(F.avg("label")).first()[0]
    return data, model, scored, train_mean


def _metrics(spark, values: dict) -> DataFrame:
    return spark.createDataFrame(
        [(k, None if v is None else float(v)) for k, v in values.items()], "metric string, value double"
    )


def _test_errors(scored: DataFrame, train_mean: float) -> dict[str, Column]:
    te = ~F.col("is_train")
    return {
        "train_rows": F.count_if(~te),
        "test_rows": F.count_if(te),
        "test_mae": F.avg(F.when(te, absolute_error())),
        "baseline_mae": F.avg(F.when(te, F.abs(F.col("label") - F.lit(train_mean)))),
    }


def points_linear(players: DataFrame, train: float = 0.5, seed: int = 42) -> FitResult:
    """Least squares of points per game on seven features, with error and ranking metrics."""
    spark = players.sparkSession
    data, model, scored, train_mean = _fit_regression(players, LINEAR_PLAYER_FEATURES, lambda d: fit_linear(d), train, seed)
    tr = F.col("is_train")
    aggs = _test_errors(scored, train_mean)
    aggs = {
        "train_rows": aggs["train_rows"],
        "test_rows": aggs["test_rows"],
        **regression_aggs(prefix="train_", rows=tr),
        "test_mae": aggs["test_mae"],
        "baseline_mae": aggs["baseline_mae"],
    }
    row = scored.agg(*[c.alias(k) for k, c in aggs.items()]).first().asDict()
    test = scored.filter(~tr)
    row["auc"] = area_under_roc(test, "label", "prediction", 0.5)
    metrics = _metrics(spark, row)
    data.unpersist()
    res = FitResult(metrics, model, test, LINEAR_PLAYER_FEATURES)
    res.tables["coefficients"] = coefficient_table(spark, model, LINEAR_PLAYER_FEATURES)
    res.tables["error_summary"] = error_summary(test)
    res.tables["series"] = prediction_series(test, "prediction", 200, tiebreak=("ID", "season"))
    return res


def points_tree(players: DataFrame, train: float = 0.5, seed: int = 42, depth: int = 3, bins: int = 100) -> FitResult:
    """Depth-3 variance tree of points per game on seven features."""
    spark = players.sparkSession
    data, model, scored, train_mean = _fit_regression(
        players, TREE_PLAYER_FEATURES, lambda d: fit_tree_regressor(d, depth=depth, bins=bins, seed=seed), train, seed
    )
    aggs = _test_errors(scored, train_mean)
    metrics = _metrics(spark, scored.agg(*[c.alias(k) for k, c in aggs.items()]).first().asDict())
    data.unpersist()
    test = scored.filter(~F.col("is_train"))
    res = FitResult(metrics, model, test, TREE_PLAYER_FEATURES)
    res.tables["importances"] = importance_table(spark, model, TREE_PLAYER_FEATURES)
    res.tables["rules"] = tree_rules(spark, model, TREE_PLAYER_FEATURES)
    res.tables["error_summary"] = error_summary(test)
    res.tables["series"] = prediction_series(test, "label", 300, tiebreak=("ID", "season"))
    return res


def points_tree_rounded(players: DataFrame, train: float = 0.5, seed: int = 42, depth: int = 3, bins: int = 100) -> FitResult:
    """Depth-3 variance tree scored by the mean absolute error after rounding
    label and prediction to one decimal, half away from zero."""
    spark = players.sparkSession
    data, model, scored, _ = _fit_regression(
        players, ROUNDED_TREE_PLAYER_FEATURES, lambda d: fit_tree_regressor(d, depth=depth, bins=bins, seed=seed), train, seed
    )
    te = ~F.col("is_train")
    row = scored.agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(~te).alias("train_rows"),
        F.count_if(te).alias("test_rows"),
        rounded_mae(rows=te).alias("rounded_mae"),
    ).first().asDict()
    metrics = _metrics(spark, row)
    data.unpersist()
    test = scored.filter(te)
    res = FitResult(metrics, model, test, ROUNDED_TREE_PLAYER_FEATURES)
    res.tables["rules"] = tree_rules(spark, model, ROUNDED_TREE_PLAYER_FEATURES)
    res.tables["rounded_pairs"] = test.select(
        "season", "ID", round_half_up("label", 1).alias("label"), round_half_up("prediction", 1).alias("prediction")
    )
    return res


def _game_examples(games: DataFrame, features, train: float, seed: int) -> DataFrame:
    filled = games.na.fill(0, subset=list(GAME_STATS) + ["WinLoss"])
    ex = filled.select("game_id", "team_id", as_label("WinLoss").alias("label"), *features)
    return assemble_features(assign_split(ex, train, ["game_id"], seed), features).drop(*features)


def win_forest(games: DataFrame, train: float = 0.3, seed: int = 42, trees: int = 100, depth: int = 6, bins: int = 200, features=WIN_FEATURES) -> FitResult:
    """Random forest predicting a win from box-score statistics."""
    spark = games.sparkSession
    data = _game_examples(games, features, train, seed).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_forest(data.filter(F.col("is_train")), trees=trees, subset="all", depth=depth, bins=bins, seed=seed)
    scored = model.transform(data)
    test = ~F.col("is_train")
    aggs = {"train_rows": F.count_if(F.col("is_train"))} | classification_aggs(test=test)
    aggs.pop("majority_rate")
    row = scored.agg(*[c.alias(k) for k, c in aggs.items()]).first().asDict()
    metrics = _metrics(spark, row)
    data.unpersist()
    res = FitResult(metrics, model, scored.filter(test), list(features))
    res.tables["importances"] = importance_table(spark, model, list(features))
    return res


def model_stability(games: DataFrame, runs: int = 49, train: float = 0.3, depth: int = 6, bins: int = 200, trees: int = 100, features=SHORT_WIN_FEATURES) -> DataFrame:
    """Percent correct of a single tree and of a forest over repeated seeded runs.

    Run ``r`` uses seed ``r`` for the split by game and for both fits. All runs grow their
    trees together, level by level.
    """
    filled = games.na.fill(0, subset=list(GAME_STATS) + ["WinLoss"])
    examples = filled.select("game_id", as_label("WinLoss").alias("label"), *features)
    found = repeated_accuracy(examples, features, ["game_id"], runs, train, trees, depth, bins)
    return games.sparkSession.createDataFrame(found, "run int, tree_accuracy double, forest_accuracy double")


def stability_summary(runs: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of accuracy per model."""
    return describe_columns(runs, ["tree_accuracy", "forest_accuracy"])


def accuracy_series(runs: DataFrame) -> DataFrame:
    """Tree and forest accuracy per run as two named series ``(run, series, y)``."""
    return comparison_series(runs, "run", ["tree_accuracy", "forest_accuracy"])


def top_scorers(players: DataFrame, position: int | str = "SF", n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring player-seasons of one position, ranked from 1."""
    code = position if isinstance(position, int) else position_code(F.lit(position))
    rows = players.filter(F.col("position") == code)
    order = [F.col("pointsPG").desc(), F.col("ID").asc(), F.col("season").asc()]
    ranked = ranked_top(rows, order, n)
    return ranked.select("rank", *[c for c in players.columns])


def player_stat_profile(players: DataFrame) -> DataFrame:
    """Summary statistics of points per game and the seven model features."""
    return describe_columns(players, PROFILED_PLAYER_COLUMNS)


# --- (spark, tables_dir) jobs -------------------------------------------------


def run_read_feed_lines(spark, tables_dir, feed: str = "cumulative_player_stats"):
    table = {"cumulative_player_stats": "player_stat_lines", "team_gamelogs": "gamelog_lines"}[feed]
    return read_feed_lines(read_table(spark, tables_dir, table))


def run_ingest_player_stats(spark, tables_dir):
    return players_table(spark, tables_dir)


def run_ingest_team_games(spark, tables_dir):
    return team_games_table(spark, tables_dir)


def run_points_linear(spark, tables_dir):
    return points_linear(players_table(spark, tables_dir)).metrics


def run_points_tree(spark, tables_dir):
    return points_tree(players_table(spark, tables_dir)).metrics


def run_points_tree_rounded(spark, tables_dir):
    return points_tree_rounded(players_table(spark, tables_dir)).metrics


def run_win_forest(spark, tables_dir):
    return win_forest(team_games_table(spark, tables_dir)).metrics


def run_model_stability(spark, tables_dir):
    return model_stability(team_games_table(spark, tables_dir))


def run_comparison_series(spark, tables_dir):
    return accuracy_series(model_stability(team_games_table(spark, tables_dir)))


def run_read_stability_samples(spark, tables_dir, runs: int = 49):
    """Spread of the accuracies of repeated runs, written to a CSV file and read back."""
    path = scratch_path(spark, "stability-samples")
    write_stability_samples(model_stability(team_games_table(spark, tables_dir), runs=runs), path)
    return stability_spread(read_stability_samples(spark, path))


def run_find_players(spark, tables_dir):
    """Looks up the alphabetically first surname and the last team name present."""
    players = players_table(spark, tables_dir)
    surname = players.select(F.min("lastName")).scalar()
    team = players.select(F.max("team")).scalar()
    return find_players(players, surname, team)


def run_position_averages(spark, tables_dir):
    return position_averages(players_table(spark, tables_dir))


def run_top_scorers(spark, tables_dir):
    return top_scorers(players_table(spark, tables_dir))


def run_player_stat_profile(spark, tables_dir):
    return player_stat_profile(players_table(spark, tables_dir))
