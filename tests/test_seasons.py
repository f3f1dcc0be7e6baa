"""Team ratings, league tables and forecasts against numpy and plain Python."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import seasons

GAMES = "season string, game_id long, team_id long, opponent_id long, game_date date, venue string, WinLoss int, PlusMinus int"


@pytest.fixture(scope="module")
def games(spark, root):
    return seasons.season_games(spark, f"{root}/sf0.1", ("opponent_id", "game_date", "venue")).cache()


def _least_squares(rows):
    """Ratings of the smallest length, which average 0 in every group of linked teams."""
    teams = sorted({t for r in rows for t in r[:2]})
    design = np.zeros((len(rows), len(teams)))
    for k, (team, opponent, _) in enumerate(rows):
        design[k, teams.index(team)] += 1
        design[k, teams.index(opponent)] -= 1
    return dict(zip(teams, np.linalg.pinv(design) @ np.array([r[2] for r in rows], float)))


def test_ratings_equal_least_squares_on_unconnected_groups(spark):
    rng = np.random.default_rng(2)
    # Two leagues that never meet, a pair of teams, a long chain, and a team that met only itself.
    pairs = [(a, b) for lo in (0, 10) for a in range(lo, lo + 6) for b in range(lo, lo + 6) if a != b and rng.random() < 0.6]
    pairs += [(30, 31), (30, 31)] + [(40 + k, 41 + k) for k in range(40)] + [(90, 90)]
    rows = [("s1", k, a, b, date(2015, 1, 1), "Home", int(m > 0), int(m)) for k, ((a, b), m) in enumerate(zip(pairs, rng.integers(-30, 30, len(pairs))))]
    got = {r.team_id: r for r in seasons.team_strength(spark.createDataFrame(rows, GAMES)).collect()}
    expected = _least_squares([(r[2], r[3], r[7]) for r in rows])
    assert {t: r.rating for t, r in got.items()} == pytest.approx(expected, abs=1e-6)
    assert got[80].games == 0 and got[30].games == 2 and got[90].rating == 0


def test_ratings_of_given_seasons(games):
    rows = defaultdict(list)
    for r in games.collect():
        rows[r.season].append((r.team_id, r.opponent_id, r.PlusMinus))
    got = defaultdict(dict)
    for r in seasons.team_strength(games).collect():
        got[r.season][r.team_id] = r.rating
        assert 0 <= r.wins <= r.games == sum(t == r.team_id for t, _, _ in rows[r.season])
    assert got.keys() == rows.keys() and len(rows) > 2
    for season, own in rows.items():
        assert got[season] == pytest.approx(_least_squares(own), abs=1e-6)


def test_standings_equal_a_replay_of_the_season(spark, root):
    games = seasons.season_games(spark, f"{root}/sf0.01", ("game_date",))
    played = defaultdict(lambda: defaultdict(list))
    for r in games.collect():
        played[r.season][r.team_id].append((r.game_date, r.game_id, int(r.WinLoss == 1)))
    expected = {}
    for season, teams in played.items():
        for day in {g[0] for own in teams.values() for g in own}:
            results = {t: [w for d, _, w in sorted(own) if d <= day] for t, own in teams.items()}
            results = {t: own for t, own in results.items() if own}
            top = max(2 * sum(own) - len(own) for own in results.values())
            for team, own in results.items():
                better = sum(Fraction(sum(o), len(o)) > Fraction(sum(own), len(own)) for o in results.values())
                run = next((k for k, w in enumerate(reversed(own)) if w != own[-1]), len(own))
                expected[season, day, team] = (sum(own), len(own) - sum(own), better + 1, (top - 2 * sum(own) + len(own)) / 2, run if own[-1] else -run)
    got = {(r.season, r.date, r.team_id): tuple(r)[3:] for r in seasons.season_standings(games).collect()}
    assert got == expected and len(got) > 500


def test_histories_hold_earlier_days_only(games):
    rows = [r for r in games.collect() if r.season == "2015-2016"]
    by_team = defaultdict(list)
    for r in rows:
        by_team[r.team_id].append(r)
    got = {(r.game_id, r.team_id): r for r in seasons.forecast_examples(games).where("season = '2015-2016'").collect()}
    for r in rows[:300]:
        own, theirs = ([g for g in by_team[t] if g.game_date < r.game_date] for t in (r.team_id, r.opponent_id))
        example = got.get((r.game_id, r.team_id))
        assert (example is None) == (not own or not theirs)
        if example:
            assert example.history_games == len(own) and example.at_home == (r.venue == "Home")
            assert [example.Pts, example.opponent_Blk] == pytest.approx([np.mean([g.Pts for g in own]), np.mean([g.Blk for g in theirs])])


def test_forecasts_do_not_know_the_future(games):
    season = games.agg(F.max("season")).first()[0]
    days = sorted(r[0] for r in games.where(F.col("season") == season).select("game_date").distinct().collect())
    cut = days[len(days) // 2]
    later = (F.col("season") == season) & (F.col("game_date") >= F.lit(cut))
    changed = games.withColumns({c: F.when(later, 1 - F.col(c) if c == "WinLoss" else F.col(c) * 3).otherwise(F.col(c)) for c in ("WinLoss", "Pts", "Ast")})
    first, second = (seasons.win_forecast(g, trees=20) for g in (games, changed))
    until = games.where((F.col("season") == season) & (F.col("game_date") <= F.lit(cut + timedelta(0)))).select("game_id", "team_id")
    a, b = ({(r.game_id, r.team_id): r.probability for r in f.scored.join(until, ["game_id", "team_id"]).collect()} for f in (first, second))
    assert a == pytest.approx(b, abs=1e-12) and len(a) > 100
    means = {r.won: r.p for r in first.scored.groupBy("won").agg(F.avg("probability").alias("p")).collect()}
    assert means[1] > means[0]
    metrics = {r.metric: r.value for r in first.metrics.collect()}
    assert metrics["test_rows"] == first.scored.count() and 50 < metrics["accuracy"] <= 100
    values = [r.value for r in first.tables["importances"].orderBy("position").collect()]
    assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1)
    assert seasons.win_forecast(games.where(F.col("season") == season)) is None
