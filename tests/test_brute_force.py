"""Queries without reference SQL, checked against plain-Python versions."""

import csv
import re
from decimal import Decimal

import numpy as np
import pytest

from tabular_insights.plans import basketball, flights, media

from .frames import assert_same_rows

POSITIONS = {"G": 1, "PG": 1, "SG": 2, "F": 3, "SF": 3, "PF": 4, "C": 5}


def _num(text, kind):
    text = text.strip()
    try:
        if kind == "int":
            if not re.fullmatch(r"[+-]?\d+", text):
                return None
            v = int(text)
            return v if -(2 ** 31) <= v < 2 ** 31 else None
        if kind == "bigint":
            return int(text) if re.fullmatch(r"[+-]?\d+", text) else None
        return float(text) if text and text.lower() not in ("nan", "inf", "-inf", "infinity", "-infinity") else None
    except ValueError:
        return None


def _fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))


def _data_lines(table):
    seen = set()
    for r in table.collect():
        season = re.search(r"season=([^/]*)", r.file)
        season = season.group(1) if season else ""
        if r.line.startswith("#") or (season, r.line) in seen:
            continue
        seen.add((season, r.line))
        yield season, r.line


def test_players_match_python_parser(spark, root):
    lines = spark.read.parquet(f"{root}/odd/player_stat_lines.parquet")
    expected = []
    for season, line in _data_lines(lines):
        f = _fields(line)
        if len(f) < 24 or f[6].strip() == "":
            continue
        height = _num(f[6].replace('"', "").replace("'", "."), "double")
        values = [_num(f[1], "bigint"), height, _num(f[7], "int"), _num(f[19], "double"), _num(f[20], "double"),
                  _num(f[21], "double"), _num(f[23], "double"), _num(f[22], "double"), _num(f[18], "double"), _num(f[17], "int")]
        if any(v is None for v in values):
            continue
        pid, h, w, pts, ast, reb, fg, ft, mins, games = values
        expected.append((season, pid, f[2], f[3], f[16], POSITIONS.get(f[5], 0), h, w, pts, ast, reb, fg, ft, mins, games))
    got = [tuple(r) for r in basketball.players_table(spark, f"{root}/odd").collect()]
    assert_same_rows(got, expected)


GAME = [(0, "bigint"), (11, "bigint"), (19, "int"), (21, "double"), (24, "int"), (26, "double"), (29, "int"), (31, "double"),
        (32, "int"), (34, "int"), (36, "double"), (37, "int"), (39, "int"), (43, "int"), (45, "int"), (47, "int"), (49, "int"),
        (51, "int"), (53, "int"), (55, "int"), (57, "int"), (63, "int"), (65, "int"), (80, "int")]


def test_team_games_match_python_parser(spark, root):
    lines = spark.read.parquet(f"{root}/odd/gamelog_lines.parquet")
    expected = []
    for season, line in _data_lines(lines):
        f = _fields(line)
        if len(f) <= 80:
            continue
        values = [_num(f[i], kind) for i, kind in GAME]
        if any(v is None for v in values):
            continue
        expected.append((season, *values))
    got = [tuple(r) for r in basketball.team_games_table(spark, f"{root}/odd").collect()]
    assert_same_rows(got, expected)


def test_player_queries_match_pandas(spark, root):
    players = basketball.players_table(spark, f"{root}/sf0.01")
    pdf = players.toPandas()
    avg = {r.position: r for r in basketball.position_averages(players).collect()}
    for pos, g in pdf.groupby("position"):
        assert avg[pos].players == len(g)
        assert avg[pos].avg_points == pytest.approx(g.pointsPG.mean())
    top = [(r.rank, r.ID, r.season) for r in basketball.top_scorers(players, "SF", 10).collect()]
    sf = pdf[pdf.position == 3].sort_values(["pointsPG", "ID", "season"], ascending=[False, True, True]).head(10)
    assert sorted(top) == [(i + 1, r.ID, r.season) for i, r in enumerate(sf.itertuples())]
    name, team = pdf.lastName.iloc[0], pdf.team.iloc[-1]
    found = basketball.find_players(players, name, team).count()
    assert found == int(((pdf.lastName == name) | (pdf.team == team)).sum())
    assert basketball.find_players(players, "no such name", None).count() == 0


def test_spend_profile_map_matches_pandas(spark, root):
    t = spark.read.parquet(f"{root}/odd/transfers.parquet")
    pdf = t.toPandas()
    pdf = pdf[(pdf.transferType.isna() | (pdf.transferType != 31)) & pdf.media.notna()]
    expected = {}
    for (org, med), g in pdf.groupby(["organisation", "media"], dropna=False):
        vals = [v for v in g.amount if v is not None and v == v]
        expected.setdefault(org, {})[med] = sum(vals, Decimal("0.00")) if vals else None
    got = {r.organisation: r.profile for r in media.spend_profile_map(t).collect()}
    assert got == expected


def test_scoring_with_given_coefficients(spark, root):
    f, w = flights._fw(spark, f"{root}/sf0.001")
    coefs = [0.01 * (i + 1) for i in range(23)]
    scored = flights.score_delay_examples(f, w, 0.5, coefs).collect()
    examples = flights.delay_examples(f, w, "CA", "all", 35).collect()
    assert len(scored) == len(examples)
    expected = sorted(0.5 + sum(c * float(e[n]) for c, n in zip(coefs, flights.NO_MONTH_FEATURES)) for e in examples)
    assert sorted(r.prediction for r in scored) == pytest.approx(expected, rel=1e-12)


def test_hit_series_rows_are_late_hits(spark, root):
    f, w = flights._fw(spark, f"{root}/sf0.01")
    series = flights.hit_series(f, w, n=500, threshold=10).collect()
    assert len(series) <= 500
    assert [r.x for r in series] == list(range(len(series)))
    assert all(r.label == 1.0 and r.prediction >= 0.5 for r in series)
    assert all(a.prediction <= b.prediction for a, b in zip(series, series[1:]))
