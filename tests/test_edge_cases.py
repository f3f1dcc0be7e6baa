"""Small hand-built tables for the corner cases of each operator."""

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.columns import format_money, parse_height, position_code, round_half_up, threshold_label
from tabular_insights.operators.evaluation import accuracy_report
from tabular_insights.operators.filters import (
    exclude_keywords,
    filter_airport_stations,
    filter_keywords,
    filter_periods,
    filter_transfer_types,
)
from tabular_insights.operators.reports import top_shares
from tabular_insights.plans.flights import delay_examples, flight_weather_daily
from tabular_insights.schemas import FLIGHTS, TRANSFERS, WEATHER
from tabular_insights.sources.feeds import ingest_player_stats, ingest_team_games
from tabular_insights.sources.flights import load_flights, parse_iso_date, read_flights
from tabular_insights.sources.transfers import read_transfers


def values(df, col):
    if isinstance(col, int):
        return [r[col] for r in df.collect()]
    return [r[0] for r in df.select(col).collect()]


def one_col(spark, vals, type_="string"):
    return spark.createDataFrame([(v,) for v in vals], f"v {type_}")


def transfers(spark, rows):
    return spark.createDataFrame(rows, TRANSFERS)


def test_transfer_types_exclude_fee_and_keep_null(spark):
    df = transfers(spark, [("o", "AT-1", "m", t, 20141, Decimal("1.00")) for t in (2, 4, 31, 7, None)])
    assert sorted(values(filter_transfer_types(df), "transferType"), key=lambda v: (v is None, v)) == [2, 4, 7, None]


def test_keywords_are_case_sensitive(spark):
    df = one_col(spark, ["Bundesministerium", "Ministerium", "Bundeskanzleramt"]).withColumnRenamed("v", "organisation")
    assert values(filter_keywords(df), "organisation") == ["Bundesministerium", "Bundeskanzleramt"]


def test_exclusion_all_versus_any(spark):
    df = one_col(spark, ["Bundesministerium"]).withColumnRenamed("v", "organisation")
    assert values(exclude_keywords(df, match="all"), "organisation") == ["Bundesministerium"]
    assert values(exclude_keywords(df, match="any"), "organisation") == []


def test_periods_skip_handover_quarter(spark):
    df = one_col(spark, [20134, 20141, 20162, 20163, None], "int").withColumnRenamed("v", "period")
    assert values(filter_periods(df), "period") == [20141, 20163]


def test_airport_stations_match_air_case_sensitively(spark):
    df = one_col(spark, ["BAY AIRPORT", "FAIRFIELD", "Airport"]).withColumnRenamed("v", "NAME")
    assert values(filter_airport_stations(df), "NAME") == ["BAY AIRPORT", "FAIRFIELD"]


def test_top_shares_thresholds_are_inclusive_on_raw_numbers(spark):
    rows = [
        ("o1", "AT-1", "m1", 4.96, Decimal("60000.00")),
        ("o2", "AT-1", "m1", 5.0, Decimal("60000.00")),
        ("o3", "AT-1", "m2", 50.0, Decimal("49999.60")),
        ("o4", "AT-1", "m3", 50.0, Decimal("50000.00")),
    ]
    df = spark.createDataFrame(rows, "organisation string, federalState string, media string, pct double, sumMediaTotal decimal(28,2)")
    df = df.withColumn("sumMediaByOrg", F.col("sumMediaTotal"))
    got = [(r.rank, r.organisation) for r in top_shares(df).orderBy("rank").collect()]
    assert got == [(1, "o2"), (2, "o4")]


def test_threshold_label_is_strict_and_guards_null_and_nan(spark):
    df = spark.createDataFrame([(10.0,), (10.5,), (None,), (float("nan"),)], "d double")
    assert values(df.select(threshold_label("d", 10)), 0) == [0.0, 1.0, 0.0, 0.0]


def test_formatting_and_rounding(spark):
    row = spark.range(1).select(format_money(F.lit(2.5)).alias("f"), round_half_up(F.lit(0.25), 1).alias("r")).first()
    assert row.f == "2"
    assert float(row.r) == 0.3


def test_height_parsing(spark):
    df = one_col(spark, ["6'1\"", "6'10\"", " 6'8\" ", "abc"])
    assert values(df.select(parse_height("v")), 0)[:3] == [6.1, 6.1, 6.8]
    assert values(df.select(parse_height("v", "inches")), 0) == [73.0, 82.0, 80.0, None]


def test_position_codes(spark):
    df = one_col(spark, ["G", "PG", "SG", "F", "SF", "PF", "C", "G-F", "sf", None])
    assert values(df.select(position_code("v")), 0) == [1, 1, 2, 3, 3, 4, 5, 0, 0, 0]


def test_accuracy_report_and_empty_input(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    got = {r.metric: r.value for r in accuracy_report(df).collect()}
    assert got["accuracy"] == 75.0 and got["majority_rate"] == 50.0
    empty = {r.metric: r.value for r in accuracy_report(df.limit(0)).collect()}
    assert empty["accuracy"] is None


def test_dates_malformed_become_null(spark):
    df = one_col(spark, ["2017-02-28", "2017-02-30", "03/08/2017", "", None, "2017-1-5"])
    assert [str(v) if v else None for v in values(df.select(parse_iso_date("v")), 0)] == ["2017-02-28", None, None, None, None, None]


def _csv(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_flight_csv_times_and_trailing_comma(spark, scratch):
    header = ",".join(f.name for f in FLIGHTS.fields) + ","
    base = '2017,1,1,2,1,2017-01-02,19393,12478,"CA",12892,"{dep}",5.0,5.0,"{arr}",0.00,100.00,1,'
    lines = [header, base.format(dep="0550", arr="2400"), base.format(dep="", arr="0001")]
    df = read_flights(spark, _csv(f"{scratch}/flights", lines))
    got = [(r.CRS_DEP_TIME, r.CRS_ARR_TIME) for r in load_flights(df).collect()]
    assert sorted(got, key=str) == sorted([(5, 24), (None, 0)], key=str)


def test_transfers_csv_round_trip(spark, root, scratch):
    src = spark.read.parquet(f"{root}/odd/transfers.parquet")
    path = f"{scratch}/transfers"
    src.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_transfers(spark, path)
    # CSV cannot tell an empty string from NULL, so compare with empty strings as NULL.
    def norm(df):
        return df.select(*[F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])
    assert norm(src).exceptAll(norm(back)).count() == 0
    assert norm(back).exceptAll(norm(src)).count() == 0


def test_station_grain_versus_day_grain(spark):
    f_rows = [
        (2017, 1, 1, 2, 1, "2017-01-02", 1, 2, "CA", 3, 900, 20.0, 20.0, 1100, 0.0, 100.0, 1),
        (2017, 1, 1, 2, 1, "2017-01-02", 1, 2, "CA", 4, 1000, 0.0, 0.0, 1200, 0.0, 100.0, 1),
        (2017, 1, 1, 3, 2, "2017-01-03", 1, 2, "CA", 4, 1000, 0.0, 0.0, 1200, 0.0, 100.0, 1),
    ]
    w_rows = [(f"S{i}", f"X{i} AIRPORT", "2017-01-02", None, float(i), None, None, None, None, None, None,
               1 if i == 0 else None, *[None] * 9) for i in range(3)]
    flights = spark.createDataFrame(f_rows, FLIGHTS)
    weather = spark.createDataFrame(w_rows, WEATHER)
    assert delay_examples(flights, weather, "CA", "all", 10).count() == 6
    daily = flight_weather_daily(flights, weather).collect()
    assert len(daily) == 2
    assert {r.PRCP for r in daily} == {1.0} and {r.WT01 for r in daily} == {1}


# A made-up player-stat line in the feed's 24-field layout.
PLAYER = '1,{id},Last,First,5,{pos},{height},{weight},1990-01-01,30,"Akron, OH",USA,N,7,AB,City,Team,10,900.0,12.5,1.0,2.0,75.0,45.0'


def test_player_lines_quoting_drops_and_quarantine(spark):
    lines = [
        ("cumulative_player_stats/season=2015-2016-regular/a.csv", 1, "#Seq,#ID"),
        ("cumulative_player_stats/season=2015-2016-regular/a.csv", 2, PLAYER.format(id=1, pos="SF", height='"6\'10"""', weight="220")),
        ("cumulative_player_stats/season=2015-2016-regular/a.csv", 3, PLAYER.format(id=2, pos="C", height="", weight="230")),
        ("cumulative_player_stats/season=2015-2016-regular/a.csv", 4, PLAYER.format(id=3, pos="G-F", height='"6\'1"""', weight="abc")),
        ("cumulative_player_stats/season=2015-2016-regular/a.csv", 5, "1,4,Short,Line"),
        ("cumulative_player_stats/season=2015-2016-regular/a-retry.csv", 2, PLAYER.format(id=1, pos="SF", height='"6\'10"""', weight="220")),
        ("cumulative_player_stats/season=2015-2016-regular/a.csv", 6, PLAYER.format(id=5, pos="PG", height='"6\'2"""', weight=" 199 ")),
    ]
    res = ingest_player_stats(spark.createDataFrame(lines, "file string, line_no int, line string"))
    rows = {r.ID: r for r in res.rows.collect()}
    assert sorted(rows) == [1, 5]
    assert rows[1].height == 6.1 and rows[1].position == 3 and rows[1].team == "Team" and rows[1].ftPct == 75.0
    assert rows[5].weight == 199
    bad = sorted((r.line_no, r.reason) for r in res.quarantine.collect())
    assert [b[0] for b in bad] == [4, 5]


def _game_line(game, team, f19="37", f20="37.0", cut=None):
    """A made-up game-log line: field i holds i, apart from the fields set here."""
    fields = [str(i) for i in range(84)]
    fields[0], fields[11] = str(game), str(team)
    fields[19], fields[20], fields[80] = f19, f20, "1"
    fields = fields[:cut] if cut else fields
    return ",".join(fields)


def test_game_lines_quarantine_and_unchecked_fields(spark):
    # Deliberately broken lines, made up for the test.
    f = "team_gamelogs/season=2016-2017-regular/b.csv"
    lines = [
        (f, 1, "#Game ID,#Date"),
        (f, 2, _game_line(1, 10)),
        (f, 3, _game_line(1, 11, f19="--")),
        (f, 4, _game_line(2, 10, cut=60)),
        (f, 5, _game_line(2, 11, f20="x")),
        ("team_gamelogs/season=2016-2017-regular/b-retry.csv", 2, _game_line(1, 10)),
    ]
    res = ingest_team_games(spark.createDataFrame(lines, "file string, line_no int, line string"))
    assert sorted((r.game_id, r.team_id) for r in res.rows.collect()) == [(1, 10), (2, 11)]
    assert sorted(r.line_no for r in res.quarantine.collect()) == [3, 4]
    assert all(not math.isnan(r.Fg2PtPct) for r in res.rows.collect())


def test_fail_mode_stops_on_a_rejected_line(spark):
    lines = [("cumulative_player_stats/season=2015-2016-regular/a.csv", 2, PLAYER.format(id=3, pos="G", height='"6\'1"""', weight="abc"))]
    res = ingest_player_stats(spark.createDataFrame(lines, "file string, line_no int, line string"), on_error="fail")
    with pytest.raises(Exception, match="rejected line"):
        res.rows.collect()


def test_pivot_report_fills_empty_cells(spark):
    from tabular_insights.operators.aggregates import pivot_shares

    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0)], "organisation string, media string, pct double")
    got = [tuple(r) for r in pivot_shares(df).collect()]
    assert got == [("a", 1.0, 2.0), ("b", 3.0, 0.0)]


def test_join_daily_weather_grains(spark):
    f_rows = [(2017, 1, 1, 2, 1, "2017-01-02", 1, 2, "CA", 3, 900, 20.0, 20.0, 1100, 0.0, 100.0, 1)] * 2
    w_rows = [(f"S{i}", f"X{i}", "2017-01-02", None, float(i), *[None] * 6, *[None] * 10) for i in range(3)]
    from tabular_insights.plans.flights import join_daily_weather

    flights = spark.createDataFrame(f_rows, FLIGHTS)
    weather = spark.createDataFrame(w_rows, WEATHER)
    assert join_daily_weather(flights, weather, "station").count() == 6
    assert join_daily_weather(flights, weather, "day").count() == 2


def test_broadcast_only_within_size_limits(spark):
    from tabular_insights.operators.joins import broadcast_if_small, value_bytes

    df = spark.createDataFrame([("abc", 1), (None, 2)], "s string, n int")
    assert value_bytes(df) == 2 * 8 * 2 + 3

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, max_rows=1))
    assert not hinted(broadcast_if_small(df, max_bytes=10))


def test_scan_landed_files_numbers_lines(spark, scratch):
    from tabular_insights.sources.feeds import read_feed_lines, scan_landed_files

    # Made-up landed files in the feed's folder layout.
    for season, name, body in [("2015-2016-regular", "a.csv", "#h\n1,x\n2,y\n"), ("2016-2017-regular", "a.csv", "#h\r\n3,z\r\n")]:
        folder = f"{scratch}/team_gamelogs/season={season}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="") as fh:
            fh.write(body)
    lines = scan_landed_files(spark, scratch, "team_gamelogs")
    got = sorted((r.file, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("team_gamelogs/season=2015-2016-regular/a.csv", 1, "#h"),
        ("team_gamelogs/season=2015-2016-regular/a.csv", 2, "1,x"),
        ("team_gamelogs/season=2015-2016-regular/a.csv", 3, "2,y"),
        ("team_gamelogs/season=2016-2017-regular/a.csv", 1, "#h"),
        ("team_gamelogs/season=2016-2017-regular/a.csv", 2, "3,z"),
    ]
    data = read_feed_lines(lines, seasons=["2016-2017-regular"]).collect()
    assert [(r.season, r.line) for r in data] == [("2016-2017-regular", "3,z")]


def test_written_tables_read_back(spark, root, scratch):
    from tabular_insights.session import write_table
    from tabular_insights.sources.feeds import write_ingested

    lines = spark.read.parquet(f"{root}/sf0.001/gamelog_lines.parquet")
    res = ingest_team_games(lines)
    base = write_ingested(res, f"{scratch}/games")
    back = spark.read.parquet(f"{base}/rows").select(*res.rows.columns)
    assert back.exceptAll(res.rows).count() == 0 and res.rows.exceptAll(back).count() == 0
    flown = load_flights(spark.read.parquet(f"{root}/sf0.001/flights.parquet"))
    path = write_table(flown, f"{scratch}/flown", partition_by=["MONTH"])
    back = spark.read.parquet(path)
    assert back.count() == flown.count() and {"FL_DATE", "flight_date"} <= set(back.columns)


@pytest.mark.parametrize("table", ["flights", "weather"])
def test_flight_and_weather_csv_round_trip(spark, root, scratch, table):
    from tabular_insights.sources.flights import read_weather

    src = spark.read.parquet(f"{root}/odd/{table}.parquet")
    path = f"{scratch}/{table}"
    (src.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(path))
    back = (read_flights if table == "flights" else read_weather)(spark, path)

    def norm(df):
        return df.select(*[F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])

    assert norm(src).exceptAll(norm(back)).count() == 0
    assert norm(back).exceptAll(norm(src)).count() == 0


def test_single_state_trend_fails_when_not_unique(spark):
    from tabular_insights.plans.media import state_spend_trend, state_spend_trends

    # one quarter only: year and quarter do not vary, so the fit is not unique
    rows = [("o", "AT-6", "m", 2, 20151, Decimal(f"{v}.00")) for v in (10, 20, 30)]
    df = transfers(spark, rows)
    with pytest.raises(ValueError, match="not unique"):
        state_spend_trend(df, "AT-6")
    r = state_spend_trends(df).first()
    assert r.rows == 3 and r.intercept is None and r.rmse is None and r.r2 is None
    # 'at-6' is a different state string and has no rows
    with pytest.raises(ValueError):
        state_spend_trend(df, "at-6")


def test_quarter_outliers_with_one_quarter(spark):
    from tabular_insights.plans.media import quarter_outliers

    df = transfers(spark, [("o", "AT-1", "m", 2, 20151, Decimal("5.00")), ("o", "AT-1", "m", 31, 20151, Decimal("7.00"))])
    got = quarter_outliers(df).collect()
    assert [(r.period, r.total, r.z, r.outlier) for r in got] == [(20151, Decimal("12.00"), None, False)]


def test_every_position_code_has_a_row(spark):
    from tabular_insights.operators.aggregates import position_averages

    df = spark.createDataFrame([(3, 10.0, 1.0, 2.0), (3, 20.0, 3.0, 4.0)], "position int, pointsPG double, assistsPG double, reboundsPG double")
    got = {r.position: (r.players, r.avg_points) for r in position_averages(df).collect()}
    assert got == {0: (0, None), 1: (0, None), 2: (0, None), 3: (2, 15.0), 4: (0, None), 5: (0, None)}


def test_cluster_session_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from tabular_insights.session import scratch_root

    # A stand-in for a session on a cluster manager, with no checkpoint folder configured.
    fake = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(fake)


def test_configured_checkpoint_folder_is_used(spark):
    from tabular_insights.session import scratch_path, scratch_root

    root = spark.conf.get("spark.checkpoint.dir")
    assert scratch_root(spark) == root.rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-")


def test_printed_report_formats_after_filtering(spark):
    from tabular_insights.plans.media import printed_dependence_report

    rows = [("o1", "AT-1", "m", 2, 20151, Decimal("1234567.49")), ("o2", "AT-1", "m", 2, 20151, Decimal("15765432.51"))]
    got = printed_dependence_report(transfers(spark, rows)).collect()
    assert [(r.rank, r.organisation, r.sumMediaByOrg, r.sumMediaTotal, r.pct) for r in got] == [
        (1, "o1", "1,234,567", "17,000,000", "7.3"),
        (2, "o2", "15,765,433", "17,000,000", "92.7"),
    ]


def test_fill_missing_replaces_null_and_nan_in_numbers_only(spark):
    from tabular_insights.operators.filters import fill_missing

    df = spark.createDataFrame([(None, float("nan"), None), (2, 1.5, "x")], "i int, d double, s string")
    got = [tuple(r) for r in fill_missing(df).orderBy("i").collect()]
    assert got == [(0, 0.0, None), (2, 1.5, "x")]


def test_long_quoted_fields_are_counted(spark):
    from tabular_insights.sources.feeds import field_count

    # Made-up lines with one very long quoted field.
    long = [("a," + '"' + "x," * 60_000 + '"' + ",b",), ("a," + '"' + '""' * 50_000 + '"' + ",b",)]
    counts = spark.createDataFrame(long, "line string").select(field_count("line")).collect()
    assert [c[0] for c in counts] == [3, 3]


def test_quarantine_names_the_first_copy_of_a_line(spark):
    header = "cumulative_player_stats/season=2016-2017-regular/"
    rows = [(header + "b.csv", 2, "1,short"), (header + "a-retry.csv", 7, "1,short"), (header + "a-retry.csv", 3, "1,short")]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string").repartition(3)
    found = ingest_player_stats(lines).quarantine.collect()
    assert [(r.file, r.line_no) for r in found] == [(header + "a-retry.csv", 3)]


def test_trend_of_equal_amounts_has_no_r2(spark):
    from decimal import Decimal

    from tabular_insights.plans.media import state_spend_trend

    rows = [("o", "AT-6", "m", 2, period, Decimal("10.00")) for period in (20131, 20132, 20143, 20151, 20154)]
    schema = "organisation string, federalState string, media string, transferType int, period int, amount decimal(18,2)"
    metrics = {r["name"]: r["value"] for r in state_spend_trend(spark.createDataFrame(rows, schema))[0].collect()}
    assert metrics["r2"] is None and abs(metrics["rmse"]) < 1e-9 and abs(metrics["year"]) < 1e-9


def test_settled_clusters_are_stable_after_a_single_fit_step(spark):
    from tabular_insights.operators.clustering import centres_of, settle, squared_distance

    xs = [0.0, 1.0, 2.0, 3.0, 10.0, 11.0, 12.0, 30.0, 31.0, 45.0]
    start = spark.createDataFrame([([x], k % 3) for k, x in enumerate(xs)], "x array<double>, cluster int")
    settled = settle(start)
    centres = {r["cluster"]: r["centre"][0] for r in centres_of(settled).collect()}
    for row in settled.collect():
        own = abs(row["x"][0] - centres[row["cluster"]])
        assert all(own <= abs(row["x"][0] - c) + 1e-9 for c in centres.values())
