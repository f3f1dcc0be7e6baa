"""Streams over landed files: late and repeated files, stop and restart."""

import glob
import os
import shutil
import uuid

from pyspark.sql import functions as F

from tabular_insights.sources.feeds import ingest_player_stats, ingest_team_games
from tabular_insights.streaming.feeds import (
    FeedSink,
    read_players_table,
    read_quarantine,
    read_team_games_table,
    start_player_stat_feed,
    start_team_game_feed,
)
from tabular_insights.streaming.spend import read_spend_table, start_spend_by_quarter

from .frames import assert_same_rows


def land(df, folder, parts):
    """Land each part of ``df`` as a new file, in order, in ``folder/landed``."""
    for part in parts:
        tag = uuid.uuid4().hex
        src = f"{folder}/staged-{tag}"
        df.filter(part).coalesce(1).write.parquet(src)
        for j, f in enumerate(sorted(glob.glob(f"{src}/*.parquet"))):
            shutil.copy(f, f"{folder}/landed/{tag}-{j}.parquet")


def _landing(scratch):
    os.makedirs(f"{scratch}/landed", exist_ok=True)
    return f"{scratch}/landed"


def test_tables_are_empty_before_the_first_batch(spark, scratch):
    sink = FeedSink.under(f"{scratch}/nothing")
    assert read_players_table(spark, sink).count() == 0
    assert read_team_games_table(spark, sink).count() == 0
    assert read_quarantine(spark, sink).count() == 0


def test_team_game_stream_restart_matches_batch(spark, root, scratch):
    lines = spark.read.parquet(f"{root}/odd/gamelog_lines.parquet")
    seasons = sorted(r[0] for r in lines.select(F.regexp_extract("file", "season=([^/]*)", 1)).distinct().collect())
    landing = _landing(scratch)
    sink = FeedSink.under(f"{scratch}/out")
    # first run: the later seasons land first
    land(lines, scratch, [F.col("file").contains(s) for s in reversed(seasons[2:])])
    start_team_game_feed(spark, landing, sink, max_files_per_trigger=1)
    # restart: the early seasons arrive late, and one season's file lands a second time
    land(lines, scratch, [F.col("file").contains(s) for s in seasons[:2]] + [F.col("file").contains(seasons[-1])])
    start_team_game_feed(spark, landing, sink, max_files_per_trigger=1)
    expected = ingest_team_games(lines)
    got = read_team_games_table(spark, sink)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.rows.collect()])
    q = read_quarantine(spark, sink).select("file", "line_no", "reason")
    assert q.count() == expected.quarantine.count()


def test_player_stream_counts_each_line_once(spark, root, scratch):
    lines = spark.read.parquet(f"{root}/odd/player_stat_lines.parquet")
    landing = _landing(scratch)
    sink = FeedSink.under(f"{scratch}/out")
    land(lines, scratch, [F.col("line_no") % 2 == 0])
    start_player_stat_feed(spark, landing, sink, max_files_per_trigger=1)
    land(lines, scratch, [F.col("line_no") % 2 == 1, F.lit(True)])
    start_player_stat_feed(spark, landing, sink, max_files_per_trigger=1)
    expected = ingest_player_stats(lines).rows
    got = read_players_table(spark, sink)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_spend_stream_counts_late_rows_once(spark, root, scratch):
    t = spark.read.parquet(f"{root}/odd/transfers.parquet")
    landing = _landing(scratch)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    # later quarters first; the early quarters arrive after a restart
    land(t, scratch, [F.col("period") >= 20161, F.col("period") >= 20151])
    start_spend_by_quarter(spark, landing, table, checkpoint, max_files_per_trigger=1)
    first = read_spend_table(spark, table)
    assert first.count() > 0
    land(t, scratch, [(F.col("period") < 20151) | F.col("period").isNull()])
    start_spend_by_quarter(spark, landing, table, checkpoint, max_files_per_trigger=1)
    got = read_spend_table(spark, table)
    # the 2016+ rows were landed twice (in both first files), so count them twice in the batch answer
    doubled = t.unionByName(t.filter(F.col("period") >= 20161))
    expected = doubled.groupBy("period", "transferType").agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_spend_table_is_empty_before_the_first_batch(spark, scratch):
    got = read_spend_table(spark, f"{scratch}/no-table")
    assert got.count() == 0 and got.columns == ["period", "transferType", "transfers", "amount"]


def test_continuous_trigger_drains_and_stops(spark, root, scratch):
    t = spark.read.parquet(f"{root}/sf0.001/transfers.parquet")
    landing = _landing(scratch)
    land(t, scratch, [F.lit(True)])
    query = start_spend_by_quarter(spark, landing, f"{scratch}/table", f"{scratch}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_spend_table(spark, f"{scratch}/table")
    expected = t.groupBy("period", "transferType").agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_streams_read_tables_stored_as_folders(spark, root, scratch):
    from tabular_insights.streaming.feeds import run_stream_player_stat_feed, run_stream_team_game_feed
    from tabular_insights.streaming.spend import run_stream_spend_by_quarter

    jobs = {
        "transfers": run_stream_spend_by_quarter,
        "player_stat_lines": run_stream_player_stat_feed,
        "gamelog_lines": run_stream_team_game_feed,
    }
    for name, job in jobs.items():
        spark.read.parquet(f"{root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        from_file, from_folder = job(spark, f"{root}/sf0.001"), job(spark, scratch)
        assert from_folder.count() > 0
        assert_same_rows(from_folder.collect(), from_file.collect())
