"""Continuous ingestion of landed sports-feed files.

Landed files are read as a file stream. Each data line is keyed by its season
and a SHA-256 of its text, and ``dropDuplicates`` on that key in the state
store makes a retried file or a repeated line add nothing, in whichever batch
it arrives. Each micro-batch is parsed with the batch parser and written by
``foreachBatch`` into a folder named after its batch id, replacing that folder
if the batch is run again after a failure, so a restart from the checkpoint
neither loses nor repeats a line.

The team-games table is kept as an append log of batches; reading it keeps the
row of the latest batch for each ``(game_id, team_id)``, which makes a later
delivery of a game replace the earlier one (an upsert).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import FEED_LINES
from ..session import scratch_path
from ..sources.feeds import GAME_COLUMNS, PLAYER_COLUMNS, parse_player_stats, parse_team_games, read_feed_lines


@dataclass
class FeedSink:
    """Where a feed stream writes: typed rows, quarantine and the checkpoint."""

    rows: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "FeedSink":
        root = root.rstrip("/")
        return cls(f"{root}/rows", f"{root}/quarantine", f"{root}/checkpoint")


def feed_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     pattern: str | None = None) -> DataFrame:
    """Line files ``(file, line_no, line)`` landed in the folder ``source``
    (those matching ``pattern``, if given) as a stream of de-duplicated data
    lines with their season."""
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    lines = reader.parquet(source)
    data = read_feed_lines(lines).withColumn("_key", F.sha2(F.col("line"), 256))
    return data.dropDuplicates(["season", "_key"]).drop("_key")


def _write_batch(ingested, sink: FeedSink, batch_id: int) -> None:
    # The folder name carries the batch id; reading the table discovers it as a column.
    ingested.rows.write.mode("overwrite").parquet(f"{sink.rows}/batch_id={batch_id}")
    ingested.quarantine.write.mode("overwrite").parquet(f"{sink.quarantine}/batch_id={batch_id}")


def _run(stream: DataFrame, parse, sink: FeedSink, available_now: bool = True, timeout: float | None = None):
    def each(batch: DataFrame, batch_id: int):
        # Rows and quarantine both read the batch, so it is kept for the two writes.
        batch = batch.persist()
        try:
            _write_batch(parse(batch), sink, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", sink.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def start_player_stat_feed(spark, source: str, sink: FeedSink, max_files_per_trigger=None, available_now=True, timeout=None,
                      pattern=None):
    """Run the player-stat feed into ``sink`` (until caught up with ``available_now``)."""
    stream = feed_line_stream(spark, source, max_files_per_trigger, pattern)
    return _run(stream, parse_player_stats, sink, available_now, timeout)


def start_team_game_feed(spark, source: str, sink: FeedSink, max_files_per_trigger=None, available_now=True, timeout=None,
                      pattern=None):
    """Run the team game-log feed into ``sink`` (until caught up with ``available_now``)."""
    stream = feed_line_stream(spark, source, max_files_per_trigger, pattern)
    return _run(stream, parse_team_games, sink, available_now, timeout)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batches written so far, or an empty table of ``schema`` before the first."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


PLAYER_SCHEMA = (
    "season string, ID bigint, lastName string, firstName string, team string, position int, height double, "
    "weight int, pointsPG double, assistsPG double, reboundsPG double, fgPct double, ftPct double, "
    "minSecPG double, gamesPlayed int, batch_id int"
)
GAME_SCHEMA = "season string, game_id bigint, team_id bigint, " + ", ".join(
    f"{n} {'double' if n.endswith('Pct') else 'int'}" for n in GAME_COLUMNS[3:]
) + ", batch_id int"
QUARANTINE_SCHEMA = "file string, line_no int, line string, reason string, batch_id int"


def read_players_table(spark: SparkSession, sink: FeedSink) -> DataFrame:
    """The players table written by the feed: every appended row."""
    return _read(spark, sink.rows, PLAYER_SCHEMA).select(*PLAYER_COLUMNS)


def read_team_games_table(spark: SparkSession, sink: FeedSink) -> DataFrame:
    """The team-games table: the latest batch's row per ``(game_id, team_id)``."""
    df = _read(spark, sink.rows, GAME_SCHEMA)
    latest = Window.partitionBy("game_id", "team_id").orderBy(F.col("batch_id").desc(), F.col("season").desc())
    return df.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).select(*GAME_COLUMNS)


def read_quarantine(spark: SparkSession, sink: FeedSink) -> DataFrame:
    """Rejected lines with their reason and the batch that saw them."""
    return _read(spark, sink.quarantine, QUARANTINE_SCHEMA)


def table_source(tables_dir: str, name: str) -> str:
    """A table as a stream source. The braces make the path a glob pattern, which holds
    for a single file and for a folder of parts alike."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def run_stream_player_stat_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the player-stat line table into a fresh table and returns it."""
    sink = FeedSink.under(scratch_path(spark, "player-stat-feed"))
    start_player_stat_feed(spark, table_source(tables_dir, "player_stat_lines"), sink)
    return read_players_table(spark, sink)


def run_stream_team_game_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the team game-log line table into a fresh table and returns it."""
    sink = FeedSink.under(scratch_path(spark, "team-game-feed"))
    start_team_game_feed(spark, table_source(tables_dir, "gamelog_lines"), sink)
    return read_team_games_table(spark, sink)
