"""Sports feeds landed as season files of CSV lines.

A feed is a folder ``<feed>/season=<season>/<name>.csv`` of headed CSV files.
The line tables used here hold ``(file, line_no, line)``; :func:`scan_landed_files`
builds that table from the files themselves. Parsing stays in the JVM: fields
are split by ``from_csv`` (quotes removed, doubled quotes collapsed) and typed
with ``try_cast``, and a line that fails is routed to a quarantine table with
its reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_height, position_code
from ..operators.joins import broadcast_if_small
from ..session import materialize
from .flights import parse_iso_date

FEEDS = {"cumulative_player_stats": "player_stat_lines", "team_gamelogs": "gamelog_lines"}

_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# A quoted field: a quote at the start of the line or after a comma, any run of
# non-quotes or doubled quotes, and a closing quote before a comma or the end. The run
# gives nothing back, so a field of any length needs no more of the matcher's stack.
_QUOTED_FIELD = r'(^|,)"(?:[^"]|"")*+"(?=,|$)'


def season_of(file: Column | str = "file") -> Column:
    """The text between ``season=`` and the next ``/`` of a landed file path."""
    f = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(f, r"season=([^/]*)", 1)


def field_count(line: Column | str = "line") -> Column:
    """Number of comma-separated fields, commas inside quoted fields excepted."""
    c = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(c, _QUOTED_FIELD, "$1"), ",", -1))


def scan_landed_files(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """``(file, line_no, line)`` from the landed files of one feed.

    Large files are read in splits. A line's number is its place within its split
    plus the lines of the splits before it; only one count per split is added up.
    """
    base = root.rstrip("/")
    raw = spark.read.text(f"{base}/{feed}/season=*/", lineSep="\n")
    rel = F.regexp_extract(F.col("_metadata.file_path"), rf"({feed}/season=.*)$", 1)
    # Ids of the rows of a split are consecutive. They depend on how the files were dealt
    # to tasks, so they are written once for both uses below.
    read = materialize(
        raw.select(
            rel.alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        )
    )
    splits = read.groupBy("file", "split").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("shift"))
    numbered = read.filter(F.col("line") != "").join(broadcast_if_small(starts), ["file", "split"])
    return numbered.select("file", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_feed_lines(lines: DataFrame, seasons: Sequence[str] | None = None) -> DataFrame:
    """Data lines of the chosen seasons (all by default), headers removed by
    content (a header line starts with ``#``). Retry copies and repeated lines
    pass unchanged."""
    out = lines.select(season_of("file").alias("season"), "file", "line_no", "line").filter(
        ~F.col("line").startswith("#")
    )
    if seasons is not None:
        out = out.filter(F.col("season").isin(*list(seasons)))
    return out


def _split(lines: DataFrame, n_fields: int) -> DataFrame:
    """Add ``_n`` (the field count) and ``_f`` (the fields as a struct).

    The parse goes through a one-row generator: the optimizer would otherwise
    inline it into every field reference of the later filters and parse each
    line once per kept field.
    """
    schema = ", ".join(f"f{i} string" for i in range(n_fields))
    parsed = F.struct(field_count("line").alias("_n"), F.from_csv(F.col("line"), schema, _CSV_OPTIONS).alias("_f"))
    return lines.select("*", F.inline(F.array(parsed)))


def _field(i: int) -> Column:
    return F.col(f"_f.f{i}")


def _text(i: int) -> Column:
    """A text field as delivered; an empty field is the empty string."""
    return F.when(F.col("_n") > i, F.coalesce(_field(i), F.lit("")))


def _number(i: int, type_: str) -> Column:
    return F.trim(_field(i)).try_cast(type_)


@dataclass
class Ingested:
    """Typed rows and the quarantined lines ``(file, line_no, line, reason)``."""

    rows: DataFrame
    quarantine: DataFrame


def _first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _route(parsed: DataFrame, values: dict[str, Column], checks, out_cols, on_error: str = "quarantine") -> Ingested:
    """Split parsed lines into typed rows and quarantined lines.

    The typed values and the first failed check come out of a one-row
    generator as plain columns. As aliased expressions they would let the
    optimizer's constraint inference grow with every field and check
    whenever the result is combined with another table (as in ``exceptAll``).
    """
    reason = _first_failure(checks)
    if on_error == "fail":
        # Any rejected line stops the job with its reason.
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("rejected line: "), reason)))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    typed = F.struct(*[v.alias(k) for k, v in values.items()], reason.alias("_reason"))
    tagged = parsed.select("season", "file", "line_no", "line", F.inline(F.array(typed)))
    rows = tagged.filter(F.col("_reason").isNull()).select(*out_cols)
    bad = tagged.filter(F.col("_reason").isNotNull()).select("file", "line_no", "line", F.col("_reason").alias("reason"))
    return Ingested(rows, bad)


# Kept player fields: (name, 0-based field index, type).
PLAYER_FIELDS = [
    ("ID", 1, "bigint"),
    ("lastName", 2, "text"),
    ("firstName", 3, "text"),
    ("team", 16, "text"),
    ("position", 5, "position"),
    ("height", 6, "height"),
    ("weight", 7, "int"),
    ("pointsPG", 19, "double"),
    ("assistsPG", 20, "double"),
    ("reboundsPG", 21, "double"),
    ("fgPct", 23, "double"),
    ("ftPct", 22, "double"),
    ("minSecPG", 18, "double"),
    ("gamesPlayed", 17, "int"),
]
PLAYER_COLUMNS = ["season"] + [n for n, _, _ in PLAYER_FIELDS]
PLAYER_FIELD_COUNT = 24


def first_copies(data: DataFrame) -> DataFrame:
    """Each line of a season once, at the smallest file and line number that has it."""
    first = F.min(F.struct("file", "line_no")).alias("_at")
    return data.groupBy("season", "line").agg(first).select("season", "_at.file", "_at.line_no", "line")


def ingest_player_stats(lines: DataFrame, height_unit: str = "feet_dot_inches", on_error: str = "quarantine") -> Ingested:
    """Typed player-season rows from cumulative player-stat lines.

    Lines equal in season and text count once. Lines with fewer than 24 fields
    are quarantined; lines with an empty height are dropped; a kept number that
    does not parse sends the line to quarantine (``on_error='fail'`` stops the
    job instead).
    """
    return parse_player_stats(first_copies(read_feed_lines(lines)), height_unit, on_error)


def parse_player_stats(data: DataFrame, height_unit: str = "feet_dot_inches", on_error: str = "quarantine") -> Ingested:
    """Type player-stat data lines that are already de-duplicated."""
    parsed = _split(data, PLAYER_FIELD_COUNT)
    short = F.col("_n") < PLAYER_FIELD_COUNT
    no_height = F.coalesce(F.trim(_field(6)), F.lit("")) == ""
    parsed = parsed.filter(short | ~no_height)
    values = {}
    checks = [(short, f"fewer than {PLAYER_FIELD_COUNT} fields")]
    for name, i, kind in PLAYER_FIELDS:
        if kind == "text":
            values[name] = _text(i)
            continue
        if kind == "position":
            values[name] = position_code(_field(i))
            continue
        if kind == "height":
            values[name] = parse_height(_field(i), height_unit)
        else:
            values[name] = _number(i, kind)
        checks.append((values[name].isNull(), f"field {i} ({name}) does not parse"))
    return _route(parsed, values, checks, PLAYER_COLUMNS, on_error)


# Kept team game-log fields: (name, 0-based field index, type).
GAME_FIELDS = [
    ("game_id", 0, "bigint"),
    ("team_id", 11, "bigint"),
    ("Fg2PtMade", 19, "int"),
    ("Fg2PtPct", 21, "double"),
    ("Fg3PtMade", 24, "int"),
    ("Fg3PtPct", 26, "double"),
    ("FgMade", 29, "int"),
    ("FgPct", 31, "double"),
    ("FtAtt", 32, "int"),
    ("FtMade", 34, "int"),
    ("FtPct", 36, "double"),
    ("OffReb", 37, "int"),
    ("DefReb", 39, "int"),
    ("Ast", 43, "int"),
    ("Pts", 45, "int"),
    ("Tov", 47, "int"),
    ("Stl", 49, "int"),
    ("Blk", 51, "int"),
    ("BlkAgainst", 53, "int"),
    ("PtsAgainst", 55, "int"),
    ("Fouls", 57, "int"),
    ("PlusMinus", 63, "int"),
    ("FoulsDrawn", 65, "int"),
    ("WinLoss", 80, "int"),
]
GAME_COLUMNS = ["season"] + [n for n, _, _ in GAME_FIELDS]
# Fields that only some analyses of games need.
MORE_GAME_FIELDS = {"game_date": (1, "date"), "opponent_id": (15, "bigint"), "venue": (16, "text")}
GAME_STATS = [n for n, _, _ in GAME_FIELDS[2:] if n not in ("PlusMinus", "WinLoss")]


def parse_team_games(data: DataFrame, on_error: str = "quarantine", more: Sequence[str] = ()) -> Ingested:
    """Type team game-log data lines (already de-duplicated), quarantining a
    line that lacks a kept field or has one that does not parse. ``more`` names
    further fields to keep, of ``MORE_GAME_FIELDS``."""
    fields = GAME_FIELDS + [(name, *MORE_GAME_FIELDS[name]) for name in more]
    needed = max(i for _, i, _ in fields) + 1
    parsed = _split(data, needed)
    values, checks = {}, []
    for name, i, kind in fields:
        checks.append((F.col("_n") <= i, f"field {i} ({name}) missing"))
        if kind == "text":
            values[name] = _text(i)
            continue
        values[name] = parse_iso_date(F.trim(_field(i))) if kind == "date" else _number(i, kind)
        checks.append((values[name].isNull(), f"field {i} ({name}) does not parse"))
    # Report a short line by its first missing field before any parse failure.
    checks = [c for c in checks if "missing" in c[1]] + [c for c in checks if "parse" in c[1]]
    return _route(parsed, values, checks, [*GAME_COLUMNS, *more], on_error)


def ingest_team_games(lines: DataFrame, on_error: str = "quarantine", more: Sequence[str] = ()) -> Ingested:
    """Typed box-score rows, one per team per game, with the win label.

    Lines equal in season and text count once, so a retried file adds nothing.
    """
    return parse_team_games(first_copies(read_feed_lines(lines)), on_error, more)


def write_ingested(ingested: Ingested, path: str, mode: str = "errorifexists") -> str:
    """Write typed rows to ``<path>/rows`` (partitioned by season) and the
    quarantine to ``<path>/quarantine``."""
    base = path.rstrip("/")
    ingested.rows.write.mode(mode).partitionBy("season").parquet(f"{base}/rows")
    ingested.quarantine.write.mode(mode).parquet(f"{base}/quarantine")
    return base
