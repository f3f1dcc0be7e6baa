"""Feed files read in several splits."""

from pathlib import Path

from tabular_insights.sources.feeds import scan_landed_files


def test_line_numbers_are_exact_in_a_file_of_many_splits(spark, scratch):
    # Made-up lines of different lengths; some are empty and some end in a carriage return.
    for season, n in (("2019", 1500), ("2020", 40)):
        folder = Path(scratch) / "team_gamelogs" / f"season={season}"
        folder.mkdir(parents=True)
        lines = ["" if k % 97 == 5 else f"{season},{k},{'x' * (k % 50)}" for k in range(n)]
        (folder / "log.csv").write_bytes(b"".join(line.encode() + (b"\r\n" if k % 3 else b"\n") for k, line in enumerate(lines)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(f"{scratch}/team_gamelogs").rdd.getNumPartitions() > 5
        rows = scan_landed_files(spark, scratch, "team_gamelogs").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {
        (f"team_gamelogs/season={season}/log.csv", k + 1, f"{season},{k},{'x' * (k % 50)}")
        for season, n in (("2019", 1500), ("2020", 40))
        for k in range(n)
        if k % 97 != 5
    }
    assert len(rows) == len(expected) and {(r.file, r.line_no, r.line) for r in rows} == expected
