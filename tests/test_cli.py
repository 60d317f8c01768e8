"""Test the CLI commands end to end on two small synthetic deliveries."""

import zipfile

import pytest

from rooftally.cli import main, get_named_queries
from rooftally.plans.backfill import read_dated_mart
from rooftally.plans.history import CHANGE_FEED
from rooftally.plans.maintenance import CurrentHousesTable
from rooftally.streaming.deliveries import FilesToMart
from tests.helpers import DAY_1, DAY_2, DAY_3, assert_same_rows, make_csv_bytes

DELIVERIES = {
    DAY_1: ["1,,,1965,900,7,Юг,,first,,,", "2,,,1890,80,,Юг,,second,,,", "-3"],
    DAY_3: ["1,,,1965,950,7,Юг,,first,,,", "2,,,1890,80,,Юг,,second,,,"],
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def root(run, lake, tmp_path):
    """Land both deliveries and return the CLI arguments for their storage root."""
    for day, lines in DELIVERIES.items():
        with zipfile.ZipFile(tmp_path / "houses.zip", "w") as archive:
            archive.writestr("houses.csv", make_csv_bytes(*lines))
        run("land", "--root", lake.root, "--date", day, "--inbox", tmp_path)
    return "--root", lake.root


def test_daily_commands_end_to_end(spark, run, lake, root, tmp_path):
    mart_args = "--mart", "houses_by_command", "--mart-location", tmp_path / "mart"
    assert "raw/20240228/houses.csv" in run("validate", *root)
    assert "|1   |first  |900.0 |" in run("daily", *root, "--date", DAY_1, *mart_args)
    assert "|2024-03-02|1927.5   |" in run("transform", *root, "--date", DAY_3)
    run("load", *root, "--date", DAY_3, *mart_args)
    run("load", *root, "--date", DAY_3, *mart_args, "--unseen")
    assert spark.table(mart_args[1]).count() == 4
    assert "second" not in run("rank", *mart_args, "--min-square", 80)
    assert "Kept 3 distinct" in run("compact", *root, *mart_args)

    for day in DELIVERIES:
        run("upsert", *root, "--date", day)
        run("history", *root, "--date", day)
        run("summarize", *root, "--date", day, "--output", tmp_path / f"summary-{day}")
    run("restore", *root, "--date", DAY_2, "--output", tmp_path / "restored")

    def read_output(name, *columns):
        return spark.read.parquet(str(tmp_path / name)).select(*columns)

    assert_same_rows(
        CurrentHousesTable(lake).read().select("square"), [(950.0,), (80.0,)]
    )
    assert_same_rows(
        lake.dated_table(CHANGE_FEED).read(),
        [(1, "changed", "square", DAY_3), (-3, "removed", None, DAY_3)],
    )
    assert_same_rows(
        read_output(f"summary-{DAY_3}", "objects_count", "max_square"), [(4, 950.0)]
    )
    assert_same_rows(
        read_output("restored", "run_date", "house_id", "square"),
        [(DAY_2, 1, 900.0), (DAY_2, 2, 80.0), (DAY_2, -3, None)],
    )


def test_full_delivery_and_summary_initialized_from_mart(spark, run, root, tmp_path):
    mart_args = "--mart", "houses_by_delivery", "--mart-location", tmp_path / "mart"
    assert "[first, second]" in run(
        "deliver", *root, "--date", DAY_2, "--inbox", tmp_path, *mart_args
    )
    run("transform", *root, "--date", DAY_3)
    assert "Recovered 0 of 0" in run("recover", *root, "--date", DAY_3, *mart_args)
    run(
        "summarize",
        *root,
        "--date",
        DAY_3,
        *mart_args,
        "--output",
        tmp_path / "summary",
    )
    assert spark.read.parquet(str(tmp_path / "summary")).first().objects_count == 4
    assert run("upsert", *root, "--date", DAY_2, "--keep", 1) == ""
    assert run("upsert", *root, "--date", DAY_3, "--keep", 1).endswith(
        "version-0000000001\n"
    )


def test_backfill_and_reload(run, lake, root, tmp_path):
    assert "5 row(s)" in run("ingest", *root)
    assert "1 day(s)" in run("backfill", *root, "--last", DAY_2)
    (tmp_path / "lake/raw/20240228/late.csv").write_bytes(make_csv_bytes("9"))
    run("reload", *root, "--date", DAY_1)
    assert_same_rows(read_dated_mart(lake).select("house_id"), [(1,), (2,), (9,)])


def test_watch_streams_files_to_mart(run, lake, root):
    run("watch", *root)
    assert FilesToMart(lake).read().count() == 4


def test_queries_are_listed_and_run_by_name(run, capsys, sample_dir):
    assert "objects_count" in run("query", "top_regions", "--tables", sample_dir)
    for arguments in (["--help"], ["no_such_query", "--tables", sample_dir]):
        with pytest.raises(SystemExit):
            run("query", *arguments)
    captured = capsys.readouterr()
    assert all(name in captured.out for name in get_named_queries())
    assert "there is no query" in captured.err
