"""Tests for readers, writers and tables. All input files, including corrupt ones, are synthetic."""

import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col, expr, spark_partition_id

from rooftally.plans.ingest import (
    FILE_QUARANTINE,
    RAW_TABLE,
    ingest_days,
    read_accepted,
    validate_days,
)
from rooftally.queries import files, streams
from rooftally.sources import blobs, raw, staged
from rooftally.sources.filesystem import Folder
from rooftally.sources.lake import Lake
from rooftally.sources.landing import land_files
from rooftally.sources.staged import read_staged, write_staged_day
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    INF,
    NAN,
    assert_same_rows,
    make_csv_bytes,
    delivery,
    make_df,
    write_tables,
)
from tests.plain_csv import parse_delivered_rows


def land(lake, *deliveries):
    return land_files(lake, make_df(lake.spark, "raw_files", list(deliveries)))


def ids(df):
    return sorted(row.house_id for row in df.collect())


def test_landing_preserves_bytes_and_stays_in_date_directory(lake, tmp_path):
    content = make_csv_bytes("1")
    land(
        lake,
        delivery("a.csv", content),
        {**delivery("", content), "file_path": "../../../b.csv"},
    )
    landed = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {path.parent for path in landed} == {Path(lake.root, "raw/20240228")}
    assert [path.read_bytes() for path in landed if path.suffix != ".path"] == [
        content
    ] * 2
    assert Path(lake.root, "raw/20240228/a.csv").read_bytes() == content


def test_preserves_long_cyrillic_file_name(lake):
    file = delivery("Реестр жилых домов " * 5 + "(1).csv", make_csv_bytes("1"))
    land(lake, file)
    assert Path(lake.root, file["file_path"]).exists()
    assert ingest_days(lake).first().file_path == file["file_path"]


@pytest.mark.parametrize(
    "query",
    [files.raw_csv_scan, files.raw_file_validation, streams.stream_files_to_mart],
)
def test_arbitrary_file_names_round_trip(spark, tmp_path, query):
    names = [
        "Реестр жилых домов Московской области, часть № 1+2.csv",
        "Реестр жилых домов, часть № 1+2 " * 20 + ".csv",
        "выгрузка/a=1/100% #1.csv",
        "выгрузка",
        "a.csv",
        "a.csv/b.csv",
        ".hidden",
        "a:b\n\x00*.csv",
        "renamed~" + "0" * 64,
    ]
    deliveries = [delivery(name, make_csv_bytes("1")) for name in names]
    actual_df = query(spark, write_tables(tmp_path, raw_files=deliveries)).select(
        "file_path"
    )
    assert_same_rows(actual_df, [(file["file_path"],) for file in deliveries])


@pytest.mark.parametrize("block_bytes", [2**22, 2**16, 400])
def test_parses_quoted_carriage_returns_and_ragged_records(
    lake, monkeypatch, block_bytes
):
    monkeypatch.setattr(raw, "BLOCK_BYTES", block_bytes)
    land(
        lake,
        delivery(
            "a.csv",
            make_csv_bytes('1,1,2,1990,"5\r",,,,,,,', '2,,,,,,,,,,,"x\r"', "3,,,,6\r7"),
        ),
        delivery("b.csv", make_csv_bytes('"\r",,,,,,,,,,,', end="\r\n")),
        delivery(
            "c.csv",
            make_csv_bytes("4,,,,8" + "," * 200_000 + '"9\n,"', "5,,,,,,,,,,,y"),
        ),
    )
    assert_same_rows(
        ingest_days(lake).select("house_id", "square", "description"),
        [
            (1, "5\r", None),
            (2, None, "x\r"),
            (3, "6\r7", None),
            (4, "8", None),
            (5, None, "y"),
        ]
        + [(None, None, None)],
    )
    assert_same_rows(
        validate_days(lake).select("status", "records", "ragged_records"),
        [("ok", 3, 1), ("ok", 1, 0), ("ok", 2, 1)],
    )


def test_ingests_single_multiple_or_all_days(lake):
    land(
        lake,
        *(
            delivery("a.csv", make_csv_bytes(str(d.day)), d)
            for d in (DAY_1, DAY_2, DAY_3)
        ),
    )
    assert ids(ingest_days(lake, [DAY_2])) == [29]
    assert ids(ingest_days(lake, [DAY_1, DAY_2])) == [28, 29]
    assert lake.dated_table(RAW_TABLE).days() == [DAY_1, DAY_2]
    assert ids(ingest_days(lake)) == [2, 28, 29]


@pytest.mark.parametrize(
    ("encoding", "codec"),
    [
        ("UTF-8", "utf-8"),
        ("UTF-8", "utf-8-sig"),
        ("UTF-16LE", "utf-16-le"),
        ("UTF-16BE", "utf-16-be"),
        ("UTF-32", "utf-32"),
    ],
)
def test_ingests_non_default_encodings(lake, encoding, codec, either_way):
    land(
        lake,
        delivery("a.csv", f'{raw.HEADER}\r\n7,,,,,,Север,,"а,\nб"\r\n'.encode(codec)),
    )
    df = ingest_days(lake, encoding=encoding).select("house_id", "region", "address")
    assert_same_rows(df, [(7, "Север", "а,\nб")])


def test_preserves_names_of_externally_landed_files(lake):
    folder = Path(lake.root, "raw/20240228")
    folder.mkdir(parents=True)
    (folder / "дома a+b 5%.csv").write_bytes(make_csv_bytes("1"))
    (folder / "плохой файл.csv").write_bytes(make_csv_bytes("2", header="id"))
    df = ingest_days(lake).select("file_path", "house_id")
    assert_same_rows(df, [("raw/20240228/дома a+b 5%.csv", 1)])


def test_corrupt_files_do_not_block_ingestion(lake, either_way):
    land(
        lake,
        delivery("good.csv", make_csv_bytes("1")),
        delivery("open_quote.csv", make_csv_bytes('2,,,"never closed', "3")),
        delivery("bad_bytes.csv", make_csv_bytes("4") + b"\x00\xd8\x41"),
        delivery("very_wide.csv", make_csv_bytes("5" + "," * 30_000)),
    )
    assert validate_days(lake).filter("status = 'ok'").count() == 4
    assert ids(ingest_days(lake).filter(col("file_path").endswith("good.csv"))) == [1]


def test_rejected_files_are_copied_to_quarantine(lake):
    invalid_csv = make_csv_bytes("2", header="id")
    land(
        lake,
        delivery("a.csv", make_csv_bytes("1")),
        delivery("b.csv", invalid_csv),
        delivery("c.csv", b""),
    )
    assert ids(ingest_days(lake)) == [1]
    quarantine = lake.dated_table(FILE_QUARANTINE)
    assert_same_rows(
        quarantine.read().select("file_path", "rejection", "content"),
        [
            ("raw/20240228/b.csv", "bad_header", invalid_csv),
            ("raw/20240228/c.csv", "empty", b""),
        ],
    )
    assert len(list(Path(lake.root, "raw/20240228").iterdir())) == 3

    land(
        lake,
        delivery("b.csv", make_csv_bytes("2")),
        delivery("c.csv", make_csv_bytes("3")),
    )
    assert ids(ingest_days(lake)) == [1, 2, 3]
    assert quarantine.read().isEmpty()


def test_quarantines_all_blocks_of_large_rejected_file(lake, tiny_blocks):
    invalid_csv = make_csv_bytes(*map(str, range(2000)), header="id")
    land(lake, delivery("a.csv", invalid_csv))
    assert ingest_days(lake).isEmpty()
    blocks = lake.dated_table(FILE_QUARANTINE).read().orderBy("start").collect()
    assert len(blocks) > 25
    assert b"".join(block.content for block in blocks) == invalid_csv


def test_files_with_reordered_blocks_are_not_duplicates(lake, tiny_blocks):
    block_1 = b"1" * raw.BLOCK_BYTES
    block_2 = b"2" * raw.BLOCK_BYTES
    contents = {
        "a.csv": block_1 + block_2,
        "b.csv": block_2 + block_1,
        "c.csv": block_1 + block_2,
    }
    land(lake, *(delivery(name, content) for name, content in contents.items()))
    duplicates_df = (
        validate_days(lake).filter("copy_of IS NOT NULL").select("file_path", "copy_of")
    )
    assert_same_rows(duplicates_df, [("raw/20240228/c.csv", "raw/20240228/a.csv")])


@pytest.mark.parametrize(("codec", "end"), [("utf-16-le", "\r\n"), ("utf-16-be", "\n")])
def test_splits_large_file_on_record_boundaries(lake, tiny_blocks, codec, end):
    rng = random.Random(5)
    # In UTF-16, U+0A0A encodes to two line feed bytes and U+2222 to two quote bytes.
    fields = ["дом", "", '5" труба', '"а\n1,2\n"', '"\\"\n\\\\"', '"\n,"']
    fields += ["ਊ∢🏠", "c:\\", '\uffff"\\']
    lines = [",".join([str(n), *rng.choices(fields, k=4)]) for n in range(300)]
    lines[100] = '100,,,"' + "строка\n" * 200 + "я" * 700 + '"'
    file = delivery("houses.csv", make_csv_bytes(*lines, end=end, codec=codec))
    land(lake, file)

    df = read_accepted(lake, [DAY_1])

    assert_same_rows(df, [row.values() for row in parse_delivered_rows([file])])
    assert ids(df) == list(range(300))
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    assert len(partition_counts) >= min(4, lake.spark.sparkContext.defaultParallelism)


def test_block_parsing_of_short_lines_matches_whole_file_parsing(lake, tiny_blocks):
    rng = random.Random(9)
    # The quotes in the third and fourth values are ambiguous: each could open or close a field.
    fields = [
        "",
        "я",
        '"\n"',
        '",\r\n\n,"',
        '"' + "\n" * 40 + '"',
        '"a\n\\""',
        'a"',
        '"\r"',
    ]
    weights = [20, 20, 20, 20, 2, 1, 1, 1]
    lines = [
        f"{n},,," + ",".join(rng.choices(fields, weights, k=n % 14))
        for n in range(1500)
    ]
    file = delivery(
        "houses.csv", make_csv_bytes(*(line + rng.choice(["", "\r"]) for line in lines))
    )
    land(lake, file)
    assert_same_rows(
        read_accepted(lake, [DAY_1]),
        [row.values() for row in parse_delivered_rows([file])],
    )


@pytest.fixture
def lines_of(monkeypatch):
    """Run the executor's line reader in-process on a file as one block, skipping the first line."""
    monkeypatch.setattr(blobs, "with_values", lambda rows, action, columns: action)
    read_block = blobs.with_lines(None, fs.LocalFileSystem())

    def read_lines(path: Path, codec: str) -> pa.Scalar:
        block = {
            "location": str(path),
            "codec": codec,
            "start": 0,
            "end": path.stat().st_size,
        }
        return pa.scalar(read_block(block)["text"], pa.string())

    return read_lines


def test_does_not_load_entire_block_onto_python_heap(tmp_path, lines_of):
    path = tmp_path / "a.csv"
    text = "1,дом 🏠\n" * 250_000
    path.write_text(f"header\n{text}", "utf-16-be")
    assert lines_of(path, "utf-16-be").as_py() == text
    tracemalloc.start()
    try:
        lines_of(path, "utf-16-be")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < path.stat().st_size / 10


@pytest.mark.parametrize(
    "codec", ["utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "cp1251"]
)
def test_incremental_decoding_matches_one_shot_decoding(
    tmp_path, monkeypatch, lines_of, codec
):
    monkeypatch.setattr(blobs, "DECODE_BYTES", 7)
    path, rng = tmp_path / "a.csv", random.Random(4)
    byte_sequences = [character.encode(codec, "ignore") for character in "aя∢🏠\n"]
    byte_sequences += [b"\xd8", b"\xdc\xdc", b"\xed\xa0", b"\x98", b"\xf0\x9f"]
    for count in (*range(50), 5000):
        content = b"".join(rng.choices(byte_sequences, k=count))
        path.write_bytes("header\n".encode(codec) + content)
        assert lines_of(path, codec).as_py() == content.decode(codec, "replace")


def test_staging_preserves_strings_except_for_trimming(lake):
    rng = random.Random(7)
    characters = "aя🏠,\"'\\\n\r\t #\x00\x85" + raw.BYTE_ORDER_MARK
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 6))) for _ in range(6000)]
    rows = [
        {"house_id": n, "address": address, "description": description}
        for n, (address, description) in enumerate(zip(texts, reversed(texts)))
    ]
    write_staged_day(lake, make_df(lake.spark, "staged_listings", rows), DAY_1)
    trim_chars = "".join(map(chr, range(33)))
    assert_same_rows(
        read_staged(lake).select("house_id", "address", "description"),
        [
            (n, a.strip(trim_chars) or None, d.strip(trim_chars) or None)
            for n, a, d in map(dict.values, rows)
        ],
    )


def test_restaging_overwrites_only_target_partition(lake):
    def make_listings(*house_ids):
        rows = [{"house_id": house_id} for house_id in house_ids]
        return make_df(lake.spark, "staged_listings", rows).repartition(3)

    write_staged_day(lake, make_listings(1, 2, 3), DAY_1)
    write_staged_day(lake, make_listings(4, 5, 6), DAY_2)
    write_staged_day(lake, make_listings(7, 8, 9), DAY_2, single_file=True)
    assert ids(read_staged(lake)) == [1, 2, 3, 7, 8, 9]
    (csv_path,) = Path(lake.root, "stg/20240229").glob("*.csv")
    assert csv_path.read_text("utf-8").startswith(raw.HEADER + "\n")


def test_staged_read_fails_on_header_mismatch(lake):
    folder = Path(lake.root, "stg/20240228")
    folder.mkdir(parents=True)
    swapped_header = raw.HEADER.replace("latitude,longitude", "longitude,latitude")
    (folder / "part.csv").write_text(f"{swapped_header}\n1,2,3\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_staged(lake).collect()


@pytest.fixture
def large_staged_files(monkeypatch, tiny_blocks):
    """Lower the size threshold so that staged files of a few kilobytes are split across tasks."""
    monkeypatch.setattr(staged, "WHOLE_FILE_BYTES", 2000, raising=False)


def test_reads_large_staged_file_in_parallel(spark, tmp_path, request):
    lake = Lake(spark, str(tmp_path / "склад a+b 5%"))
    rng = random.Random(3)
    characters = "aя🏠,\"'\\\n\r\t #\x00\x85\uffff" + raw.BYTE_ORDER_MARK
    rows = [
        {
            "house_id": rng.choice([n, None, -(2**63), 2**63 - 1]),
            "square": rng.choice([rng.random(), None, NAN, INF, -INF, 5e-324, 1e300]),
            "population": rng.choice([n, None, -(2**31)]),
            "address": "".join(rng.choices(characters, k=rng.randint(0, 8))),
            "description": "".join(rng.choices(characters, k=rng.randint(0, 8))),
        }
        for n in range(6000)
    ]
    rows += [{}, {}, {"description": f"{raw.HEADER}\n" * 50 + "я" * 3000}]
    write_staged_day(lake, make_df(spark, "staged_listings", rows[:3]), DAY_1)
    write_staged_day(
        lake, make_df(spark, "staged_listings", rows), DAY_2, single_file=True
    )
    unsplit_table = read_staged(lake).toArrow()
    request.getfixturevalue("large_staged_files")

    actual_df = read_staged(lake)

    assert unsplit_table.num_rows == len(rows) + 3
    assert_same_rows(actual_df, unsplit_table, tolerance=0)
    partition_counts = actual_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < len(rows) * 0.75


def test_large_staged_file_read_fails_on_header_mismatch(lake, large_staged_files):
    folder = Path(lake.root, "stg/20240228")
    folder.mkdir(parents=True)
    swapped_header = raw.HEADER.replace("latitude,longitude", "longitude,latitude")
    (folder / "part.csv").write_text(f"{swapped_header}\n" + "1,2,3\n" * 1000)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_staged(lake).collect()


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_single_file_write_concatenates_parts_with_one_header(
    spark, lake, tiny_blocks, count
):
    rows = [{"house_id": n, "address": "дом\n" * (n % 9)} for n in range(count)]
    listings_df = make_df(spark, "staged_listings", rows).repartition(5)
    write_staged_day(lake, listings_df, DAY_1)
    parts = [
        path.read_bytes()
        for path in sorted(Path(lake.root, "stg/20240228").glob("*.csv"))
    ]

    write_staged_day(lake, listings_df, DAY_1, single_file=True)

    (csv_path,) = Path(lake.root).rglob("*.csv")
    header = f"{raw.HEADER}\n".encode()
    assert csv_path.read_bytes() == header + b"".join(
        part.removeprefix(header) for part in parts
    )
    assert lake.folder("stg").names() == ["20240228"]
    assert ids(read_staged(lake)) == list(range(count))


def test_failed_single_file_write_preserves_existing_partition(spark, lake):
    listings_df = make_df(
        spark, "staged_listings", [{"house_id": n} for n in range(4)]
    ).repartition(2)
    write_staged_day(lake, listings_df, DAY_1)
    failing_df = listings_df.withColumn(
        "address", expr("if(house_id < 3, 'a', raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        write_staged_day(lake, failing_df, DAY_1, single_file=True)
    assert lake.folder("stg").names() == ["20240228"]
    assert ids(read_staged(lake)) == [0, 1, 2, 3]


def test_single_file_write_supports_unmounted_storage(spark, lake, monkeypatch):
    monkeypatch.setattr(Folder, "mounted_path", None)
    listings_df = make_df(
        spark, "staged_listings", [{"house_id": n} for n in range(4)]
    ).repartition(2)
    write_staged_day(lake, listings_df, DAY_1, single_file=True)
    assert len(list(Path(lake.root).rglob("*.csv"))) == 1
    assert ids(read_staged(lake)) == [0, 1, 2, 3]


def test_replace_days_clears_partitions_with_no_new_rows(lake):
    table = lake.dated_table("table")
    days = [DAY_1, DAY_2, DAY_3]
    old_rows = [{"house_id": day.day, "run_date": day} for day in days]
    table.replace_days(make_df(lake.spark, "staged_listings", old_rows), days)
    new_df = make_df(
        lake.spark, "staged_listings", [{"house_id": 100, "run_date": DAY_1}]
    )
    assert ids(table.replace_days(new_df, [DAY_1, DAY_2])) == [100]
    assert ids(table.read()) == [2, 100]


def test_failed_publish_preserves_previous_version(lake):
    table = lake.versioned_table("table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(lake.spark.range(3), note="first")
    failing_df = lake.spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.publish(failing_df)
    assert (table.read().count(), table.latest().facts) == (3, {"note": "first"})
    table.publish(lake.spark.range(5))
    assert table.read().count() == 5


def test_prune_retains_versions_from_other_runs(lake):
    lake.versioned_table("table").publish(lake.spark.range(1), size=1)
    table = lake.versioned_table("table")
    for size in (2, 3, 4, 5):
        table.publish(lake.spark.range(size), size=size)
    table.prune()
    assert [version.facts["size"] for version in table.versions()] == [5, 4, 1]
