"""Edge-case tables covering the extremes the schemas allow. All values are synthetic."""

import random
from datetime import datetime, time, timedelta

from rooftally.schema import LISTING_COLUMNS
from tests.helpers import DAY_1, DAY_2, DAY_3, DAY_4, INF, NAN, make_csv_bytes, delivery

DAYS = (DAY_1, DAY_2, DAY_3, DAY_4)

# Cluster centres for listings: a town, the antimeridian, the North Pole and near (0, 0).
CENTRES = (
    (55.75, 37.6),
    (55.7512, 37.6021),
    (66.0, 179.9995),
    (89.9995, 10.0),
    (0.0004, -0.0003),
)

EDGE_CASE_POINTS = (
    (None, None),
    (55.75, None),
    (NAN, 37.6),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 0.0005),
    (-0.0, 0.0005),
    (91.0, 37.6),
    (55.0, -INF),
    (90.0, 0.0),
    (90.0, -120.0),
    (66.0, 180.0),
    (66.0, -180.0),
    (-33.45, -70.66),
    *[CENTRES[0]] * 6,
)

STREETS = (
    "ул. Лесная",
    "ул. Лесня",
    "ул. Лесная ",
    "УЛ. ЛЕСНАЯ",
    "ул. Лесная🏠",
    "ул. Леснаа",
    "я",
    "",
)

TYPED_VALUES = {
    "maintenance_year": [
        None,
        None,
        -5,
        0,
        1799,
        65535,
        65536,
        2025,
        *range(1958, 1974),
    ],
    "square": [None, NAN, INF, -INF, 0.0, -0.0, -7.5, 60.0, 1e-3, 1e20, 3e6]
    + [60.1, 100.0, 100.0, 100.5, 101.0, 99.5, 250.25, 250.25, 731.4] * 3,
    "population": [None, -1, 0, 1, 65535, 65536, *[4, 5, 6, 7, 9] * 4],
    "region": [
        None,
        "",
        " ",
        "Север",
        "север ",
        "СЕВЕР\xa0",
        "Юг",
        "🏠",
        "Ａ",
        *["Центр"] * 12,
    ],
    "locality_name": [None, "", "Тихий", "тихий", "Ясный", *["Большой"] * 8],
    "communal_service_id": [None, NAN, INF, 0.0, -0.0, 1.0, 1.0, 1.0, 2.5, 7.0],
    "description": [
        None,
        None,
        "",
        " \t",
        'Кирпичный дом, этажей: 5, подъездов: 2. "Заря"',
        "Панельный дом, этажей: 9, подъездов: 0.\nВторая строка\r\nтретья\\",
        "a|b:1",
        "#\\n, 🏠",
    ],
}

RAW_VALUES = {
    "maintenance_year": [
        None,
        "",
        "  ",
        "—",
        "1965",
        "1965",
        "1971",
        "01.06.25",
        "05.05.05",
        "967",
    ]
    + ["2026", "01.01.2030", "1950-1960", "нет", "１９７４", "до\n1890"],
    "square": [
        None,
        "",
        "—",
        " — ",
        "1 200.5",
        "1200.50",
        "75.",
        ".5",
        "2e3",
        "412d",
        "12,5",
    ]
    + ["NaN", "-inf", "-0.0", "0", "\t88\n", "1\xa0200", "1_0", "100", "100", "61"],
    "population": [None, "", "—", "12", "12.9", "-3", ".", "+", "1e3"]
    + ["70 000", "3000000000", "007"],
    "communal_service_id": [None, "", "—", "12", "12.0", "12\n", "12\n\n"]
    + [" 12", "-1", "3.", "7.5"],
}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all four tables, heavily skewed towards one house ID."""
    rng = random.Random(seed)
    ids = [0, 4294967295, 4294967296, -1, *range(1, 260)]
    typed_rows = [_make_listing(rng, house_id, TYPED_VALUES) for house_id in ids]
    raw_values = {**TYPED_VALUES, **RAW_VALUES}
    raw_rows = _make_snapshots(
        rng, [_make_listing(rng, house_id, raw_values) for house_id in ids], raw_values
    )
    for row in raw_rows:
        hours = rng.choice([-1, 0, 5, 5, 23.999, 24, 70])
        row["landed_at"] = datetime.combine(row["run_date"], time()) + timedelta(
            hours=hours
        )
        row["source_file"] = rng.choice(["a.csv", "b.csv", "c.csv"])
    typed_rows[5]["description"] = "длинный текст " * 4000
    mart_rows = _make_snapshots(rng, typed_rows[:-30], TYPED_VALUES, DAYS[:2])
    return {
        "raw_listings": raw_rows,
        "raw_files": _make_raw_files(rng, raw_rows),
        "staged_listings": _make_snapshots(rng, typed_rows, TYPED_VALUES),
        "mart_listings": [row for row in mart_rows if row.get("house_id") is not None],
    }


def _make_listing(rng: random.Random, house_id: int | None, values: dict) -> dict:
    row = {name: rng.choice(choices) for name, choices in values.items()}
    if isinstance(row["square"], float) and rng.random() < 0.4:
        row["square"] = round(rng.lognormvariate(5, 0.4), 1)
    latitude, longitude = rng.choice(CENTRES)
    latitude += rng.uniform(-0.003, 0.0005)
    longitude = (longitude + rng.uniform(-0.004, 0.004) + 180) % 360 - 180
    if rng.random() < 0.3:
        latitude, longitude = rng.choice(EDGE_CASE_POINTS)
    street = rng.choice(STREETS)
    address = rng.choice([None, street, *[f"{street}, д. {rng.randint(1, 3)}"] * 5])
    number = rng.randint(1, 500)
    full_address = rng.choice(
        [None, "", "\xa0", f"Город, дом {number}", f" ГОРОД,\xa0 дом {number}"]
    )
    location = dict(
        latitude=latitude,
        longitude=longitude,
        address=address,
        full_address=full_address,
    )
    return {"house_id": house_id, **row, **location}


def _make_snapshots(
    rng: random.Random, listings: list[dict], values: dict, days=DAYS
) -> list[dict]:
    rows = []
    for day in days:
        bad_id_rows = (
            _make_listing(rng, house_id, values) for house_id in [None] * 5 + [7] * 5
        )
        snapshot = [{}, {}, *bad_id_rows]
        for listing in [*listings, *[listings[10]] * 80]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                changed_columns = rng.sample(
                    LISTING_COLUMNS[1:], rng.choice([0, 0, 0, 0, 1, 2])
                )
                new_values = _make_listing(rng, None, values)
                snapshot.append(
                    {**listing, **{name: new_values[name] for name in changed_columns}}
                )
        rows += [{**row, "run_date": day} for row in snapshot]
    rows = [
        row for row in rows if (row["run_date"], row.get("region")) != (DAY_3, "Юг")
    ]
    rng.shuffle(rows)
    return rows


def _make_csv_line(rng: random.Random, row: dict) -> str:
    fields = [
        "" if row.get(name) is None else str(row[name]) for name in LISTING_COLUMNS
    ]
    fields[1:3] = [
        field.replace("nan", "NaN").replace("inf", "Infinity") for field in fields[1:3]
    ]
    if rng.random() < 0.05:
        fields[rng.randrange(3)] = rng.choice(["нет", "1-2", "1,5", "9" * 25 + "x"])
    if rng.random() < 0.1:
        fields = [*fields, "лишнее"][: rng.choice([1, 2, 3, 5, 11, 13])]

    def format_field(field: str) -> str:
        if set(field) & set(',"\r\n') or rng.random() < 0.1:
            return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return field

    return ",".join(map(format_field, fields)) + rng.choice(
        ["", "", "", "\r", "\n", "\r\n\r"]
    )


def _make_raw_files(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    files = []
    for day in DAYS[:3]:
        for name, codec in (
            ("a.csv", "utf-16-le"),
            ("b.csv", "utf-16-be"),
            ("c.csv", "utf-16-le"),
        ):
            rows = [
                row
                for row in raw_rows
                if (row["run_date"], row["source_file"]) == (day, name)
            ]
            content = make_csv_bytes(
                *(_make_csv_line(rng, row) for row in rows), "1,2,3", codec=codec
            )
            files.append(
                delivery(name, content[:-2] if name == "c.csv" else content, day)
            )
    valid_csv = files[0]["content"]
    small_csv = make_csv_bytes("5,,,1999,70,,,,кв")
    return [
        *files,
        delivery("copy.csv", valid_csv),
        delivery("copy.csv", valid_csv, DAY_2),
        delivery("empty.csv", b""),
        delivery("void.csv", b""),
        delivery("alone.csv", b"", DAY_4),
        delivery("one_byte.csv", b"\xff"),
        delivery("mark_only.csv", b"\xff\xfe"),
        delivery("unmarked.csv", valid_csv[2:]),
        delivery("utf8.csv", valid_csv.decode("utf-16").encode()),
        delivery("header_only.csv", make_csv_bytes()),
        delivery("bare_header.csv", make_csv_bytes()[:-2]),
        delivery("blank_lines.csv", make_csv_bytes("", "", end="\r\n")),
        delivery(
            "reordered.csv",
            make_csv_bytes("1,2,3", header=",".join(reversed(LISTING_COLUMNS))),
        ),
        delivery(
            "wider.csv",
            make_csv_bytes("," * 30000, header=",".join([*LISTING_COLUMNS, "more"])),
        ),
        delivery("_дом №1 [a+b] 100%:.csv.gz", small_csv),
        {**delivery("", small_csv), "file_path": "../../outside.csv"},
    ]
