"""Test the four cleaning rules. All malformed inputs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from rooftally.functions.cleaning import (
    clean_decimal,
    clean_integer,
    clean_numeric_id,
    clean_year,
)
from rooftally.operators.cleaning import clean_listings
from rooftally.operators.quality import recoverable_values
from rooftally.schema import CLEAN_SCHEMA, SchemaMismatchError
from tests.helpers import INF, NAN, assert_same_rows, make_df, setting

YEAR_CASES = {
    "1985": 1985,
    "1800": 1800,
    "2025": 2025,
    "сдан в 1985 году": 1985,
    "сдан\n1991": 1991,
    "1950-1960": 1950,
    "12019": 2019,
    "01.06.1985": 1985,
    "05.11.98, ремонт 2011": 2011,
    "01.06.98": 1998,
    "01.06.00": 2000,
    "01.06.24": 2024,
    "01.06.25": 1925,
    "01.01.2030": 2020,
    "01.01.1750": 2017,
    "11.22.33.44": 1933,
    "967 или 01.02.03": 2003,
    "967": 1967,
    "9670": 1967,
    **dict.fromkeys(
        ["949", "2026", "1795", "19 83", "１９７４", "1.6.98", "—", "", None]
    ),
}

DECIMAL_CASES = {
    "1 234 567.5": 1234567.5,
    "5.": 5.0,
    ".5": 0.5,
    "-0.0": -0.0,
    "+96.5": 96.5,
    "1e3": 1000.0,
    "1E-3": 0.001,
    "412d": 412.0,
    "0.1f": 0.1,
    "\t388.4\n": 388.4,
    "0x1p3": 8.0,
    "1e999": INF,
    "inf": INF,
    "-INFINITY": -INF,
    "nan": NAN,
    "-NaN": NAN,
    **dict.fromkeys(
        ["-nan", "12,5", "1\xa0234", "1_000", "10 м²", "1.2.3", ".", "5\x7f", "0x10"]
    ),
    **dict.fromkeys(["n/a", "—", " — ", "", None]),
}

INTEGER_CASES = {
    "1 200": 1200,
    "007": 7,
    "+18": 18,
    "12.9": 12,
    "-12.9": -12,
    "5.": 5,
    ".5": 0,
    ".": 0,
    "-.": 0,
    " 41\n": 41,
    "\x7f41\x00": 41,
    "70000": 70000,
    "2147483647.9": 2147483647,
    "-2147483648": -2147483648,
    "0" * 30 + "1": 1,
    **dict.fromkeys(
        ["2147483648", "9" * 30, "1e3", "5.x", "12,0", "1\xa0000", "1_000", "4\t1"]
    ),
    **dict.fromkeys(["1.2.3", "+", "１２", "—", "", None]),
}

ID_CASES = {
    "12": 12.0,
    "0012": 12.0,
    "12.5": 12.5,
    **{
        f"12{line_ending}": 12.0
        for line_ending in ("\n", "\r\n", "\r", "\x85", chr(0x2028), chr(0x2029))
    },
    **dict.fromkeys(
        ["12\n\n", "\n12", " 12", "12 ", "-1", "+2", "12,5", "3.", ".4", "2e1"]
    ),
    **dict.fromkeys(["id 12", "NaN", "１２", "—", "", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (clean_year, YEAR_CASES),
        (clean_decimal, DECIMAL_CASES),
        (clean_integer, INTEGER_CASES),
        (clean_numeric_id, ID_CASES),
    ],
)
def test_cleaning_rule_returns_expected_values(spark, rule, cases, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert_same_rows(
            df.select("text", rule(col("text"))), cases.items(), tolerance=0
        )


@pytest.mark.parametrize(
    ("rule", "kind"), [(clean_decimal, "double"), (clean_integer, "int")]
)
def test_numeric_parsing_matches_non_ansi_cast(spark, rule, kind):
    rng = random.Random(3)
    tokens = [
        *"0123456789" * 2,
        *".. +-eEdf,_x\t\n\x00\x7f\xa0—",
        "NaN",
        "inf",
        "2147483647",
    ]
    samples = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(20_000)}
    df = spark.createDataFrame([(text,) for text in samples], "text string")
    with setting(spark, "spark.sql.ansi.enabled", "false"):
        expected = df.selectExpr(
            "text", f"CAST(replace(text, ' ') AS {kind})"
        ).collect()
    assert_same_rows(df.select("text", rule(col("text"))), expected, tolerance=0)


def test_year_range_and_century_pivot_are_configurable(spark):
    df = spark.createDataFrame([("2029",), ("01.06.29",), ("01.06.30",)], "text string")
    years_df = df.select(
        clean_year(col("text"), full_years=range(2000, 2030), century_pivot=30)
    )
    assert [year for (year,) in years_df.collect()] == [2029, 2029, 1930]


def test_cleaned_listings_match_schema(spark):
    cleaned_df = clean_listings(make_df(spark, "raw_listings", [{}]))
    assert cleaned_df.select(*CLEAN_SCHEMA.names).schema == CLEAN_SCHEMA


def test_cleaning_raises_on_schema_mismatch(spark):
    with pytest.raises(
        SchemaMismatchError, match="square should be string but is double"
    ):
        clean_listings(make_df(spark, "staged_listings", []))
    with pytest.raises(
        SchemaMismatchError, match="region should be string but is missing"
    ):
        clean_listings(make_df(spark, "raw_listings", []).drop("region"))


def test_recovers_only_unambiguous_values(spark):
    raw_areas = [
        "1\xa0200,5 кв. м",
        "75 М²",
        "1,200",
        "1,2,3",
        "около 80",
        "м²",
        "—",
        "61.5",
    ]
    rows = [{"square": text} for text in raw_areas] + [{"population": "12 чел."}] * 2
    assert_same_rows(
        recoverable_values(make_df(spark, "raw_listings", rows)),
        [
            ("square", raw_areas[0], 1200.5, "no_break_space,unit,decimal_comma", 1),
            ("square", raw_areas[1], 75.0, "unit", 1),
            ("population", "12 чел.", 12.0, "unit", 2),
        ],
    )
