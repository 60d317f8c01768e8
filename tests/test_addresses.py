"""Test address parsing and standardization. All addresses are synthetic."""

import random

import pytest

from rooftally.operators.spelling import (
    CHUNK_LENGTH,
    standardize_addresses,
    find_street_spelling_corrections,
)
from rooftally.queries.quality import address_standardization
from tests.helpers import assert_same_rows, make_df

STANDARD_FORMS = {
    "ул. Лесная, д. 5А": [
        "улица Лесная, дом 5а",
        "Лесная ул., 5а",
        "УЛ.ЛЕСНАЯ Д.5А",
        " ул.\xa0Лесная,  д. 5 а ",
        "ул Лесная 5-а",
        "ул. Леснaя, д. 5a",
    ],
    "пр-кт Мира, д. 1/2": ["проспект Мира, дом 1\\2", "Мира пр-т, 1/2"],
    "пер. Тихий, д. 3, корп. 1, стр. 2": [
        "пер.тихий д.3 к1 с2",
        "Тихий переулок, 3, стр.2, корпус 1",
    ],
    "пер. Тихий, д. 3, корп. 1": ["пер. Тихий, 3к1", "пер. Тихий, д. 3 к. 1"],
    "ул. Лесная, д. 2А, лит. В": ["ул. Лесная, д. 2а, литера в"],
    "ул. 8 Марта, д. 12": ["улица 8 марта 12", "8 Марта ул., дом 12"],
    "ул. 2-я Ново-Лесная, д. 4": ["УЛ. 2-Я НОВО-ЛЕСНАЯ, Д. 4"],
    "ул. Набережная, д. 7": ["Набережная ул., 7", "улица Набережная, 7"],
    "наб. Ульева, д. 7": ["набережная Ульева, 7"],
    "Ульева, д. 7": ["ульева 7"],
    "ул. Лесная": ["Лесная улица"],
    None: ["", " ", ", 5", "ул. Лесная, д. 5, кв. 7", "ул. Лесная д. 5 кв 7"],
}


def collect_standardized(spark, addresses):
    df = spark.createDataFrame([(address,) for address in addresses], "address string")
    return {row.address: row for row in standardize_addresses(df).collect()}


def test_standardizes_all_variants_and_is_idempotent(spark):
    expected = {
        a: form
        for form, variants in STANDARD_FORMS.items()
        for a in [*variants, form or ""]
    }
    actual = collect_standardized(spark, [*expected, None])
    assert {
        address: row.standard_address for address, row in actual.items()
    } == expected


def test_parses_address_components(spark):
    address = "Тихий переулок, 3б, корп. 1, стр. 2, лит. в"
    row = collect_standardized(spark, [address] * 2)[address]
    assert row[1:7] == ("пер.", "Тихий", "3Б", "1", "2", "В")
    assert row.row_count == 2


def test_parses_nearly_all_sample_addresses(spark, sample_dir):
    addresses_df = address_standardization(spark, sample_dir)
    parsed_df = addresses_df.dropna(
        subset=["street_type", "street_name", "house_number"]
    )
    assert parsed_df.count() == pytest.approx(addresses_df.count(), rel=0.005)


@pytest.mark.parametrize("length", [2 * CHUNK_LENGTH - 1, 2 * CHUNK_LENGTH, 5000])
def test_detects_typo_at_any_position_in_long_street_name(spark, length):
    street = "".join(random.Random(length).choices("абв🏠", k=length))
    positions = (0, CHUNK_LENGTH - 1, CHUNK_LENGTH, length - 1, length)
    typos = {
        street[:position] + inserted + street[position + num_deleted :]
        for position in positions
        for inserted, num_deleted in (("я", 0), ("я", 1), ("", 1))
    } - {street}
    two_typos = f"я{street[1:-1]}я"
    rows = [
        {"house_id": n, "region": "Юг", "locality_name": "Тихий", "address": address}
        for n, address in enumerate([street, street, two_typos, *typos])
    ]
    corrections_df = find_street_spelling_corrections(
        make_df(spark, "raw_listings", rows)
    )
    assert_same_rows(
        corrections_df.select("street", "suggested_street"),
        [(t, street) for t in typos],
    )
