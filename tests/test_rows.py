"""Test that row fingerprints match if and only if all column values are equal."""

import math
from itertools import product

from pyspark.sql.functions import count_distinct

from rooftally.functions.rows import fingerprint
from tests.helpers import INF, NAN, make_df

DOUBLES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    5e-324,
    1e-7,
    1.0,
    1e7,
    1e11,
    1e300,
    0.3,
    0.1 + 0.2,
    -0.3,
]
TEXTS = [None, "", "|", "1:a", "a", "a|1:b", "b"]


def test_different_rows_have_different_fingerprints(spark):
    doubles = [*DOUBLES, math.nextafter(1.0, 2), math.nextafter(1e11, 0)]
    rows = [{"latitude": a, "longitude": b} for a, b in product(doubles, repeat=2)]
    rows += [
        {"house_id": 1, "address": a, "full_address": b}
        for a, b in product(TEXTS, repeat=2)
    ]
    assert make_df(spark, "mart_listings", rows).select(
        fingerprint()
    ).distinct().count() == len(rows)


def test_fingerprint_normalizes_signed_zeros_and_nans(spark):
    rows = [{"square": 0.0, "latitude": NAN}, {"square": -0.0, "latitude": -NAN}]
    result = make_df(spark, "mart_listings", rows).select(count_distinct(fingerprint()))
    assert result.first()[0] == 1
