"""Spelling variant detection and address standardisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    negative,
    sequence,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    trim,
    unhex,
)

from rooftally.functions.addresses import (
    build_address_struct,
    split_address,
    replace_latin_homoglyphs,
    standard_address,
)
from rooftally.functions.text import normal_form
from rooftally.runtime import materialize

# Patterns for long street names are built in chunks, hashing the rest of the name once per chunk.
CHUNK_LENGTH = 128


def find_region_spelling_variants(listings: DataFrame) -> DataFrame:
    """Map each region spelling to the most frequent one that differs only in case or spacing."""
    variant_window = Window.partitionBy("normal_form")
    most_frequent = F.min(struct(negative("row_count"), "region")).over(variant_window)
    return (
        listings.groupBy("region")
        .agg(count("*").alias("row_count"))
        .select("region", normal_form("region").alias("normal_form"), "row_count")
        .withColumn("group_rows", F.sum("row_count").over(variant_window))
        .withColumn("canonical_region", most_frequent["region"])
        # Filter on the result: a filter on the region would be pushed down and normalise every row.
        .filter(normal_form("canonical_region") != "")
    )


def find_street_spelling_corrections(listings: DataFrame) -> DataFrame:
    """Suggest for each street the most frequent one in its locality at edit distance 1.

    A suggestion must have more houses than the original. An edit inserts, deletes or replaces one
    character. Pairwise comparison is avoided: two names are one edit apart exactly when they match
    the same single-wildcard pattern, and the alphabet size bounds the streets per pattern.
    """
    street = trim(lower(substring_index("address", ",", 1)))
    streets = materialize(
        listings.dropna(subset=["house_id", "region", "locality_name", "address"])
        .groupBy("region", "locality_name", street.alias("street"))
        .agg(count_distinct("house_id").alias("houses"))
        .withColumn("street_id", monotonically_increasing_id())
    ).filter("street != ''")

    window = Window.partitionBy("pattern")
    candidates = (
        _hash_typo_patterns(streets)
        .withColumn(
            "contested", F.min("houses").over(window) < F.max("houses").over(window)
        )
        .filter("contested")
        .select("pattern", "street_id")
    )
    frequency_desc_key = struct(negative("houses").alias("rarity"), "street")
    return (
        candidates.join(streets, "street_id")
        .withColumn("leader", F.min(frequency_desc_key).over(window))
        .filter("houses < -leader.rarity")
        .groupBy("region", "locality_name", "street", "houses")
        .agg(
            F.min("leader")["street"].alias("suggested_street"),
            negative(F.min("leader")["rarity"]).alias("suggested_houses"),
        )
    )


def _hash_typo_patterns(streets: DataFrame) -> DataFrame:
    """Hash every pattern formed by substituting or inserting one wildcard in a street name."""
    # An inserted wildcard skips no character, so its chunk is one character shorter.
    width = col("skipped") + CHUNK_LENGTH - 1
    prefix_and_suffix = left("street", "start"), substr(
        "street", col("start") + width + 1
    )
    context_hash = sha2(
        to_json(array("region", "locality_name", *prefix_and_suffix)), 256
    )
    before = left("piece", "position")
    after = substr("piece", col("position") + col("skipped") + 1)
    pattern_hash = unhex(sha2(concat_ws(":", "rest", "position", before, after), 256))
    chunk_offsets = sequence(
        lit(0), length("street") - col("skipped"), lit(CHUNK_LENGTH)
    )
    return (
        streets.withColumn("skipped", explode(lit([0, 1])))
        .withColumn("start", explode(chunk_offsets))
        .withColumns(
            {"rest": context_hash, "piece": substr("street", col("start") + 1, width)}
        )
        .withColumn("position", explode(expr("sequence(0, length(piece) - skipped)")))
        .select(pattern_hash.alias("pattern"), "street_id", "houses")
    )


def standardize_addresses(listings: DataFrame) -> DataFrame:
    """Return each distinct address with its parsed components, standard form and row count.

    Addresses recur across days and localities, so each is parsed once; join the result back on
    ``address`` to use it. Unparseable addresses have null components and no standard form.
    """
    addresses = (
        listings.filter(isnotnull("address"))
        .groupBy("address")
        .agg(count("*").alias("row_count"))
    )
    # Give each step its own column so it is evaluated once, even if the next step reuses it.
    component_exprs = split_address(col("text"))
    return (
        addresses.withColumn("text", normal_form("address"))
        .withColumn("text", replace_latin_homoglyphs(col("text")))
        .withColumns(component_exprs)
        .withColumn("parts", build_address_struct(*map(col, component_exprs)))
        .select("address", "parts.*", standard_address(col("parts")), "row_count")
    )
