"""Entity resolution for house ids that refer to the same building."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    sha2,
    unhex,
    when,
)

from rooftally.functions.geo import is_valid_point
from rooftally.functions.measures import is_finite_positive
from rooftally.functions.rows import encode_double_sql
from rooftally.functions.text import normal_form
from rooftally.operators.components import connected_components
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize


def same_building_groups(mart: DataFrame) -> DataFrame:
    """Return the building ``group_id`` (its smallest id) and ``group_size`` for each house id.

    Two ids match if they share a match key: a normalised address, or valid coordinates plus floor
    area. Matches are transitive. Each id is linked only to the smallest id for each of its keys,
    so the edge count stays linear in the row count, however many ids share a key.
    """
    match_keys = materialize(_build_match_keys(mart).distinct())
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(F.min("house_id").alias("other"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup(match_keys, shared_keys, ["mark"]).selectExpr(
        "house_id AS node", "other"
    )
    members = connected_components(edges).selectExpr(
        "node AS house_id", "component AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        mart.select("house_id")
        .distinct()
        .join(lookup(members, group_sizes, ["group_id"]), "house_id", "left")
        .selectExpr(
            "house_id",
            "coalesce(group_id, house_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _build_match_keys(mart: DataFrame) -> DataFrame:
    """Return each row's match keys as SHA-256 digests, which are far shorter than addresses."""
    encoded_values = (
        expr(encode_double_sql(name)) for name in ("latitude", "longitude", "square")
    )
    site_key = concat_ws(" ", lit("site"), *encoded_values)
    address_key = concat(lit("address "), nullif(normal_form("full_address"), lit("")))
    match_keys = array(
        address_key, when(is_valid_point() & is_finite_positive("square"), site_key)
    )
    return (
        mart.select("house_id", explode(match_keys).alias("mark"))
        .filter(isnotnull("mark"))
        .withColumn("mark", unhex(sha2("mark", 256)))
    )
