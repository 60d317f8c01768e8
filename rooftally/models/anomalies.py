"""Anomaly scoring to prioritise houses with inconsistent attributes for manual review.

Each check groups houses by a context feature, such as wall material, and counts the values of a
target feature, such as decade. Surprise is the log ratio of the group's modal count to the count of
the house's value: zero for a typical house, and small for groups with too little data. Scores use
only frequency counts, so they are unsupervised and interpretable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log2,
    sqrt,
    when,
    zeroifnull,
)

from rooftally.functions.descriptions import entrances, floors, walls
from rooftally.functions.geo import is_valid_point
from rooftally.functions.measures import decade, valid_population, valid_square
from rooftally.functions.text import normal_form
from rooftally.operators.dedup import deduplicate_houses
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize

# Maps each check name to its (context feature, target feature).
CHECKS = {
    "year_for_walls": ("walls", "decade"),
    "year_for_region": ("region", "decade"),
    "area_for_layout": ("layout", "area"),
    "residents_for_area": ("anywhere", "crowding"),
    "point_for_locality": ("locality", "cell"),
    "region_for_point": ("cell", "region"),
}

_IMPOSSIBLE = "impossible"


def suspicious_listing_scores(mart: DataFrame) -> DataFrame:
    """Return each house's anomaly ``score``, ``main_reason`` and per-check surprise.

    The score is the L2 norm of the surprises, so one severe mismatch outweighs several mild ones.
    A check with missing inputs is null and does not contribute.
    """
    checks = (
        f"struct('{check}' AS check, xxhash64({context}) AS context,"
        f" if({context} IS NULL OR {value} IS NULL, NULL, xxhash64({value})) AS value)"
        for check, (context, value) in CHECKS.items()
    )
    houses = materialize(
        deduplicate_houses(mart).select("house_id", *_categorical_features())
    )
    observations = houses.select("house_id", inline(array(*map(expr, checks)))).dropna()
    keys = ["check", "context", "value"]
    mode_count = F.max("count").over(Window.partitionBy("check", "context"))
    surprises = (
        observations.groupBy(*keys)
        .count()
        .withColumn("surprise", log(mode_count / col("count")))
    )
    check_scores = (
        lookup(observations, surprises, keys)
        .unionByName(houses.select("house_id"), allowMissingColumns=True)
        .groupBy("house_id")
        .agg(
            *(F.max(when(col("check") == c, col("surprise"))).alias(c) for c in CHECKS)
        )
    )
    score = sqrt(sum(zeroifnull(check) ** 2 for check in CHECKS))
    top_check = greatest(
        *(expr(f"struct({c} AS surprise, '{c}' AS check)") for c in CHECKS)
    )
    reason = when(top_check["surprise"] > 0, top_check["check"])
    return check_scores.select(
        "house_id", score.alias("score"), reason.alias("main_reason"), *CHECKS
    )


def _categorical_features() -> list[Column]:
    """Bin house attributes into coarse categorical features.

    A feature is null if its input is missing, except ``layout``, which defaults to "unknown".
    """

    def log2_bin(value: Column) -> Column:
        return floor(log2(value)).cast("string")

    def flag_invalid(source_column: str, feature: Column) -> Column:
        return when(isnotnull(source_column), coalesce(feature, lit(_IMPOSSIBLE)))

    cell = when(is_valid_point(), concat_ws(" ", floor("latitude"), floor("longitude")))
    area_per_resident = flag_invalid(
        "population", log2_bin(valid_square() / valid_population())
    )
    features = {
        "anywhere": lit(""),
        "walls": walls(),
        "decade": decade(),
        "layout": coalesce(log2_bin(floors() * entrances()), lit("unknown")),
        "area": flag_invalid("square", log2_bin(valid_square())),
        "crowding": when(valid_square().isNotNull(), area_per_resident),
        "region": normal_form("region"),
        "locality": normal_form(concat("region", lit(" / "), "locality_name")),
        "cell": when(isnotnull("longitude"), flag_invalid("latitude", cell)),
    }
    return [feature.alias(name) for name, feature in features.items()]
