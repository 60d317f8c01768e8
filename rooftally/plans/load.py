"""Load staged listings into the mart. Invalid rows are quarantined, never truncated to fit."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, isnotnull

from rooftally.functions.mart_rules import broken_rules, fits_mart, violations
from rooftally.functions.measures import sum_or_zero
from rooftally.functions.rows import fingerprint
from rooftally.operators.days import build_calendar, list_run_dates
from rooftally.operators.dedup import deduplicate_new_rows
from rooftally.operators.recovery import recover_ids
from rooftally.runtime import run_concurrently, materialize, persisted
from rooftally.schema import LISTING_COLUMNS
from rooftally.sources.lake import Lake
from rooftally.sources.mart import Mart, clustered_by_house
from rooftally.sources.staged import read_staged

ROW_QUARANTINE = "quarantine/rows"
VIOLATION_COUNTS = "reports/violation_counts"
REPAIRED_ROWS = "repaired_rows"
UNIDENTIFIED_QUARANTINE = "quarantine/unidentified"


def run_load(spark: SparkSession, root: str, run_date: date, mart: Mart) -> None:
    """Append one staged day from the lake at ``root`` to the mart.

    The mart stores no run dates, so loading a day twice duplicates its rows. Use
    ``append_unseen_rows`` for an idempotent load.
    """
    load_days(Lake(spark, root), [run_date], mart)


def load_days(lake: Lake, days: Sequence[date], mart: Mart) -> tuple[int, int]:
    """Load several days like ``run_load``, in a single append. The CSV files are parsed once.

    Returns the staged and appended row counts.
    """
    observation = Observation()
    metrics = count("*").alias("rows"), count_if(fits_mart()).alias("fitting")
    with persisted(read_staged(lake, days)) as staged_df:
        # The append is the only non-idempotent step, so it runs last.
        quarantine_rows(lake, staged_df.observe(observation, *metrics), days)
        mart.append(staged_df.filter(fits_mart()))
    return observation.get["rows"], observation.get["fitting"]


def unfit_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows that violate the mart's constraints, with a ``violations`` column."""
    return staged_df.filter(~fits_mart()).select("*", violations())


def quarantine_rows(
    lake: Lake, staged_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Overwrite the quarantine partitions for ``days`` with the invalid rows and read them back."""
    listings = staged_df.select("run_date", *LISTING_COLUMNS)
    return lake.dated_table(ROW_QUARANTINE).replace_days(unfit_rows(listings), days)


def validate_and_load(lake: Lake, staged_df: DataFrame, mart: Mart) -> DataFrame:
    """Append valid staged rows to the mart, ordered by id, and quarantine the invalid rows.

    Also writes violation counts per day and rule. Returns every row with its ``violations``.
    """
    observation = Observation()
    invalid_df = materialize(
        staged_df.observe(observation, collect_set("run_date").alias("days")).filter(
            ~fits_mart()
        )
    )
    days = sorted(observation.get["days"])
    rules = broken_rules()
    count_exprs = (
        count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
    )
    violation_counts_df = (
        build_calendar(lake.spark, days)
        .select("run_date")
        .unionByName(
            invalid_df.groupBy("run_date").agg(*count_exprs), allowMissingColumns=True
        )
        .unpivot("run_date", list(rules), "rule", "row_count")
        .groupBy("run_date", "rule")
        .agg(sum_or_zero("row_count").alias("row_count"))
    )
    run_concurrently(
        lake.spark,
        [
            partial(quarantine_rows, lake, invalid_df, days),
            partial(
                lake.dated_table(VIOLATION_COUNTS).replace_days,
                violation_counts_df,
                days,
            ),
        ],
    )
    mart.append(clustered_by_house(staged_df.filter(fits_mart())))
    return staged_df.select("run_date", *LISTING_COLUMNS, violations())


def append_unseen_rows(
    lake: Lake, staged_df: DataFrame, mart: Mart, days: Sequence[date] | None = None
) -> DataFrame:
    """Deduplicate the valid rows and append those not already in the mart. Idempotent.

    Returns the appended rows with ``first_run_date``, the earliest day each appears on. Passing
    ``days`` avoids an extra scan of ``staged_df``.
    """
    days = list_run_dates(staged_df) if days is None else days
    mart.create_if_absent()
    valid_df = staged_df.filter(fits_mart()).select(
        *LISTING_COLUMNS, col("run_date").alias("first_run_date"), fingerprint()
    )
    new_df = deduplicate_new_rows(valid_df, mart.read().select(fingerprint())).drop(
        "fingerprint"
    )
    # Materialize first: the plan reads the mart, so its result would change after the append.
    appended_df, _ = run_concurrently(
        lake.spark,
        [partial(materialize, new_df), partial(quarantine_rows, lake, staged_df, days)],
    )
    mart.append(appended_df)
    return appended_df


def repair_missing_ids(
    lake: Lake,
    staged_df: DataFrame,
    mart_df: DataFrame,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Recover missing ids in staged rows, write the repaired rows and quarantine unresolved ones.

    Overwrites the partitions for ``days`` (default: all in ``staged_df``) in both tables. Returns
    the output of ``recover_ids``.
    """
    days = list_run_dates(staged_df) if days is None else days
    recovery_df = materialize(recover_ids(staged_df, mart_df))
    is_recovered = isnotnull("recovered_id")
    repaired_df = recovery_df.filter(is_recovered).withColumn(
        "house_id", col("recovered_id")
    )
    outputs = {
        REPAIRED_ROWS: repaired_df.select("run_date", *LISTING_COLUMNS),
        UNIDENTIFIED_QUARANTINE: recovery_df.filter(~is_recovered).drop("recovered_id"),
    }
    run_concurrently(
        lake.spark,
        (
            partial(lake.dated_table(name).replace_days, df, days)
            for name, df in outputs.items()
        ),
    )
    return recovery_df
