"""The end-to-end daily pipeline from delivered zip archives, with an audit record per day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit
from pyspark.sql.types import StructType

from rooftally.plans.daily import rank_mart
from rooftally.plans.ingest import FILE_QUARANTINE
from rooftally.plans.load import load_days
from rooftally.plans.transform import transform_days
from rooftally.plans.unpack import REJECTION_STATUSES, Archives, unpack_days
from rooftally.sources.lake import RAW_ZONE, Lake
from rooftally.sources.mart import Mart
from rooftally.sources.raw import RAW_ENCODING

DELIVERY_AUDIT_TABLE = "reports/delivery_accounts"

_DELIVERY_AUDIT_SCHEMA = """
    run_date date, archives_refused bigint, files_unpacked bigint, files_rejected bigint,
    rows_staged bigint, rows_loaded bigint, mean_year double, median_year double,
    mart_rows bigint, top_addresses array<string>
"""


def run_delivery(
    spark: SparkSession,
    root: str,
    run_date: date,
    archives: Archives,
    mart: Mart,
    encoding: str = RAW_ENCODING,
) -> DataFrame:
    """Unpack, transform and load one day, rank the mart, then write and return the audit record.

    Every stage uses ``run_date``. A failed stage raises, and downstream stages do not run. If all
    archives are rejected, the day is recorded as empty. Not idempotent, as it appends to the mart.
    """
    lake, days = Lake(spark, root), [run_date]
    archive_log_df = unpack_days(lake, archives, days)
    lake.day_folder(RAW_ZONE, run_date).create()
    year_stats_df = transform_days(lake, days, encoding)["construction_year_stats"]
    staged_count, loaded_count = load_days(lake, days, mart)
    top_addresses = [lit(row.address) for row in rank_mart(spark, mart).collect()]

    block_schema = StructType.fromDDL("start bigint, run_date date")
    rejected_df = (
        lake.dated_table(FILE_QUARANTINE)
        .read_days(block_schema, days)
        .filter("start = 0")
    )
    audit_df = archive_log_df.agg(
        count_if(col("status").isin(*REJECTION_STATUSES)).alias("archives_refused"),
        count_if(col("status") == "unpacked").alias("files_unpacked"),
    ).withColumns(
        {
            "files_rejected": rejected_df.select(count("*")).scalar(),
            "rows_staged": lit(staged_count).cast("long"),
            "rows_loaded": lit(loaded_count).cast("long"),
            "mean_year": year_stats_df.select("mean_year").scalar(),
            "median_year": year_stats_df.select("median_year").scalar(),
            "mart_rows": lit(mart.count()).cast("long"),
            "top_addresses": array(*top_addresses).cast("array<string>"),
        }
    )
    lake.dated_table(DELIVERY_AUDIT_TABLE).replace_day(audit_df, run_date)
    return lake.dated_table(DELIVERY_AUDIT_TABLE).read_days(
        StructType.fromDDL(_DELIVERY_AUDIT_SCHEMA), days
    )


def read_delivery_audit(lake: Lake) -> DataFrame:
    """Read the audit table, which has one row per day completed by ``run_delivery``."""
    return lake.dated_table(DELIVERY_AUDIT_TABLE).read(
        StructType.fromDDL(_DELIVERY_AUDIT_SCHEMA)
    )
