"""Readers for the listing tables, each stored as ``NAME.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from rooftally.schema import CLEAN_SCHEMA, RAW_SCHEMA, extend_schema

TABLE_SCHEMAS = {
    "delivered_archives": extend_schema(
        StructType(),
        archive_id=LongType(),
        archive_path=StringType(),
        run_date=DateType(),
        landed_at=TimestampNTZType(),
        content=BinaryType(),
    ),
    "raw_files": extend_schema(
        StructType(),
        file_path=StringType(),
        run_date=DateType(),
        landed_at=TimestampNTZType(),
        content=BinaryType(),
    ),
    "raw_listings": extend_schema(
        RAW_SCHEMA,
        run_date=DateType(),
        source_file=StringType(),
        landed_at=TimestampNTZType(),
    ),
    "staged_listings": extend_schema(CLEAN_SCHEMA, run_date=DateType()),
    "mart_listings": CLEAN_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream a table, reading each file once and about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces turn the path into a glob, which lets the file source match a single file too.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")
