"""Distributed parsing of CSV files of any size, with support for multi-line quoted fields.

Spark's multi-line reader assigns each file to a single task and assumes one line ending style.
Here files are split into one row per block, a regex finds the record boundaries, and ``from_csv``
parses the fields. A window over a file's blocks finds those that start inside a quoted field,
following Ge et al., "Speculative distributed CSV data parsing for big data analytics" (2019). Only
offsets are shuffled.
"""

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    contains,
    count_if,
    explode,
    expr,
    format_string,
    from_csv,
    isnotnull,
    last,
    lead,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rooftally.sources.blobs import with_lines

# A quote opens a quoted field only at the field's start, and a backslash inside it escapes the next
# character. Outside quotes, a field ends at a comma, LF or CRLF.
CELL = r'(?:"(?:[^"\\]++|\\(?s:.)?)*+(?:"|\z))*+(?:[^,\r\n]++|\r(?!\n))*+'
CELLS = rf"{CELL}(?:,{CELL})*+"
RECORD = rf"{CELLS}\r?\n"

TAIL_LINES = 12


def align_to_record_boundaries(
    blocks: DataFrame, filesystem: fs.FileSystem
) -> DataFrame:
    """Convert all ``blocks`` of a set of files into record-aligned ranges for ``with_lines``.

    A block either preserves the quote state, toggles it, or resets it to a fixed value. The state
    at the start of a block is therefore the state after the last reset, inverted once for each
    toggling block since.
    """
    text = col("text")
    record_remainder = regexp_extract(_prepend_open_quote(text), f"^{RECORD}", 0)
    # A block's last lines usually determine its final quote state, so the rest need not be matched.
    tail = substring_index(text, "\n", -TAIL_LINES - 1)
    tail_resets_state = _ends_inside_quotes(tail) == _ends_inside_quotes(
        _prepend_open_quote(tail)
    )
    transitions = (
        with_lines(blocks, filesystem)
        .withColumn("rest_lines", regexp_count(record_remainder, lit("\n")))
        .withColumn("text", when(tail_resets_state, tail).otherwise(text))
        .withColumns(
            {
                "opens": _ends_inside_quotes(text),
                "stays_open": _ends_inside_quotes(_prepend_open_quote(text)),
            }
        )
        .drop("text")
    )

    file_window = Window.partitionBy("location").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_toggled = (
        count_if(expr("opens AND NOT stays_open")).over(preceding_window) % 2 == 1
    )
    reset_state = expr("if(opens = stays_open, opens != flipped, NULL)")
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(False)
    )
    return (
        transitions.withColumn("flipped", is_toggled)
        .withColumn("in_cell", last_reset_state != col("flipped"))
        .filter("NOT in_cell OR rest_lines > 0")
        .withColumn("skipped_lines", expr("if(in_cell, rest_lines, 0)"))
        .withColumn("end", coalesce(lead("start").over(file_window), "size_bytes"))
        .withColumn("extra_lines", lead("skipped_lines", 1, 0).over(file_window))
        .select(*blocks.columns, "skipped_lines", "extra_lines")
    )


def parse_records(
    ranges: DataFrame, filesystem: fs.FileSystem, schema: StructType
) -> DataFrame:
    """Return one row per CSV record, with its range's columns, ``ragged`` and ``schema`` fields.

    Empty lines are skipped. Extra fields are dropped before parsing, leaving a trailing comma so
    that the parser still flags the record as malformed.
    """
    fields_pattern = rf"{CELL}(?:,{CELL}){{0,{len(schema) - 1}}}+,?+"
    records = regexp_extract_all(
        "text", lit(rf"\G({fields_pattern}){CELLS}(?:\r?\n|\z)")
    )
    # from_csv treats an unquoted U+FFFF as a line ending.
    needs_quoting = contains("text", lit("\uffff"))
    records = when(needs_quoting, transform(records, _quote_cells)).otherwise(records)
    field_ddls = (f"{field.name} {field.dataType.simpleString()}" for field in schema)
    schema_ddl = ", ".join([*field_ddls, "malformed string"])
    parsed = from_csv("record", schema_ddl, {"columnNameOfCorruptRecord": "malformed"})
    return (
        with_lines(ranges, filesystem)
        .select(*ranges.columns, explode(records).alias("record"))
        .filter("record != ''")
        .withColumn("cells", parsed)
        .select(
            *ranges.columns, isnotnull("cells.malformed").alias("ragged"), "cells.*"
        )
        .drop("malformed")
    )


def _prepend_open_quote(lines: Column) -> Column:
    return concat(lit('"'), lines)


def _ends_inside_quotes(lines: Column) -> Column:
    return ~lines.rlike(rf"^(?:{RECORD})*+\z")


def _quote_cells(record: Column) -> Column:
    def quote_field(field: Column) -> Column:
        escaped = format_string('"%s"', regexp_replace(field, r'["\\]', r"\\$0"))
        return when(field.startswith('"'), field).otherwise(escaped)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({CELL})"))
    return when(record == "", record).otherwise(
        array_join(transform(fields, quote_field), ",")
    )
