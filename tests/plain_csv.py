"""Pure-Python reference CSV parser, used to verify how Spark reads delivered files."""

import re

import pyarrow.parquet as pq

from rooftally.schema import LISTING_COLUMNS


def split_records(text: str) -> list[list[str]]:
    records = []
    fields = [""]
    position = 0
    line_start = 0
    in_quotes = False
    text += "\n"
    while position < len(text):
        char = text[position]
        if in_quotes and char == "\\" and text[position + 1] in '"\\':
            position += 1
            fields[-1] += text[position]
        elif char == '"' and (in_quotes or not fields[-1]):
            in_quotes = not in_quotes
        elif in_quotes:
            fields[-1] += char
        elif char == ",":
            fields.append("")
        elif char == "\n" or text.startswith("\r\n", position):
            if position > line_start:
                records.append(fields)
            position += char == "\r"
            fields, line_start = [""], position + 1
        else:
            fields[-1] += char
        position += 1
    return records


def inspect_file(content: bytes) -> tuple[str, list[list[str]] | None]:
    """Return the file's validation status and its records (None if the file is rejected)."""
    if not content:
        return "empty", None
    if content[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        return "bad_encoding", None
    text = content.decode("utf-16")
    if re.split("\r?\n", text, maxsplit=1)[0] != ",".join(LISTING_COLUMNS):
        return "bad_header", None
    records = split_records(text)[1:]
    return "ok" if records else "no_records", records


def _parse_number(field: str | None, numeric_type):
    try:
        value = numeric_type(field)
    except (TypeError, ValueError):
        return None
    return value if numeric_type is float or -(2**63) <= value < 2**63 else None


def read_delivered_files(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/raw_files.parquet").to_pylist()


def parse_delivered_rows(files: list[dict]) -> list[dict]:
    """Return ``file_path``, ``run_date`` and the raw listing columns for each accepted record."""
    rows = []
    for file in files:
        for record in inspect_file(file["content"])[1] or []:
            fields = [field or None for field in record] + [None] * len(LISTING_COLUMNS)
            fields[:3] = (
                _parse_number(fields[0], int),
                _parse_number(fields[1], float),
                _parse_number(fields[2], float),
            )
            file_metadata = {
                "file_path": file["file_path"],
                "run_date": file["run_date"],
            }
            rows.append({**file_metadata, **dict(zip(LISTING_COLUMNS, fields))})
    return rows
