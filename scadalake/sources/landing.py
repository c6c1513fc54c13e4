"""The landing folder of CSV files.

``audit_landing_lines`` profiles files from a table of their text lines
(``file_name``, ``line_no``, ``line``): the header, whether it is the standard
one, and how many data lines have too few or too many fields. It is one
aggregation grouped by file, so every file is audited in parallel.

``relative_file_name`` turns the file path Spark reports for a row into the
file's name relative to the landing root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scadalake.config import READING_COLUMNS

STANDARD_HEADER = ",".join(READING_COLUMNS)

# A double-quoted segment; commas inside it do not separate fields.
QUOTED_SEGMENT = r'"[^"]*"'


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside double quotes."""
    unquoted = F.regexp_replace(line, QUOTED_SEGMENT, "")
    return F.size(F.split(unquoted, ",", -1))


def audit_landing_lines(
    lines: DataFrame, expected_fields: int = len(READING_COLUMNS), standard_header: str = STANDARD_HEADER
) -> DataFrame:
    """One row per file: header, standard, data_rows, short_rows, long_rows."""
    is_data = F.col("line_no") > 1
    fields = field_count(F.col("line"))
    return (
        lines.groupBy("file_name")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
            F.count_if(is_data).alias("data_rows"),
            F.count_if(is_data & (fields < expected_fields)).alias("short_rows"),
            F.count_if(is_data & (fields > expected_fields)).alias("long_rows"),
        )
        .select(
            "file_name",
            "header",
            F.coalesce(F.col("header") == F.lit(standard_header), F.lit(False)).alias("standard"),
            "data_rows",
            "short_rows",
            "long_rows",
        )
    )


def relative_file_name(file_path: Column, landing_root: str) -> Column:
    """The part of a file's URI after the landing root folder, with its characters decoded."""
    root = landing_root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    # Spark reports local files as file:/... or file:///...; match the root
    # wherever it begins in the URI.
    marker = root.lstrip("/") + "/"
    # URIs keep a plus sign as it is, which decoding would take for a space.
    return F.substring_index(F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B"))), marker, -1)
