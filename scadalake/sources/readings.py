"""Readers of turbine readings.

``read_readings_csv`` scans landing CSV files with the fixed five-column
schema. Fields bind by position whatever the header says; line 1 of every file
is a header and is skipped. Values are read as text and converted with Spark
built-ins, so the rules are exact and independent of Java's lenient number
parsing:

* ``turbine_id`` is a whole number in int range written in digits with an
  optional sign; anything else (``1001.0``, ``T-17``) is NULL.
* a measure is a decimal or exponent number, ``NaN``, ``Inf`` or ``-Inf``;
  anything else (``nan``, ``abc``, ``0x10``, empty) is NULL.
* missing trailing fields are NULL and extra fields are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scadalake.config import (
    MEASURES,
    POWER_OUTPUT,
    READING_COLUMNS,
    TIMESTAMP,
    TURBINE_ID,
    WIND_DIRECTION,
    WIND_SPEED,
)

READING_SCHEMA = T.StructType(
    [
        T.StructField(TIMESTAMP, T.StringType(), True),
        T.StructField(TURBINE_ID, T.IntegerType(), True),
        T.StructField(WIND_SPEED, T.DoubleType(), True),
        T.StructField(WIND_DIRECTION, T.DoubleType(), True),
        T.StructField(POWER_OUTPUT, T.DoubleType(), True),
    ]
)

_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in READING_COLUMNS])

# Whole numbers with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal numbers with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of the special double values.
NAN_TEXT = "NaN"
POSITIVE_INFINITY_TEXT = "Inf"
NEGATIVE_INFINITY_TEXT = "-Inf"


def parse_integer(text: Column) -> Column:
    """Int from digit text; NULL for anything else or out of int range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_measure(text: Column) -> Column:
    """Double from decimal/exponent text, NaN and the infinities; else NULL."""
    return (
        F.when(text == NAN_TEXT, F.lit(float("nan")))
        .when(text == POSITIVE_INFINITY_TEXT, F.lit(float("inf")))
        .when(text == NEGATIVE_INFINITY_TEXT, F.lit(float("-inf")))
        .when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    )


def typed_readings(text_df: DataFrame) -> DataFrame:
    """Convert the five text fields of a reading to the reading schema."""
    extra = [c for c in text_df.columns if c not in READING_COLUMNS]
    return text_df.select(
        F.nullif(F.col(TIMESTAMP), F.lit("")).alias(TIMESTAMP),
        parse_integer(F.col(TURBINE_ID)).alias(TURBINE_ID),
        *[parse_measure(F.col(c)).alias(c) for c in MEASURES],
        *extra,
    )


def _without_headers(lines: DataFrame) -> DataFrame:
    """Text lines (file_path, start, line) without the first line of each file.

    ``start`` is where the part of the file that a row comes from begins. A task
    reads the lines of a part in order, one part after the other, so no rows
    need to be sorted or counted. Python only sees a number for each line that
    tells one file from the next, not the line itself nor its path.
    """

    @F.arrow_udf("boolean")
    def begins_file(files: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last = None
        for file in files:
            before = pa.concat_arrays([pa.array([last], file.type), file])[:-1]
            yield pc.and_(file.is_valid(), pc.fill_null(pc.not_equal(file, before), True))
            last = file[-1].as_py() if len(file) else last

    # NULL for later parts of a file, which have no header.
    file = F.when(F.col("start") == 0, F.xxhash64("file_path"))
    # The answer depends on the lines before, so Spark must neither move nor repeat the call.
    return lines.where(~begins_file.asNondeterministic()(file))


def read_readings_csv(
    spark: SparkSession,
    path: str | list[str],
    with_file_path: bool = False,
    recursive: bool = True,
    only: list[str] | None = None,
) -> DataFrame:
    """Scan CSV readings at ``path`` (a file, folder or glob).

    Every line but the first of a file is a row, also a blank one, whose fields
    are all NULL. With ``recursive`` every ``*.csv`` below a folder is read and
    folder names are not taken as partition columns. With ``with_file_path`` a
    ``file_path`` column names each row's file. ``only`` lists the URIs of the files
    to read, as in that column. Spark leaves out the others when it plans the scan,
    which is much faster than checking many paths one by one.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    files = reader.text(path)
    if only is not None:
        files = files.where(F.col("_metadata.file_path").isin(only))
    lines = files.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")
    )
    fields = F.from_csv("line", _TEXT_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "), {"mode": "PERMISSIVE"})
    raw = _without_headers(lines).select(fields.alias("fields"), "file_path")
    return typed_readings(raw.select("fields.*", *(["file_path"] if with_file_path else [])))


def reading_columns(df: DataFrame) -> DataFrame:
    """The five reading columns of a wider table, in reading order."""
    return df.select(*READING_COLUMNS)
