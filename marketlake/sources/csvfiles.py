"""Headed CSV reference files loaded with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the two dashboard reference files.
CATEGORY_SECTORS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("display_order", T.LongType()),
    T.StructField("is_featured", T.BooleanType()),
])
MARKET_WATCHLIST = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("priority", T.LongType()),
])

CSV_OPTIONS = {"mode": "FAILFAST", "nullValue": "", "emptyValue": ""}


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files at ``path`` with declared types.

    Empty fields become NULL, text is not trimmed, quoted fields may hold
    commas, and a value that does not parse as its type fails the load.
    """
    return spark.read.csv(path, header=True, schema=schema, **CSV_OPTIONS)


def parse_csv_content(files: DataFrame, schema: T.StructType, content_col: str = "content") -> DataFrame:
    """Parse whole CSV texts held in a column, one output row per data line.

    The first line of each text is its header, which must name the declared
    columns in order.  Lines end in CRLF or LF; empty lines are skipped.
    Parsing happens on the executors with ``from_csv``.
    """
    lines = files.select(F.posexplode(F.split(F.col(content_col), r"\r?\n")).alias("pos", "line"))
    header = ",".join(schema.fieldNames())
    bad_header = lines.where((F.col("pos") == 0) & (F.col("line") != F.lit(header))).limit(1).collect()
    if bad_header:
        raise ValueError(f"CSV header {bad_header[0]['line']!r} does not match {header!r}")
    parsed = (lines.where((F.col("pos") > 0) & (F.col("line") != ""))
              .select(F.from_csv(F.col("line"), schema.simpleString(), CSV_OPTIONS).alias("r")))
    return parsed.select("r.*")


def csv_file(csv_files: DataFrame, file_name: str, schema: T.StructType) -> DataFrame:
    """One named file of a (file_name, content) table, parsed with ``schema``."""
    return parse_csv_content(csv_files.where(F.col("file_name") == file_name), schema)
