"""Declared schemas of the feed, the raw history and the models."""

from pyspark.sql import types as T

OUTCOME = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("day_change", T.DoubleType()),
])

CATEGORIES = T.ArrayType(T.StringType())
OUTCOMES = T.ArrayType(OUTCOME)

# Raw market history: one row per market entry of a loaded snapshot.
RAW = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("liquidity", T.DoubleType()),
    T.StructField("categories", CATEGORIES),
    T.StructField("outcomes", OUTCOMES),
    T.StructField("end_date", T.StringType()),
    T.StructField("extraction_timestamp", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])
RAW_COLUMNS = [f.name for f in RAW.fields]

# Snapshot rows as they come out of the payload ingest (no load time yet).
SNAPSHOT_COLUMNS = RAW_COLUMNS[:-1]
LAKE_PARTITIONS = ["year", "month", "day", "run_id"]
LAKE = T.StructType(RAW.fields[:-1] + [T.StructField(c, T.StringType()) for c in LAKE_PARTITIONS])

# Feed payload as parsed from JSON.  Measures are read as text so that both
# JSON numbers and quoted numbers survive; they are cast to double afterwards.
_PAYLOAD_OUTCOME = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("probability", T.StringType()),
    T.StructField("day_change", T.StringType()),
])
PAYLOAD_MARKET = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("volume_24h", T.StringType()),
    T.StructField("liquidity", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("outcomes", T.ArrayType(_PAYLOAD_OUTCOME)),
    T.StructField("endDate", T.StringType()),
])
PAYLOAD = T.StructType([T.StructField("markets", T.ArrayType(PAYLOAD_MARKET))])

LANDED = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STAGING_COLUMNS = [
    "market_slug", "market_title", "market_url", "total_volume", "volume_last_24h",
    "liquidity", "categories", "outcomes", "data_extracted_at",
]
DIMENSION_COLUMNS = ["market_slug", "market_title", "market_url", "categories", "data_extracted_at"]
STATS_COLUMNS = ["market_slug", "total_volume", "volume_last_24h", "liquidity", "data_extracted_at"]
OUTCOMES_FACT_COLUMNS = ["market_slug", "outcome_title", "probability", "day_change", "data_extracted_at"]
MART_COLUMNS = [
    "market_slug", "market_title", "categories_list", "outcome_title", "probability",
    "total_volume", "liquidity", "data_extracted_at",
]
MART = T.StructType([T.StructField(c, T.TimestampType() if c == "data_extracted_at" else
                                   T.DoubleType() if c in ("probability", "total_volume", "liquidity") else T.StringType())
                     for c in MART_COLUMNS])
STATS_KEY = ["market_slug", "data_extracted_at"]
OUTCOMES_KEY = ["market_slug", "outcome_title", "data_extracted_at"]
MART_KEY = OUTCOMES_KEY
