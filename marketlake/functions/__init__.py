"""Column expressions built from Spark's native functions (no Python UDFs)."""

from marketlake.functions.columns import (
    flatten_categories,
    great_circle_distance,
    normalize_categories,
    null_safe_difference,
    null_safe_total,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
    utc_date,
    width_bucket,
    zero_safe_ratio,
)

__all__ = [
    "flatten_categories", "great_circle_distance", "normalize_categories", "null_safe_difference",
    "null_safe_total", "surrogate_key", "url_host", "url_parameter", "url_path", "utc_date",
    "width_bucket", "zero_safe_ratio",
]
