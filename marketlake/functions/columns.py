"""Column-level functions.

Each function returns a ``Column`` built from Spark's JVM-side functions, so it
stays inside whole-stage code generation and can be used in any projection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str

# NULL stand-in used by surrogate keys.
DEFAULT_KEY_NULL = "_surrogate_key_null_"

# Mean earth radius used for great-circle distances, in miles, and the
# miles-to-kilometres factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def normalize_categories(c: ColumnLike = "categories") -> Column:
    """The category list as a plain string array; a missing list becomes empty."""
    return F.coalesce(_col(c), F.array().cast(T.ArrayType(T.StringType())))


def flatten_categories(c: ColumnLike = "categories", separator: str = ", ") -> Column:
    """Categories joined in list order; NULL elements are skipped and a NULL
    or empty list gives the empty string."""
    return F.coalesce(F.array_join(_col(c), separator), F.lit(""))


def surrogate_key(fields: Sequence[ColumnLike], null_sentinel: str = DEFAULT_KEY_NULL,
                  separator: str = "-") -> Column:
    """Lower-case hex MD5 of the fields cast to text and joined by ``separator``.

    NULL fields are replaced by ``null_sentinel``.  The separator is not
    escaped, so ``("a-b", "c")`` and ``("a", "b-c")`` share a key.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(_col(f).cast("string"), F.lit(null_sentinel)) for f in fields]
    return F.md5(F.concat_ws(separator, *parts))


def null_safe_total(fields: Sequence[ColumnLike]) -> Column:
    """Row-wise sum counting NULL as zero; all NULL gives zero."""
    if not fields:
        raise ValueError("null_safe_total needs at least one field")
    return reduce(lambda a, b: a + b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def null_safe_difference(fields: Sequence[ColumnLike]) -> Column:
    """Row-wise left-to-right difference counting NULL as zero."""
    if len(fields) < 2:
        raise ValueError("null_safe_difference needs at least two fields")
    return reduce(lambda a, b: a - b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def zero_safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Division that gives NULL for a zero or NULL denominator, never an error."""
    d = _col(denominator)
    return F.try_divide(_col(numerator), F.when(d != 0, d))


def width_bucket(value: ColumnLike, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket number: 1..n inside [min, max), 0 below and n + 1 at
    or above the range, NULL for NULL."""
    if num_buckets < 1:
        raise ValueError("num_buckets must be at least 1")
    if not max_value > min_value:
        raise ValueError("max_value must exceed min_value")
    return F.width_bucket(_col(value), F.lit(float(min_value)), F.lit(float(max_value)),
                          F.lit(int(num_buckets)))


def great_circle_distance(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
                          unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees, in ``mi`` or ``km``."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles if unit == "mi" else miles * F.lit(KM_PER_MILE)


def _strip(c: Column, prefixes: Sequence[str]) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: ColumnLike) -> Column:
    """Host by plain text rules: drop every ``android-app://``, ``http://`` and
    ``https://``, then keep the text before the first ``/`` and before the
    first ``?``.  Ports stay; nothing is decoded or lower-cased."""
    rest = _strip(_col(url), ["android-app://", "http://", "https://"])
    return F.substring_index(F.substring_index(rest, "/", 1), "?", 1)


def url_path(url: ColumnLike) -> Column:
    """Path by plain text rules: drop every ``http://`` and ``https://``; the
    text after the first ``/`` up to the next ``?``.  No ``/`` but a ``?``
    gives ``''``; neither gives the whole rest.  Fragments stay."""
    rest = _strip(_col(url), ["http://", "https://"])
    slash = F.instr(rest, "/")
    after_slash = F.substring(rest, slash + 1, F.length(rest))
    return (F.when(slash > 0, F.substring_index(after_slash, "?", 1))
            .when(F.instr(rest, "?") > 0, F.lit(""))
            .otherwise(rest))


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Value of ``name=`` in a URL by plain text rules: the text after its first
    occurrence up to the next ``&`` (or the next occurrence of the name).
    The name also matches inside a longer name; an absent name or an empty
    value gives NULL; nothing is decoded."""
    marker = F.lit(f"{name}=")
    after = F.split_part(_col(url), marker, F.lit(2))
    return F.nullif(F.substring_index(after, "&", 1), F.lit(""))


def slugify(text: str) -> str:
    """Column-name form of a value: lower case, runs of spaces and dashes
    become ``_``, other symbols are removed, and a leading digit gets a ``_``."""
    s = re.sub(r"[ -]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    if s[:1].isdigit():
        s = "_" + s
    return s
