"""Composite text keys of the saved results, built and taken apart.

Saved results identify a row by one text key: ``'country yyyy-mm'`` for the
monthly statistics and ``'country ; city'`` for the gap ranking. These
helpers read such keys back into typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.parsing import col_of

_MONTH_KEY = r"^(.*) ([0-9]{4})-([0-9]{2})$"


def split_monthly_key(key) -> list[Column]:
    """country (NULL for the text 'null'), year and month of a 'country yyyy-mm' key."""
    k = col_of(key)
    country = F.regexp_extract(k, _MONTH_KEY, 1)
    return [F.when(country != "null", country).alias("country"),
            F.regexp_extract(k, _MONTH_KEY, 2).cast("int").alias("year"),
            F.regexp_extract(k, _MONTH_KEY, 3).cast("int").alias("month")]


def split_ranking_key(key) -> list[Column]:
    """country and city of a 'country ; city' key (split at the first separator)."""
    k = col_of(key)
    return [F.regexp_extract(k, r"^(.*?) ; (.*)$", 1).alias("country"),
            F.regexp_extract(k, r"^(.*?) ; (.*)$", 2).alias("city")]
