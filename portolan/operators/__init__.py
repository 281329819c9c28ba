"""Cleaning, deduplication, statistics, profiling and quality operators over DataFrames."""

from portolan.operators.cleaning import (
    AIRPORT_KEY,
    AIRPORT_WIDE_KEY,
    DEMOGRAPHICS_KEY,
    DEMOGRAPHICS_REQUIRED,
    TEMPERATURE_KEY,
    clean_airports,
    clean_arrivals,
    clean_demographics,
    clean_temperatures,
    drop_missing,
)
from portolan.operators.dedup import first_rows, keep_first
from portolan.operators.profiling import (
    drop_sparse_columns,
    missingness_by_bucket,
    profile_categorical,
    profile_nulls,
    profile_numeric,
    profile_numeric_approx,
    sparse_columns,
)
from portolan.operators.quality import (
    check_keys,
    check_non_empty,
    cleaning_audit,
    require_passed,
    require_unique,
)
from portolan.operators.stats import exact_quantiles, pearson

__all__ = [
    "AIRPORT_KEY",
    "AIRPORT_WIDE_KEY",
    "DEMOGRAPHICS_KEY",
    "DEMOGRAPHICS_REQUIRED",
    "TEMPERATURE_KEY",
    "check_keys",
    "check_non_empty",
    "clean_airports",
    "clean_arrivals",
    "clean_demographics",
    "clean_temperatures",
    "cleaning_audit",
    "drop_missing",
    "exact_quantiles",
    "first_rows",
    "keep_first",
    "missingness_by_bucket",
    "pearson",
    "profile_categorical",
    "profile_nulls",
    "profile_numeric",
    "profile_numeric_approx",
    "drop_sparse_columns",
    "require_passed",
    "require_unique",
    "sparse_columns",
]
