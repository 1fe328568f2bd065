"""Scalar column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from hourcast.functions.expressions import (absolute_error, calendar_columns, category_label,
                                            coerce_numeric, linear_prediction, nan_to_null,
                                            r2_from_sums, utc_date)

__all__ = ["absolute_error", "calendar_columns", "category_label", "coerce_numeric",
           "linear_prediction", "nan_to_null", "r2_from_sums", "utc_date"]
