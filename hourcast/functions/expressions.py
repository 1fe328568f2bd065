"""Column expressions for cleaning, calendars, category labels and metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.schemas import CATEGORY_NAMES


#: A decimal number, with or without an exponent. Casts alone would also take suffixes such as the d in 12d.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; in Spark NaN compares greater than every number and poisons means."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def coerce_numeric(c) -> Column:
    """Text or number to DOUBLE; anything that is not a finite number becomes NULL.

    White space is trimmed; 'NaN', 'Infinity', '12d' and other text give NULL. ``try_cast`` never raises
    under ANSI mode.
    """
    text = F.trim(_col(c).cast("string"))
    v = F.when(text.rlike(DECIMAL), text).try_cast("double")
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def utc_date(ts="timestamp") -> Column:
    """Calendar date of a UTC instant (the session zone is UTC)."""
    return F.to_date(_col(ts))


def calendar_columns(ts="timestamp") -> dict[str, Column]:
    """Hour, day of month, month, weekday with Monday 0, and the weekend flag, in UTC."""
    t = _col(ts)
    dow = F.weekday(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int"),
    }


def category_label(value) -> Column:
    """Name the AQI category of a (possibly fractional) value.

    Round half to even, clamp to 1..5 and name it. NULL stays NULL (``least``/``greatest`` alone would
    turn NULL into an end of the range).
    """
    v = _col(value)
    idx = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.bround(v.cast("double"), 0))).cast("int")
    names = F.array(*[F.lit(n) for n in CATEGORY_NAMES])
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.element_at(names, idx))


def absolute_error(a, b) -> Column:
    return F.abs(_col(a) - _col(b))


def linear_prediction(intercept: float, coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """``intercept + sum(coefficient * feature)`` as one codegen-friendly expression.

    Any NULL feature makes the prediction NULL.
    """
    if len(coefficients) != len(features):
        raise ValueError(f"{len(coefficients)} coefficients for {len(features)} features")
    expr = F.lit(float(intercept))
    for w, name in zip(coefficients, features):
        expr = expr + F.lit(float(w)) * F.col(name).cast("double")
    return expr


def r2_from_sums(sse: Column, sst: Column, constant: Column | None = None) -> Column:
    """R squared from the error and total sums of squares.

    On a constant target it is 1 for a perfect fit and 0 otherwise. ``constant`` marks that case
    exactly (min = max of the target); without it, sst = 0 is used.
    """
    is_constant = constant if constant is not None else (sst == 0)
    return (F.when(sse.isNull() | sst.isNull(), F.lit(None).cast("double"))
            .when(is_constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))
