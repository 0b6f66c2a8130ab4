"""Calendar column expressions. Weekdays count from Monday = 0."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Seasons by calendar quarter.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday0(d) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(d)).cast("int")


def is_weekend(d) -> Column:
    return weekday0(d) >= 5


def weekday_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday0(d) + 1)


def season(d) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SEASONS]), F.quarter(_col(d)))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def date_parts(d, prefix: str = "date_") -> dict[str, Column]:
    """Calendar parts with month and quarter edges and season, keyed by output name."""
    c = _col(d)
    q_start = F.trunc(c, "quarter")
    return {
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}day_of_week": weekday0(c),
        f"{prefix}quarter": F.quarter(c),
        f"{prefix}is_weekend": is_weekend(c),
        f"{prefix}is_month_start": F.dayofmonth(c) == 1,
        f"{prefix}is_month_end": c == F.last_day(c),
        f"{prefix}is_quarter_start": c == q_start,
        f"{prefix}is_quarter_end": c == F.date_sub(F.add_months(q_start, 3), 1),
        f"{prefix}season": season(c),
    }


def time_features(d) -> dict[str, Column]:
    """Unprefixed calendar fields plus cyclic month and weekday encodings."""
    c = _col(d)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "day_of_week": weekday0(c),
        "is_weekend": is_weekend(c),
        "quarter": F.quarter(c),
        "week_of_year": F.weekofyear(c),
        "month_sin": F.sin(F.month(c) * F.lit(2 * math.pi / 12)),
        "month_cos": F.cos(F.month(c) * F.lit(2 * math.pi / 12)),
        "day_of_week_sin": F.sin(weekday0(c) * F.lit(2 * math.pi / 7)),
        "day_of_week_cos": F.cos(weekday0(c) * F.lit(2 * math.pi / 7)),
    }


def weekday_name_from_order(order) -> Column:
    """English weekday name for a Monday = 0 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(order) + 1)
