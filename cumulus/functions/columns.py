"""Scalar column expressions shared by the operators.

Every helper returns a ``Column`` so that it stays inside Catalyst and
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """Guarded division: 0.0 on a zero denominator, else ``ratio``.

    A zero denominator wins over a NULL numerator (the guard is checked
    first: ``if den != 0: r = num / den else 0``). A NULL denominator gives NULL.
    """
    d = _col(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(ratio(num, d))


def round_half_up(x: Column | str, places: int = 4) -> Column:
    """Round half up on the decimal scale: ``floor(x * 10^p + 0.5) / 10^p``.

    Written out rather than ``F.round`` so that every engine that evaluates
    the same formula agrees on ties.
    """
    scale = float(10**places)
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """Ratio rounded half up to ``places`` and then scaled to 0-100."""
    return round_half_up(ratio(num, den), places) * F.lit(100.0)


def value_range(c: Column | str) -> Column:
    """Aggregate spread ``max(c) - min(c)``."""
    return F.max(_col(c)) - F.min(_col(c))


def threshold_flag(value: Column | str, cut: Column | str) -> Column:
    """1 when ``value`` is strictly above ``cut``, 0 when not, NULL when either is NULL."""
    return (_col(value) > _col(cut)).cast("int")


def county_key(fips: str = "fips", state: str = "state", county: str = "county") -> list[Column]:
    """The county identity: ``fips``, or ``(state, county)`` where fips is NULL.

    Returned as three columns ``k_fips, k_state, k_county`` whose name parts
    are NULL whenever fips is set, so that a fips whose rows carry different
    names still forms one key.
    """
    f = F.col(fips)
    return [
        f.alias("k_fips"),
        F.when(f.isNull(), F.col(state)).alias("k_state"),
        F.when(f.isNull(), F.col(county)).alias("k_county"),
    ]


KEY_COLS = ["k_fips", "k_state", "k_county"]


def hash_split_is_test(key: Column | str, seed: int = 42) -> Column:
    """Seeded hash split: true when ``md5('<seed>:' + key)`` starts with 0-7.

    Depends only on the key, so the split is stable across runs, label
    thresholds and partitionings, and about half of the keys are test rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.substring(digest, 1, 1) < F.lit("8")
