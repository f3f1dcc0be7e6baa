"""Column expressions used across the analyses.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(period: ColumnOrName) -> Column:
    """Year of a ``YYYYQ`` quarter code: 20162 gives 2016."""
    return F.floor(_col(period) / 10).cast("int")


def period_quarter(period: ColumnOrName) -> Column:
    """Quarter of a ``YYYYQ`` quarter code: 20162 gives 2."""
    return F.pmod(_col(period), F.lit(10)).cast("int")


def hhmm_to_hour(hhmm: ColumnOrName) -> Column:
    """Hour of an ``HHMM`` time: 550 gives 5 and 2400 gives 24; NULL stays NULL."""
    return F.floor(_col(hhmm) / 100).cast("int")


def threshold_label(delay: ColumnOrName, minutes: float) -> Column:
    """1.0 when the delay is strictly above ``minutes``, else 0.0.

    NULL and NaN give 0.0. NaN needs its own guard because Spark orders NaN
    above every number, so ``NaN > 10`` would be true.
    """
    d = _col(delay)
    return (
        F.when(d.isNotNull() & ~F.isnan(d) & (d > F.lit(minutes)), F.lit(1.0))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def is_late(delay: ColumnOrName, minutes: float) -> Column:
    """Boolean form of :func:`threshold_label`; never NULL."""
    d = _col(delay)
    return F.coalesce(~F.isnan(d) & (d > F.lit(minutes)), F.lit(False))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def fraction(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def state_number(state: ColumnOrName) -> Column:
    """Number of an ``AT-n`` federal state code: ``AT-6`` gives 6, others NULL."""
    return _col(state).substr(4, 100).try_cast("int")


# Position codes of the player feed: G and PG 1, SG 2, F and SF 3, PF 4, C 5;
# anything else (unknown or combined positions such as G-F) is 0.
POSITION_CODES = {"G": 1, "PG": 1, "SG": 2, "F": 3, "SF": 3, "PF": 4, "C": 5}


def position_code(position: ColumnOrName) -> Column:
    """Integer code of a raw position string, case-sensitive; 0 when unknown."""
    p = _col(position)
    expr = None
    for raw, code in POSITION_CODES.items():
        expr = F.when(p == raw, F.lit(code)) if expr is None else expr.when(p == raw, F.lit(code))
    return expr.otherwise(F.lit(0)).cast("int")


def parse_height(height: ColumnOrName, unit: str = "feet_dot_inches") -> Column:
    """Height from a feed value such as ``6'8"``.

    ``feet_dot_inches`` drops the ``"`` and reads the ``'`` as a decimal point,
    so ``6'8"`` is 6.8 and ``6'10"`` is 6.1, as the published models used it.
    ``inches`` gives feet * 12 + inches, so ``6'10"`` is 82. A value that does
    not parse gives NULL.
    """
    h = F.trim(_col(height))
    if unit == "feet_dot_inches":
        return F.translate(h, "'\"", ".").try_cast("double")
    if unit == "inches":
        m = F.regexp_extract(h, r"^(\d+)'(\d+)\"?$", 0)
        feet = F.regexp_extract(h, r"^(\d+)'(\d+)\"?$", 1).try_cast("double")
        inches = F.regexp_extract(h, r"^(\d+)'(\d+)\"?$", 2).try_cast("double")
        return F.when(m != "", feet * 12 + inches)
    raise ValueError(f"unknown height unit {unit!r}")


def absolute_error(label: ColumnOrName = "label", prediction: ColumnOrName = "prediction") -> Column:
    """``|label - prediction|``."""
    return F.abs(_col(label) - _col(prediction))


def round_half_up(c: ColumnOrName, digits: int = 1) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), digits)


def as_label(c: ColumnOrName) -> Column:
    """A 0/1 outcome widened to the double label that MLlib expects."""
    return _col(c).cast("double")


def format_money(c: ColumnOrName) -> Column:
    """Money with thousands separators and no decimals, for printed reports."""
    return F.format_number(_col(c).cast("double"), 0)


def format_share(c: ColumnOrName, digits: int = 1) -> Column:
    """A percentage with thousands separators and ``digits`` decimals."""
    return F.format_number(_col(c), digits)


def unit_hash(seed: int, *cols: ColumnOrName) -> Column:
    """A reproducible number in [0, 1) from the seed and the row's values.

    Depends only on the values, never on partitioning or row order, so equal
    rows always land on the same side of a split. 53 bits of a 64-bit hash
    make the fraction exact in a double.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def split_period(df, col: str = "period"):
    """Add ``year`` and ``quarter`` from a ``YYYYQ`` column."""
    return df.withColumns({"year": period_year(col), "quarter": period_quarter(col)})
