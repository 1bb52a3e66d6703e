"""Small column-expression helpers.

They only compose built-in Spark functions, so every expression stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.config import GRADE_ORDER, PRE_K_GRADES, ENTRY_GRADES, SIZE_BAND_EDGES, SIZE_BAND_LABELS


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part, whole, places: int = 2) -> Column:
    """``part / whole * 100`` rounded half-up; NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(col(part) * F.lit(100.0), col(whole)), places)


def ratio(num, den, places: int | None = None) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0; optionally rounded half-up."""
    r = F.try_divide(col(num).cast("double"), col(den))
    return F.round(r, places) if places is not None else r


def flag(predicate: Column) -> Column:
    """A strict boolean: NULL predicates count as false."""
    return F.coalesce(predicate, F.lit(False))


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false)."""
    return F.count_if(flag(predicate))


def grade_ordinal(c) -> Column:
    """Ordinal of a grade label (PE 0 ... 12 14); NULL for labels outside the order.

    Matching is exact: ``" K"`` or ``"k"`` have no ordinal.
    """
    pairs = []
    for label, ordinal in GRADE_ORDER:
        pairs += [F.lit(label), F.lit(ordinal)]
    return F.create_map(*pairs)[col(c)]


def plain_grade(c) -> Column:
    """A grade label without the case, surrounding space and leading zeros that it was entered with."""
    return F.regexp_replace(F.upper(F.trim(col(c))), "^0+", "")


def grade_with_ordinal(ordinal) -> Column:
    """Grade label for an ordinal; the inverse of :func:`grade_ordinal`."""
    pairs = []
    for label, o in GRADE_ORDER:
        pairs += [F.lit(o), F.lit(label)]
    return F.create_map(*pairs)[col(ordinal)]


def grade_class(c) -> Column:
    """'entry' for K and 9, 'pre_k' for PE and PK, 'standard' for other ordered grades."""
    g = col(c)
    return (F.when(g.isin(*ENTRY_GRADES), "entry")
            .when(g.isin(*PRE_K_GRADES), "pre_k")
            .when(grade_ordinal(g).isNotNull(), "standard"))


def size_band(c) -> Column:
    """Right-closed size band of a positive count: '1-5', '6-10', ..., '100+'."""
    x = col(c)
    expr = None
    for upper, label in zip(SIZE_BAND_EDGES[1:], SIZE_BAND_LABELS):
        cond = (x > SIZE_BAND_EDGES[0]) & (x <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(x > SIZE_BAND_EDGES[-1], SIZE_BAND_LABELS[-1])


def utc(c) -> Column:
    """A timestamp's date and time in UTC, whatever the session's time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(c).cast("timestamp_ntz"))


def sentinel_to_null(c, sentinel_year: int) -> Column:
    """NULL where a timestamp lies in the sentinel year (year 9999 = still open)."""
    x = col(c)
    return F.when(F.year(utc(x)) == sentinel_year, F.lit(None).cast("timestamp")).otherwise(x)


def is_sentinel(c, sentinel_year: int) -> Column:
    return flag(F.year(utc(c)) == sentinel_year)


def year_to_int(c) -> Column:
    """Double school year to int by truncation; NaN, infinite or out-of-range give NULL."""
    return col(c).try_cast("int")
