"""Scalar column functions: cleaning and matching text, parsing quantities and dates, date parts and
arithmetic, JSON fields and small vector maps — all built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_clean(c: Column, case: str | None = "lower", strip_chars: str | None = None) -> Column:
    """Trim (a character set when given), collapse inner white space and set the case."""
    out = F.btrim(c, F.lit(strip_chars)) if strip_chars else F.trim(c)
    out = F.regexp_replace(out, r"\s+", " ")
    if case == "lower":
        return F.lower(out)
    if case == "upper":
        return F.upper(out)
    if case == "title":
        return F.initcap(out)
    return out


def string_match(c: Column, pattern: str, ignore_case: bool = True) -> Column:
    """Regular-expression containment, case-insensitive by default."""
    return c.rlike(("(?i)" if ignore_case else "") + pattern)


def regex_extract(c: Column, pattern: str, group: int = 1) -> Column:
    """The matched group, or null when nothing matches."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def split_part(c: Column, sep: str, n: int) -> Column:
    """The n-th part (1-based) of a split, null when absent."""
    return F.get(F.split(c, sep), n - 1)


def parse_quantity(c: Column) -> Column:
    """Numbers from text such as '$1,200', '1,000+', '3.5k', '2M' or '3 yrs 4 mths' (years as decimals)."""
    txt = F.lower(F.trim(c))
    num = F.regexp_replace(F.regexp_extract(txt, r"(-?[0-9][0-9,]*\.?[0-9]*)", 1), ",", "")
    base = num.try_cast("double")
    mult = (F.when(txt.rlike(r"[0-9.]\s*k\b"), 1e3).when(txt.rlike(r"[0-9.]\s*m\b"), 1e6)
            .when(txt.rlike(r"[0-9.]\s*(bn|b)\b"), 1e9).otherwise(1.0))
    y = F.regexp_extract(txt, r"([0-9]+)\s*y", 1).try_cast("double")
    mo = F.regexp_extract(txt, r"([0-9]+)\s*m(?:th|o)", 1).try_cast("double")
    duration = F.coalesce(y, F.lit(0.0)) + F.coalesce(mo, F.lit(0.0)) / 12
    return F.when(txt.rlike(r"[0-9]+\s*y|[0-9]+\s*m(?:th|o)"), duration).otherwise(base * mult)


def flags_to_label(cols: Sequence[str], sep: str = ", ") -> Column:
    """Names of the columns whose flag is set, joined (empty string when none)."""
    return F.concat_ws(sep, *[F.when(F.col(c).cast("boolean"), F.lit(c)) for c in cols])


def date_parse_format(c: Column, fmt: str | None = None, out_fmt: str | None = None) -> Column:
    """Parse text to a timestamp (null when it does not parse) and optionally format it again."""
    ts = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return F.date_format(ts, out_fmt) if out_fmt else ts


def yyyymm_to_date(c: Column) -> Column:
    return F.make_date((c / 100).cast("int"), (c % 100).cast("int"), F.lit(1))


def date_parts(c: Column) -> dict[str, Column]:
    """Year, month, day of year, weekday (Monday 0), hour, quarter label and northern season."""
    m = F.month(c)
    season = (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
              .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))
    return {"year": F.year(c), "month": m, "day_of_year": F.dayofyear(c), "weekday": F.weekday(c),
            "hour": F.hour(c), "quarter": F.concat(F.lit("Q"), F.quarter(c).cast("string")), "season": season}


def inclusive_days(start: Column, end: Column) -> Column:
    return F.datediff(F.to_date(end), F.to_date(start)) + 1


def age_years(birth: Column, on: Column) -> Column:
    """Completed calendar years between two dates."""
    return F.floor(F.months_between(F.to_date(on), F.to_date(birth)) / 12).cast("int")


def decimal_hours(ts: Column) -> Column:
    return F.hour(ts) + F.minute(ts) / 60 + F.second(ts) / 3600


def json_fields(c: Column, paths: dict[str, str]) -> dict[str, Column]:
    """Fields of a JSON text column by JSON path, e.g. {'user': '$.user.name'}."""
    return {name: F.get_json_object(c, path) for name, path in paths.items()}


def first_map_value(c: Column) -> Column:
    """The first value of a JSON object column (a dict-valued field)."""
    return F.element_at(F.map_values(F.from_json(c, "map<string,string>")), 1)


def linear_map(vec: Column, matrix: Sequence[Sequence[float]]) -> Column:
    """Apply one matrix to every vector column value: out_i = sum_j m_ij v_j."""
    rows = [F.array(*[F.lit(float(x)) for x in r]) for r in matrix]
    return F.array(*[F.aggregate(F.zip_with(r, vec, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
                     for r in rows])
