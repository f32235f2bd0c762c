"""Geo-point text for search documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, always in plain notation.

    Spark prints magnitudes below 1e-3 or from 1e7 in scientific notation
    (``5.0E-4``); those are rewritten to plain digits (``0.0005``). Whole
    numbers keep one digit after the point (``-115.0``).
    """
    text = x.cast("string")
    mant = F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(text, r"^(-?)", 1)
    lead = F.regexp_extract(text, r"^-?([0-9])\.", 1)
    frac = F.regexp_replace(F.regexp_extract(text, r"\.([0-9]+)E", 1), r"0+$", "")
    exp = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.concat(lead, frac)
    negative_exp = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole_len = exp + 1
    positive_exp = F.concat(
        sign,
        F.rpad(digits, F.greatest(whole_len, F.length(digits)).cast("int"), "0").substr(F.lit(1), whole_len),
        F.lit("."),
        F.coalesce(F.nullif(F.substring(digits, whole_len + 1, 1 << 20), F.lit("")), F.lit("0")),
    )
    return (F.when(mant == "", text)
            .when(exp < 0, negative_exp)
            .otherwise(positive_exp))


def geo_point_text(lat: str | Column, lon: str | Column) -> Column:
    """``"<lat>, <lon>"``; NULL when either coordinate is NULL."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return F.when(la.isNotNull() & lo.isNotNull(),
                  F.concat(plain_double_text(la), F.lit(", "), plain_double_text(lo)))


def valid_geo_point(text: Column) -> Column:
    """True when ``text`` is ``<lat>, <lon>`` with lat in [-90, 90] and lon in [-180, 180]."""
    pattern = r"^(-?[0-9]+(\.[0-9]+)?), (-?[0-9]+(\.[0-9]+)?)$"
    lat = F.regexp_extract(text, pattern, 1).try_cast("double")
    lon = F.regexp_extract(text, pattern, 3).try_cast("double")
    return (text.rlike(pattern) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
