"""Shape surfaces and the text a shape prints itself as."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def surface() -> Column:
    """Surface by kind: base * base for a Square, pi * radius * radius for a Circle
    (left to right), base * height * 0.5 for a Triangle; null for other kinds or
    missing sizes."""
    kind = F.col("kind")
    return (
        F.when(kind == "Square", F.col("base") * F.col("base"))
        .when(kind == "Circle", F.pi() * F.col("radius") * F.col("radius"))
        .when(kind == "Triangle", F.col("base") * F.col("height") * F.lit(0.5))
        .cast("double")
    )


def java_double_text(x: float) -> str | None:
    """A double written as Java writes one, with the shortest digits that read
    back to the same value: plain with at least one fractional digit from 1e-3 up
    to below 1e7, otherwise ``d.dddE<n>``."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None if x is None else "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    # repr gives the shortest round-tripping digits; read them off it.
    text = repr(abs(x))
    if "e" in text:
        m, _, e = text.partition("e")
        digits = m.replace(".", "")
        point = (m.index(".") if "." in m else len(m)) + int(e)
    else:
        whole, _, frac = text.partition(".")
        digits = whole + frac
        point = len(whole)
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    digits = stripped.rstrip("0") or "0"
    sci = point - 1
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{sci}"


@pandas_udf(StringType())
def java_double_string(values: pd.Series) -> pd.Series:
    """:func:`java_double_text` of an Arrow batch, once for each distinct value."""
    codes, distinct = pd.factorize(values)
    texts = np.array([*map(java_double_text, map(float, distinct)), None], dtype=object)
    return pd.Series(texts[codes])  # a null has the code -1


def shape_label(surface_col: Column) -> Column:
    """``COLOR Kind (S)``; a null colour prints as 'null'."""
    return F.concat(
        F.coalesce(F.col("color"), F.lit("null")),
        F.lit(" "),
        F.col("kind"),
        F.lit(" ("),
        java_double_string(surface_col),
        F.lit(")"),
    )
