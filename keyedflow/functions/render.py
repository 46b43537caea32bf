"""Display forms of values, computed on the executors.

``java_double_text`` writes a double the way the order records print it: the
shortest decimal that reads back as the same double, at least one fraction
digit (``30.0``), and scientific form ``d.dddEn`` at 10^7 and above or below
10^-3. Spark's own cast prints through the JVM, whose older releases sometimes
give a longer digit string, so the digits come from Python's shortest repr in
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def format_java_double(x: float) -> str:
    """Format one double in Java's ``Double.toString`` layout with shortest digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    # repr gives the shortest digits that read back as x; normalise strips trailing zeros.
    _, digit_tuple, exponent = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digit_tuple))
    exp = len(digits) + exponent - 1
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[: exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


@F.pandas_udf(T.StringType())
def _java_double_udf(values: pd.Series) -> pd.Series:
    return values.map(format_java_double)


def java_double_text(value: Column | str) -> Column:
    """Text of a double in Java's display layout with the shortest round-trip digits."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), _java_double_udf(value.cast("double")))
