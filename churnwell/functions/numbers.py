"""Number parsing rules as Spark column expressions.

Spark's own string casts accept more than the rules allow (for example
``try_cast('12d' as double)`` is 12.0), so each rule guards the cast with a
regular expression and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwell.functions.text import col_, strip_ws

# Optional sign, then digits with at most one point (at least one digit).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The same, followed by an optional exponent.
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity spelled 'inf' or 'infinity' in any case, optionally signed.
INF_TEXT = r"^[+-]?(?i)(inf|infinity)$"
# Optional sign and ASCII digits.
INT_TEXT = r"^[+-]?[0-9]+$"


def coerce_double(c: Column | str) -> Column:
    """Coercing number parse: a decimal or exponent number, or an infinity; else null.

    White space around the text is ignored.  'NaN' and every other text give null.
    """
    t = strip_ws(c)
    return (
        F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))
        .when(t.rlike(INF_TEXT),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def strict_int(c: Column | str) -> Column:
    """Trimmed optional sign and digits within the int range gives that int, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int")).otherwise(F.lit(None).cast("int"))


def money_decimal(c: Column | str) -> Column:
    """Trimmed decimal text (no exponent) as decimal(10,2), rounded half away from zero.

    Null for anything else, and for values past 8 integer digits.
    """
    t = strip_ws(c)
    return (F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(10,2)"))
            .otherwise(F.lit(None).cast("decimal(10,2)")))


def senior_flag(c: Column | str) -> Column:
    """1 when the trimmed text is an integer other than 0, 0 when it is 0, else null."""
    t = strip_ws(c)
    return (F.when(t.rlike(r"^[+-]?0+$"), F.lit(0)).when(t.rlike(INT_TEXT), F.lit(1))
            .otherwise(F.lit(None).cast("int")))


def is_finite(c: Column | str) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))
