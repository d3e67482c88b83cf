"""Text rules as Spark column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Pattern of the extract date inside a source file name
# (subscribers_YYYY-MM-DD_sNNN.csv).
EXTRACT_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c: Column | str) -> Column:
    """Upper-case ASCII letters only; other characters are kept as they are."""
    return F.translate(col_(c), _LOWER, _UPPER)


def match_key(c: Column | str) -> Column:
    """Key under which texts match: trailing spaces removed, ASCII case ignored.

    Leading spaces count.  Null stays null.
    """
    return ascii_upper(F.rtrim(col_(c)))


def matches(c: Column | str, word: str) -> Column:
    """True when the text equals ``word`` ignoring ASCII case and trailing spaces."""
    return match_key(c) == F.lit(word.upper())


def flag(c: Column | str, word: str = "Yes") -> Column:
    """1 when the text matches ``word`` (case-insensitive, trailing spaces ignored), else 0.

    Null gives 0, as a SQL CASE without a match does.
    """
    return F.when(matches(c, word), F.lit(1)).otherwise(F.lit(0))


def exact_yes_no(c: Column | str) -> Column:
    """Exactly 'Yes' gives 1, exactly 'No' gives 0, anything else null."""
    c = col_(c)
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0)).cast("int")


# White space removed around texts: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def extract_date(source_file: Column | str) -> Column:
    """The YYYY-MM-DD extract date inside a source file name, as a date."""
    return F.to_date(F.regexp_extract(col_(source_file), EXTRACT_DATE_PATTERN, 1), "yyyy-MM-dd")


def gender_code(c: Column | str) -> Column:
    """'M' for Male, 'F' for Female (case-insensitive, trailing spaces ignored), else null."""
    return (F.when(matches(c, "Male"), F.lit("M"))
            .when(matches(c, "Female"), F.lit("F"))
            .otherwise(F.lit(None).cast("string")))
