"""Reading integers and yes/no flags that are stored as text.

Both rules are plain column expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a value: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"

# A base-10 integer with an optional sign, surrounded by optional white space.
INTEGER_TEXT = rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$"

# Spellings of a true and of a false flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """The digits (with sign) of an integer written as text, '' when it is not one."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1)


def to_long(c: Column | str) -> Column:
    """Text read as a 64-bit integer; NULL when it is not one or does not fit.

    Leading zeros and surrounding white space are allowed: ``' 0012 '`` is 12.
    """
    return integer_text(c).try_cast("bigint")


def to_int(c: Column | str) -> Column:
    """Text read as a 32-bit integer; NULL when it is not one or does not fit."""
    return integer_text(c).try_cast("int")


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def flag_value(c: Column | str) -> Column:
    """A text flag as a boolean: true, false, or NULL when it is neither."""
    word = F.lower(trimmed(c))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def is_true(c: Column | str) -> Column:
    """True only for a text flag that reads as true; NULL and junk are false."""
    return F.coalesce(flag_value(c), F.lit(False))
