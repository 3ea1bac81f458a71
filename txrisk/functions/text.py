"""Cleaning and normalisation of string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lowercase tokens that represent a missing value in exports.
MISSING_TOKENS = ("", "na", "n/a", "null", "none", "nan")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(trim_whitespace(text)), F.lit(""))


def null_if_missing(value: Column) -> Column:
    """Replace an already trimmed value with null if it is empty or a missing-value token."""
    return F.when(~F.lower(value).isin(*MISSING_TOKENS), value)


def escaped_column(name: str) -> Column:
    """Reference a column by its literal name, since user-supplied headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
