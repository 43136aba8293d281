"""String normalization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName, as_column

# All characters with the Unicode White_Space property. By default, Spark's ``trim`` removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WORD_PATTERN = r"\A[A-Za-z]*+[0-9]*+\z"


def strip_text(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def has_surrounding_whitespace(text: ColumnOrName) -> Column:
    """Return whether the string has leading or trailing whitespace."""
    return strip_text(text) != as_column(text)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters: ``d'orvik`` becomes ``D'Orvik`` and ``SMS`` becomes ``Sms``.

    ``initcap`` treats only spaces as word boundaries, so a space is inserted before each run and removed afterwards.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def normalize_text(text: ColumnOrName) -> Column:
    """Strip and title-case a string, with a fast path for single ASCII words such as ids, flags and most names."""
    text = as_column(text)
    capitalised = F.concat(
        F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2)))
    )
    return F.when(text.rlike(_ASCII_WORD_PATTERN), capitalised).otherwise(
        title_case(strip_text(text))
    )


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last names with a space. Returns null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def format_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a zero-padded business key such as ``P0007``. Numbers wider than ``width`` are not truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))
