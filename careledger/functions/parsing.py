"""Strict parsing of raw input strings.

Spark's casts are lenient: they trim whitespace, accept ``2024-6`` and ``1e3``, and round excess decimals. Source
values must not change silently, so their format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from careledger.functions.columns import ColumnOrName, as_column

# Strings that source systems use to represent null.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "None")

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0++)?\z"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_csv(line: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields. Returns null for malformed quoting, which ``from_csv`` would accept."""
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, unquoted
    )


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Return whether the line's last field has an opening quote but no closing quote."""
    open_field = '"(?:[^"]++|"")*+'
    return as_column(line).contains('"') & as_column(line).rlike(
        rf'\A(?:(?:{open_field}"|(?!"))[^,]*+,)*+{open_field}\z'
    )


def null_if_missing(text_sql: str) -> Column:
    """Evaluate a SQL string expression, such as a column name, replacing any of ``NULL_TOKENS`` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(f"CASE WHEN {text_sql} NOT IN ({tokens}) THEN {text_sql} END")


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Return whether the string consists of digits with an optional minus sign and fractional part."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_date(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Invalid input fails the job, or returns null if ``strict`` is false."""
    return parse_value(text, DateType(), strict)


def parse_value(text: ColumnOrName, data_type: DataType, strict: bool = True) -> Column:
    """Losslessly parse a string as ``data_type``, so ``3.0`` is a valid int and ``2.5`` is not.

    Invalid input fails the job, or returns null if ``strict`` is false.
    """
    text = as_column(text)
    match data_type:
        case StringType():
            return text
        case DateType():
            valid_text = F.when(text.rlike(_ISO_DATE_PATTERN), text)
        case IntegerType() | LongType():
            valid_text = F.regexp_extract(text, _INTEGER_PATTERN, 1)
        case DecimalType(scale=scale) if scale > 0:
            valid_text = F.when(
                text.rlike(rf"\A-?[0-9]++(?:\.[0-9]{{1,{scale}}}+0*+)?\z"), text
            )
        case _:
            raise TypeError(f"cannot parse text as {data_type.simpleString()}")
    value = valid_text.try_cast(data_type.simpleString())
    if not strict:
        return value
    parse_error = F.raise_error(
        F.concat(F.lit(f"not a valid {data_type.simpleString()}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(value, parse_error))
