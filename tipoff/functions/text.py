"""Parsers for numbers, dates and labels in string columns. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    translate,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_DAY_YEAR_PATTERN = r"\A *([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4}) *\z"
_NUMBER_PARTS = r"([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"


def parse_bigint(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Unlike a cast, rejects padding."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. Unlike a cast, rejects `NaN`."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a number such as 7, 7.0 or 0.7e1 if it is an exact integer that fits in 64 bits."""
    sign, int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS, n) for n in range(1, 5)
    )
    digits = rtrim(concat(int_part, frac_part), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    n_zeros = power + length(int_part) - length(digits)
    expanded = concat(sign, digits, repeat(lit("0"), n_zeros.try_cast("int")))
    value = when(digits == "", 0).when(
        n_zeros.between(0, 18), expanded.try_cast("bigint")
    )
    return when(text.rlike(DECIMAL_PATTERN), value)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_month_day_year(text: Column) -> Column:
    """Parse a valid calendar date in month-day-year order, such as 11/2/1984 or 11-02-1984."""
    year_first = regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return when(text.rlike(MONTH_DAY_YEAR_PATTERN), year_first.try_cast("date"))


def replace_first(text: Column, old: str, new: Column) -> Column:
    """Replace the first match of `old`. Text with no match is unchanged, even if `new` is null."""
    position = instr(text, old)
    return when(position > 0, overlay(text, new, position, len(old))).otherwise(text)


def clean_label(team_name: Column | str) -> Column:
    """Build a diagram label by removing the first apostrophe and all spaces and ampersands."""
    return translate(regexp_replace(team_name, r"\A([^']*)'", "$1"), " &", "")
