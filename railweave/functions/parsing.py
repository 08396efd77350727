"""Strict parsing of numbers and dates. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, regexp_replace, when

NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
DATE_PATTERN = r"\A([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\z"


def to_number(name: str) -> Column:
    """Parse a string column as a finite double.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal notation.
    """
    value = f"if(string(`{name}`) RLIKE r'{NUMBER_PATTERN}', try_cast(`{name}` AS DOUBLE), NULL)"
    return expr(f"nullif(nullif({value}, double('inf')), double('-inf'))")


def to_date(name: str) -> Column:
    """Parse a string column as a date, accepting only valid dates in exact ``dd-MM-yyyy`` form."""
    iso_date = regexp_replace(name, DATE_PATTERN, "$3-$2-$1")
    return when(col(name).rlike(DATE_PATTERN), iso_date.try_cast("date"))


def significant(value: Column, digits: int = 12) -> Column:
    """Round to significant digits so that floating-point summation order cannot break ties."""
    return format_string(f"%.{digits - 1}e", value.cast("double")).cast("double")
