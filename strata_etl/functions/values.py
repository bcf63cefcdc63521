"""Strict text-to-value parsers built from Spark expressions.

Landing CSV files carry text that must become typed values. A value that is
not a well-formed literal of its type becomes NULL; nothing is coerced
(no trimming, no thousands separators, no alternative date layouts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The end is that of the text (``\z``); ``$`` would also match before a last line end.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL_2 = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _guarded(text: Column, pattern: str, target: T.DataType) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(target))


def parse_bigint(text: Column) -> Column:
    return _guarded(text, _INTEGER, T.LongType())


def parse_int(text: Column) -> Column:
    return _guarded(text, _INTEGER, T.IntegerType())


def parse_decimal_18_2(text: Column) -> Column:
    """Optional sign, digits, at most two decimals; NULL when out of range."""
    return _guarded(text, _DECIMAL_2, T.DecimalType(18, 2))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` only; NULL for impossible dates such as Feb 30."""
    return _guarded(text, _DATE, T.DateType())


# Parser per typed order column; the remaining columns stay text.
ORDER_PARSERS = {
    "o_orderkey": parse_bigint,
    "o_custkey": parse_bigint,
    "o_totalprice": parse_decimal_18_2,
    "o_orderdate": parse_date,
    "o_shippriority": parse_int,
}
