"""Printing balances.

Balances stay exact decimals throughout; rounding is half to even, as Python's
``format(Decimal, '.2f')`` does, never through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_2dp(balance: Column) -> Column:
    """The balance at two decimals, ties to the even digit, as plain text."""
    return F.bround(balance, 2).cast("string")


def format_money_2dp(balance: Column) -> Column:
    """``$`` + two decimals, no thousands separator: 10.125 gives ``$10.12``."""
    return F.concat(F.lit("$"), round_2dp(balance))


def format_money_raw(balance: Column) -> Column:
    """The balance at its full scale of four decimals: 10.125 gives ``10.1250``."""
    return balance.cast("decimal(38,4)").cast("string")
