"""Drop rows that cannot match before a join moves them.

Rows that carry whole files are dear to shuffle.  The keys wanted from them are hashed
into a bitmap of fixed size, which every task tests its rows against as they are read.
A row that passes may still not match; one that does not pass never would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 2 MB.  A million keys let about 6% of all other rows pass; with very
#: many keys most rows pass, at little cost.
BITS = 1 << 24


def may_match(key: Column, wanted: DataFrame, wanted_key: str, bits: int = BITS) -> Column:
    """Whether ``key`` may be among ``wanted_key`` of ``wanted``; null never is."""

    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(bits))

    words = wanted.where(F.col(wanted_key).isNotNull()).select(place(F.col(wanted_key)).alias("at")).groupBy(F.expr("at div 64").alias("id"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 AS int)))").alias("word"))
    every = wanted.sparkSession.range(bits // 64).join(words, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    bitmap = every.agg(F.sort_array(F.collect_list(F.struct("id", "word")))["word"].alias("words")).scalar()
    at = place(key)
    return key.isNotNull() & (F.getbit(F.get(bitmap, (at / 64).cast("int")), (at % 64).cast("int")) == 1)
