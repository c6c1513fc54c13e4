"""A test of fixed size that turns away most rows whose key isn't wanted.

It stands in front of an exact join when few rows of a large table have a
partner: the others needn't be shuffled. Its bit map always has the same size,
however many keys it holds; the more it holds, the fewer rows it turns away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 23


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BITS)) + 1


def may_hold(keys: DataFrame):
    """A predicate on a key column that holds for every key in the one column of ``keys``."""
    bit = _bit(F.col(keys.columns[0]))
    blocks = keys.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    wanted = np.zeros(_BITS // 8, dtype=np.uint8)
    for block, bits in blocks:
        wanted[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, dtype=np.uint8)

    @F.arrow_udf("boolean")
    def held(places: pa.Array) -> pa.Array:
        place = places.to_numpy() - 1
        return pa.array((wanted[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1)

    return lambda key: held(_bit(key))


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose key isn't in the one column of ``dropped``; rows without a key stay.

    Only rows that the filter can't clear are shuffled.
    """
    candidate = may_hold(dropped)(F.col(key))
    touched = rows.where(candidate).join(dropped.select(F.col(dropped.columns[0]).alias("_dropped")), F.col(key) == F.col("_dropped"), "left_anti")
    return rows.where(~candidate).unionByName(touched)
