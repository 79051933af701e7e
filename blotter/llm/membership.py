"""Pick or drop whole documents by a table of ids, without shuffling every text.

A Bloom filter of the ids, of bounded size, is broadcast.  Only documents that
it lets through are joined with the ids, which settles them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.store import stored

#: Filter bits for each id, and the most bits a filter may have (16 MiB).  Past
#: that many ids more documents pass the filter and are joined.
BITS_PER_ID = 64
MOST_BITS = 1 << 27
_BUCKET, _BITS = "_filter_bucket", "_filter_bits"


def _split(docs: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents that may have one of ``ids``, documents that have none, and the distinct ids."""
    ids = stored(ids.select(F.col(ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull()).distinct(), "ids")
    slots = min(MOST_BITS, 1 << max(15, (ids.count() * BITS_PER_ID).bit_length()))
    slot: Column = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(slots)) + 1
    place = F.bitmap_bit_position(slot)
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias(_BUCKET)).agg(F.bitmap_construct_agg(place).alias(_BITS))
    byte = F.conv(F.hex(F.substring(_BITS, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = docs.join(F.broadcast(maps), F.bitmap_bucket_number(slot) == F.col(_BUCKET), "left")
    return looked_up.where(hit).select(docs.columns), looked_up.where(~hit).select(docs.columns), ids


def having_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is in the single column of ``ids``; null ids never are."""
    possible, _, ids = _split(docs, ids, id_col)
    return possible.join(ids, id_col, "left_semi").select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in the single column of ``ids``; null ids stay."""
    possible, others, ids = _split(docs, ids, id_col)
    return others.unionByName(possible.join(ids, id_col, "left_anti").select(docs.columns))
