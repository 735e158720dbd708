"""Sets of keys that tasks look rows up in, without a shuffle of these rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType

from roadside.session import written_once

# A block holds a bit for each of 1,024 neighbouring integers, in words of 64.
_WORDS = 16
# Narrow keys that take the memory of one block.
_KEYS_PER_BLOCK = 4


def _blocks(rows: DataFrame, key: str) -> DataFrame:
    bit = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    words = rows.groupBy(F.expr(f"shiftright(bigint(`{key}`), 6)").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    place = F.expr(f"int(_word & {_WORDS - 1})")
    blocks = words.groupBy(F.expr("shiftright(_word, 4)").alias("_block")).agg(
        F.map_from_entries(F.collect_list(F.struct(place, "_bits"))).alias("_words"),
        F.sum(F.bit_count("_bits")).alias("_keys"),
    )
    bits = F.expr(f"transform(sequence(0, {_WORDS - 1}), i -> coalesce(_words[i], 0L))")
    return blocks.select("_block", bits.alias("_bits"), "_keys")


class KeySet:
    """The distinct keys of ``rows`` without NULLs.

    Ids that a sequence dealt out lie close together, so a bit each is enough to
    send many millions of them to every task.  Other keys are sent as they are,
    up to ``max_rows``, and shuffled beyond that.
    """

    def __init__(self, rows: DataFrame, keys: list[str], max_rows: int):
        self.keys = keys
        rows = rows.select(*keys).dropna()
        self.packed = len(keys) == 1 and isinstance(rows.schema[keys[0]].dataType, (ShortType, IntegerType, LongType))
        if self.packed:
            blocks = self._write(_blocks(rows, keys[0]), F.sum("_keys"))
            self.packed = blocks <= max_rows // _KEYS_PER_BLOCK
        if not self.packed:
            self._write(rows.distinct(), F.count("*"))
        self.is_small = self.packed or self.count <= max_rows

    def _write(self, members: DataFrame, count: Column) -> int:
        seen = Observation(f"key_set_{uuid.uuid4().hex}")
        self.members = written_once(members.observe(seen, F.count("*").alias("rows"), count.alias("keys")), "keys")
        self.count = seen.get.get("keys") or 0
        return seen.get.get("rows") or 0

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with a boolean column ``name``: whether a row's key is in the set."""
        if self.packed:
            key = self.keys[0]
            block = F.expr(f"shiftright(bigint(`{key}`), 10)") == F.col("_block")
            bit = F.expr(f"getbit(_bits[int(shiftright(`{key}`, 6) & {_WORDS - 1})], int(`{key}` & 63)) = 1")
            joined = df.join(F.broadcast(self.members), block, "left")
            return joined.select(*df.columns, F.coalesce(bit, F.lit(False)).alias(name))
        members = self.members.withColumn(name, F.lit(True))
        joined = df.join(F.broadcast(members) if self.is_small else members, self.keys, "left")
        return joined.select(*df.columns, F.coalesce(name, F.lit(False)).alias(name))
