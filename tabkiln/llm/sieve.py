"""A size-bounded blocked Bloom filter that avoids shuffling rows with no join match (Putze et al., 2007)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabkiln.primitives.lookups import Lookup, broadcast_limit
from tabkiln.runtime import materialize

BLOCK_WORDS = 64
BLOCK_BITS = 64 * BLOCK_WORDS
BLOCK_BYTES = 8 * BLOCK_WORDS + 48
TARGET_BITS_PER_KEY = 16
MAX_PROBES = 5


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a table's keys, stored as `block_count` rows. Each key sets `probes` bits in one word."""

    blocks: Lookup
    block_count: int
    probes: int
    key_type: str

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter | None:
        """Build a filter on `key` within the broadcast limit, or return None if that leaves under one bit per key."""
        num_keys = max(df.count(), 1)
        max_blocks = broadcast_limit(df.sparkSession) // BLOCK_BYTES
        num_blocks = min(
            math.ceil(TARGET_BITS_PER_KEY * num_keys / BLOCK_BITS), max_blocks
        )
        if num_blocks * BLOCK_BITS < num_keys:
            return None
        num_probes = min(
            round(math.log(2) * num_blocks * BLOCK_BITS / num_keys), MAX_PROBES
        )
        block_expr, word_expr, mask_expr = _bit_address_exprs(
            "key", num_blocks, num_probes
        )
        words = df.groupBy(
            expr(block_expr).alias("block"), expr(word_expr).alias("word")
        )
        words = words.agg(expr(f"bit_or({mask_expr}) AS bits"))
        sparse_blocks = words.groupBy("block").agg(
            expr("map_from_entries(collect_list(struct(word, bits))) AS used")
        )
        dense_expr = f"transform(sequence(0, {BLOCK_WORDS - 1}), word -> coalesce(used[word], 0L))"
        blocks = materialize(
            sparse_blocks.selectExpr("block AS key", f"{dense_expr} AS _words")
        )
        return cls(
            Lookup(blocks, num_blocks * BLOCK_BYTES),
            num_blocks,
            num_probes,
            df.schema["key"].dataType.simpleString(),
        )

    def split(self, df: DataFrame, key_expr: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on the SQL expression `key_expr`."""
        block_expr, word_expr, mask_expr = _bit_address_exprs(
            f"CAST({key_expr} AS {self.key_type})", self.block_count, self.probes
        )
        joined = self.blocks.attach(df, block_expr)
        might_match = expr(f"({mask_expr} & ~coalesce(_words[{word_expr}], 0L)) = 0")
        return joined.filter(might_match).drop("_words"), joined.filter(
            ~might_match
        ).drop("_words")


def _bit_address_exprs(
    key_expr: str, num_blocks: int, num_probes: int
) -> tuple[str, str, str]:
    """Return SQL expressions for a key's block index, word index within the block, and bit mask within the word."""
    hash_exprs = [
        f"CAST(shiftright(xxhash64({key_expr}, 1), {6 * i}) & 63 AS INT)"
        for i in range(num_probes + 1)
    ]
    mask_expr = " | ".join(
        f"shiftleft(1L, {hash_expr})" for hash_expr in hash_exprs[1:]
    )
    return (
        f"pmod(xxhash64({key_expr}), {num_blocks})",
        f"{hash_exprs[0]} % {BLOCK_WORDS}",
        f"({mask_expr})",
    )
