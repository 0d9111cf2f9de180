"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a table, in native expressions.

A key picks one block of 512 bits, the size of a cache line, and sets one bit in each of its eight
words. Building is an aggregation by block, and a test is one lookup in a broadcast table.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from carelake.llm.columns import temp_column_name
from carelake.sources.scratch import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """`rows` has a `block` number and its `words` for each of the blocks that are not empty."""

    rows: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_bytes: int = 32 * 2**20,
    ) -> "BlockedBloomFilter":
        """A filter of a column's values. Sixteen bits a key let about 0.1% of all others through.

        It never exceeds `max_bytes`; more keys than that suits only cause more false positives.
        """
        wanted = -(-keys.count() * bits_per_key // (8 * _BLOCK_BYTES))
        blocks = max(min(wanted, max_bytes // _BLOCK_BYTES), 1)
        words = array(*map(bit_or, _bit_masks(key))).alias("words")
        return cls(
            materialize(
                keys.groupBy(_block_index(key, blocks).alias("block")).agg(words)
            ),
            blocks,
        )

    def test(self, rows: DataFrame, key: str, result: str) -> DataFrame:
        """Add the column `result`, which is false only if the key is certainly absent."""
        block = temp_column_name("block")
        words = temp_column_name("words")
        table = broadcast(self.rows.toDF(block, words))
        is_set = (
            col(words)[at].bitwiseAND(bit) != 0
            for at, bit in enumerate(_bit_masks(key))
        )
        return (
            rows.join(table, _block_index(key, self.blocks) == col(block), "left")
            .withColumn(result, coalesce(reduce(and_, is_set), lit(False)))
            .drop(block, words)
        )


def _block_index(key: str, blocks: int) -> Column:
    return pmod(xxhash64(key), blocks)


def _bit_masks(key: str) -> list[Column]:
    """The bit in each word, chosen by six bits of a second hash."""
    choices = xxhash64(key, lit(1))
    places = (
        shiftright(choices, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    return [call_function("shiftleft", lit(1).cast("long"), place) for place in places]
