"""Hash-partition sets of items into blocks that each fit in one task.

Per-item data is then shuffled once per block that contains the item, rather than once per set.
"""

from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every block needs its own copy of the per-item values, so blocks are as large as a task can comfortably hold.
MEMBERS_PER_BLOCK = 8_000_000
MIN_BLOCKS = 8


def get_block_count(num_members: int) -> int:
    """Return the number of blocks needed for sets with ``num_members`` members in total."""
    return max(MIN_BLOCKS, ceil(num_members / MEMBERS_PER_BLOCK))


def get_block_id(key: str, num_blocks: int) -> Column:
    """Hash the ``key`` column to a block id."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")
