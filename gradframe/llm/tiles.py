"""Split a skewed ``bucket`` into blocks, so pairwise comparison runs on two blocks at a time.

Members of the bucket's largest known group don't need to be compared with each other. They are
assigned separate blocks with negative ids, which are paired only with non-negative blocks. The cost
of a bucket filled by a single duplicate cluster is therefore linear in its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_layout(
    members: DataFrame, group_col: str, weight: Column, block_size: int
) -> DataFrame:
    """Compute each bucket's largest group (``main``) and block counts. Null means ungrouped."""
    group_sizes_df = members.groupBy("bucket", group_col).agg(
        F.sum(weight).alias("places")
    )
    known_group_size = F.when(F.col(group_col).isNotNull(), F.col("places"))
    main_size = F.zeroifnull(F.max(known_group_size))
    return group_sizes_df.groupBy("bucket").agg(
        F.max_by(group_col, known_group_size).alias("main"),
        F.ceil(main_size / block_size).alias("main_blocks"),
        F.ceil((F.sum("places") - main_size) / block_size).alias("other_blocks"),
    )


def assign_block(num_blocks_col: str, member_col: str) -> Column:
    """Hash a member to a block, salting by bucket so assignments are independent across buckets."""
    return F.pmod(F.xxhash64("bucket", member_col), F.col(num_blocks_col))


def block_and_partners(member_col: str, group_col: str) -> tuple[Column, Column]:
    """Return a row's block and the blocks to compare with. Requires :func:`block_layout` columns."""
    in_main = F.col(group_col) == F.col("main")
    num_other_blocks = F.col("other_blocks")
    main_block = F.when(in_main, -1 - assign_block("main_blocks", member_col))
    first_partner = F.when(in_main, 0).otherwise(-F.col("main_blocks"))
    partner_blocks = F.array_remove(
        F.sequence(first_partner, num_other_blocks), num_other_blocks
    )
    return (
        main_block.otherwise(assign_block("other_blocks", member_col)),
        partner_blocks,
    )
