"""Running maxima over ordered sequences without one task per sequence.

A running maximum over a long ordered sequence (a topic partition's records
by offset, a user's events by time) is a prefix scan.  A plain window over
the whole sequence would sort it in a single task.  Here the sequence is cut
into blocks: each block's maximum is aggregated, a window over the (few)
blocks gives the maximum of all earlier blocks, and a window inside each
block gives the running value there.  Every task then holds at most one
block, whatever the length of the sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def max_before(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value: str,
    block: Column,
    out: str = "max_before",
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same partition with smaller ``order_by``.

    ``order_by`` must be an integral column.  ``block`` maps a row to its
    block; it must be non-decreasing in ``order_by`` within a partition (e.g.
    ``floor(offset / size)``).  Rows that share an ``order_by`` value are not
    before each other; with ``inclusive`` they and the row itself count too.
    """
    keys = list(partition_by)
    d = df.withColumn("_blk", block)
    per_block = d.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_by).rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    within = d.withColumn("_within", F.max(value).over(inside))
    joined = within.join(carry, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_carry", "_within")).drop("_blk", "_carry", "_within")
