"""Dense numbering of rows and next free ids.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`number_rows` instead range-partitions on the requested order, counts
the rows of each partition (one small row per partition), turns the counts
into starting offsets and adds each row's position inside its partition. The
work stays spread over all tasks; only the offsets table, whose size is the
number of partitions, is broadcast.

The range-partitioned rows are checkpointed to the shared folder before they
are counted: the range partitioner re-samples skewed input with a seed that
differs between evaluations, so counting and numbering must read one fixed
layout. The reliable checkpoint also survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.session import shared_dir, shuffle_partitions

_PART, _POS, _COUNT, _OFFSET = "_nr_part", "_nr_pos", "_nr_count", "_nr_offset"


def number_rows(df: DataFrame, order: list[Column | str], id_col: str = "id",
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``.

    ``order`` should be a total order (end with a unique column); rows that tie
    on every order column still get distinct ids, in no promised order.
    ``start`` may be a column, for numbering after an existing maximum.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    shared_dir(spark)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum(_COUNT).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # monotonically_increasing_id() is (partition index << 33) + position in partition.
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (start_col + F.col(_OFFSET) + position).cast("long"))
            .drop(_PART, _POS, _OFFSET))


def next_ids(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, next_id): largest id plus one, or 1 for an empty table."""
    rows = [df.agg((F.coalesce(F.max(col), F.lit(0)) + 1).cast("long").alias("next_id"))
            .select(F.lit(name).alias("table_name"), "next_id")
            for name, (df, col) in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
