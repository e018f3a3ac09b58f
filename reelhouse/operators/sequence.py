"""Position, previous value and running sum within ordered groups, for hot groups.

A window partitioned by a group key sends every row of a group to one
task, so a franchise or person holding a large share of the rows would
be numbered by a single task.  :func:`number_within_groups` computes the
same results with the group split over many tasks:

1. the rows are range-partitioned by ``(group, order...)``, so a large
   group spans several consecutive partitions and each partition holds a
   contiguous run of it (a *segment*);
2. each segment is numbered on its own with an ordinary window;
3. one summary row per segment -- its length, its last value and its
   sum -- is enough to carry the numbering, the previous value and the
   running sum across segment borders; a group has at most as many
   segments as there are partitions, so the window over the summaries is
   small;
4. the carried values are joined back to the segments' rows.

The order must be total (end it with a unique column); then the result
equals ``row_number``, ``lag`` and a running ``sum`` over
``Window.partitionBy(group).orderBy(order)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.checkpoint import materialize


def number_within_groups(
    df: DataFrame,
    group: str,
    order: list[Column],
    number_as: str,
    previous_of: str | None = None,
    previous_as: str | None = None,
    running_sum_of: str | None = None,
    running_sum_as: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``.

    With ``previous_of`` the previous row's value of that column is added
    as ``previous_as`` (NULL for a group's first row); with
    ``running_sum_of`` the sum of that column's non-null values over the
    row and all earlier rows is added as ``running_sum_as`` (NULL while
    there are none).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(group).asc_nulls_first(), *order)
    # Range borders are sampled; both uses below must see the same ones.
    ranged = materialize(ranged.withColumn("_segment", F.spark_partition_id()))

    local = Window.partitionBy(group, "_segment").orderBy(*order)
    cols = {"_local_no": F.row_number().over(local)}
    if previous_of:
        cols["_local_prev"] = F.lag(previous_of).over(local)
    if running_sum_of:
        upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols["_local_sum"] = F.sum(running_sum_of).over(upto)
    numbered = ranged.withColumns(cols)

    aggs = [F.count("*").alias("_seg_rows")]
    if previous_of:
        aggs.append(F.max_by(previous_of, "_local_no").alias("_seg_last"))
    if running_sum_of:
        aggs.append(F.sum(running_sum_of).alias("_seg_sum"))
    segments = numbered.groupBy(group, "_segment").agg(*aggs)

    before = Window.partitionBy(group).orderBy("_segment")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    carry = {"_rows_before": F.coalesce(F.sum("_seg_rows").over(earlier), F.lit(0))}
    if previous_of:
        carry["_last_before"] = F.lag("_seg_last").over(before)
    if running_sum_of:
        carry["_sum_before"] = F.sum("_seg_sum").over(earlier)
    segments = segments.withColumns(carry).drop("_seg_rows", "_seg_last", "_seg_sum")

    segments = segments.withColumnRenamed(group, "_group")
    same = numbered[group].eqNullSafe(segments["_group"]) & (numbered["_segment"] == segments["_segment"])
    joined = numbered.join(segments, same).drop(segments["_segment"]).drop("_group")
    out = {number_as: (F.col("_local_no") + F.col("_rows_before")).cast("int")}
    if previous_of:
        out[previous_as] = F.when(F.col("_local_no") == 1, F.col("_last_before")).otherwise(F.col("_local_prev"))
    if running_sum_of:
        both_null = F.col("_local_sum").isNull() & F.col("_sum_before").isNull()
        total = F.coalesce(F.col("_local_sum"), F.lit(0)) + F.coalesce(F.col("_sum_before"), F.lit(0))
        out[running_sum_as] = F.when(~both_null, total.cast(df.schema[running_sum_of].dataType))
    helper = ["_segment", "_local_no", "_local_prev", "_local_sum", "_rows_before", "_last_before", "_sum_before"]
    return joined.withColumns(out).drop(*helper)


def with_trailing_sums(
    numbered: DataFrame, group: str, number: str, value: str, rows: int, sum_as: str, count_as: str
) -> DataFrame:
    """Add sum and count of the non-null values of ``value`` over a row and the ``rows - 1`` before it.

    ``number`` is the row's position within its group, as
    :func:`number_within_groups` gives it.  Each value is sent to the
    positions whose frame it lies in and added up there, so a group of any
    size is spread over all tasks.  The group must not be NULL.
    """
    reached = F.explode(F.sequence(F.col(number), F.col(number) + F.lit(rows - 1))).alias(number)
    sums = numbered.where(F.col(value).isNotNull()).select(group, reached, value).groupBy(group, number)
    sums = sums.agg(F.sum(value).alias(sum_as), F.count(value).alias(count_as))
    return numbered.join(sums, [group, number], "left").fillna(0, [count_as])
