"""Queue sequence numbers (``turn``) and per-key running aggregates over them.

A skewed key may hold most of the queue, so no window here covers all rows of a key. Aggregates run
within slices of sequence numbers, then across slices on a table with one row per key and slice.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, monotonically_increasing_id, shiftright

from cartage.session import materialize

# Sequence numbers in a slice differ only in this many low bits, so a slice spans at most 65,536.
SLICE_BITS = 16


def with_sequence_number(requests: DataFrame) -> DataFrame:
    """Add ``turn``, a unique sequence number ordered by ``submitted_at``, then ``request_id``.

    The sort is a range shuffle, so the numbers have gaps and no task sees the whole queue. They
    depend on the sampled range boundaries, so the result is materialized before use.
    """
    ordered = requests.orderBy("submitted_at", "request_id")
    return materialize(
        ordered.withColumn("turn", monotonically_increasing_id()), "queue"
    )


def with_running_aggregates(
    events: DataFrame,
    key: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    later: bool = False,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """For each row, aggregate rows with the same ``key`` and an earlier (or ``later``) ``turn``.

    ``agg_funcs`` maps each column to a function such as ``F.min`` or ``F.sum``. Each column ``c``
    produces two nullable partial aggregates for the caller to merge: ``c_near`` from the row's
    own slice, and ``c_far`` from the preceding (or following) slices.
    """
    sort_order = desc if later else asc
    frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(sort_order("turn"))
        .rangeBetween(*frame)
    )
    key_window = (
        Window.partitionBy(key).orderBy(sort_order("_slice")).rowsBetween(*frame)
    )
    sliced = events.withColumn("_slice", shiftright("turn", slice_bits))
    in_slice_aggs = {
        f"{name}_near": agg_func(name).over(slice_window)
        for name, agg_func in agg_funcs.items()
    }
    cross_slice_aggs = {
        f"{name}_far": agg_func(name).over(key_window)
        for name, agg_func in agg_funcs.items()
    }
    totals = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    slices = (
        sliced.groupBy(key, "_slice")
        .agg(*totals)
        .withColumns(cross_slice_aggs)
        .drop(*agg_funcs)
    )
    return (
        sliced.withColumns(in_slice_aggs).join(slices, [key, "_slice"]).drop("_slice")
    )
