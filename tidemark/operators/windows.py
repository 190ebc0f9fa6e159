"""Event-time windows: tumbling buckets, sliding counts and top-n per window.

Windows are half-open ``[start, end)`` and aligned to the epoch; a window
with no rows emits nothing.

Sliding windows are the expensive case: a row belongs to ``size / slide``
windows (720 for one hour sliding by five seconds), and expanding every row
into all of them multiplies the data before any aggregation. Instead rows
are first counted per *pane* (one slide long), with map-side partial
aggregation. A pane of count ``c`` adds ``c`` to every window end from
``pane + slide`` to ``pane + size``, so each key's window counts form a step
function with a ``+c`` step at ``pane + slide`` and a ``-c`` step at
``pane + size + slide``. A running sum over those steps gives the count of
each constant stretch, and only stretches with a positive count are
expanded into their window ends. Every output row is generated exactly
once and the work before the expansion is bounded by the number of panes
per key (the time span divided by the slide), not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose windows one task ranks. A row becomes several stretches, of about half a kilobyte each in memory.
ROWS_PER_TASK = 125_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(t: str | Column, size: int) -> Column:
    """Start of the aligned bucket of integer epoch time ``t``."""
    t = _col(t)
    return t - F.pmod(t, F.lit(size))


def tumbling_end(t: str | Column, size: int) -> Column:
    """Exclusive end of the aligned tumbling window holding ``t``."""
    return bucket_start(t, size) + F.lit(size)


def to_timestamp(t: str | Column, unit: str) -> Column:
    """Integer epoch time in ``unit`` ('s' or 'ms') as a TIMESTAMP."""
    t = _col(t)
    if unit == "s":
        return F.timestamp_seconds(t)
    if unit == "ms":
        return F.timestamp_millis(t)
    raise ValueError(f"unknown time unit {unit!r}")


def sliding_counts(df: DataFrame, t: str | Column, keys: Sequence[str], size: int, slide: int,
                   weight: str | Column | None = None, count_col: str = "n") -> DataFrame:
    """Row counts (or weight sums) per sliding window and key.

    ``t`` is integer epoch time; ``size`` and ``slide`` are in its unit and
    ``size`` must be a multiple of ``slide``. Returns ``keys``,
    ``window_end`` (same integer unit) and ``count_col``. Windows whose
    count is zero are absent.
    """
    return _expand(_stretches(df, t, list(keys), size, slide, weight), keys, slide, count_col)


def sliding_top_n(df: DataFrame, t: str | Column, key: str, size: int, slide: int, n: int,
                  weight: str | Column | None = None, count_col: str = "n", rows: int | None = None) -> DataFrame:
    """The ``n`` values of ``key`` with the largest counts in every sliding window, ties by smaller key.

    Windows are looked at in blocks first. In a block, a key's least count over
    all windows is one that it reaches in each of them. The ``n`` keys with the
    largest of these are in the way of every stretch with a smaller count, and of
    one with the same count but a larger key: it is dropped before it is expanded
    into windows. What remains is ranked exactly. Returns ``key``, ``window_end``,
    ``count_col`` and ``rank``.

    The number of tasks follows the number of rows, so that a larger table doesn't
    need larger tasks. ``rows`` is that number, or a larger one that is cheaper to
    find, such as the rows of a table before it is parsed; without it, ``df`` is counted.
    """
    per_block = max(1, size // slide // 4)
    block = per_block * slide
    aligned = lambda c: c - F.pmod(c, F.lit(block))
    rows = df.count() if rows is None else rows
    parts = _stretches(df, t, [key], size, slide, weight, rows).withColumn(
        "_block", F.explode(F.sequence(aligned(F.col("_p")), aligned(F.col("_next") - slide), F.lit(block))))
    parts = (parts.withColumn("_p", F.greatest("_p", "_block"))
             .withColumn("_next", F.least(F.col("_next"), F.col("_block") + block)))
    reached = (parts.groupBy(key, "_block")
               .agg(F.min("_n").alias("_least"), F.sum(F.col("_next") - F.col("_p")).alias("_covered"))
               .where(F.col("_covered") == block))
    bounds = top_n_per(reached, ["_block"], [F.desc("_least"), F.asc(key)], n).groupBy("_block").agg(
        F.min("_least").alias("_bound"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("_keys")).where(F.col("_keys") == n)
    kept = parts.join(F.broadcast(bounds), "_block", "left").where(
        F.col("_bound").isNull() | (F.col("_n") > F.col("_bound")) | ((F.col("_n") == F.col("_bound")) & (F.col(key) <= F.col("_last"))))
    return top_n_per(_expand(kept, [key], slide, count_col), ["window_end"], [F.desc(count_col), F.asc(key)], n)


def _expand(stretches: DataFrame, keys: Sequence[str], slide: int, count_col: str) -> DataFrame:
    return stretches.select(
        *keys,
        F.explode(F.sequence(F.col("_p"), F.col("_next") - slide, F.lit(slide))).alias("window_end"),
        F.col("_n").alias(count_col))


def _stretches(df: DataFrame, t: str | Column, keys: list[str], size: int, slide: int,
               weight: str | Column | None, rows: int = 0) -> DataFrame:
    """Each key's stretches of window ends ``[_p, _next)`` with the same positive count ``_n``.

    Keys are spread over as many tasks as the session has shuffle partitions, or more if ``rows`` needs them.
    """
    if size % slide != 0:
        raise ValueError("size must be a multiple of slide")
    panes = (df.select(*keys, bucket_start(t, slide).alias("_pane"),
                       *([] if weight is None else [_col(weight).alias("_w")]))
             .groupBy(*keys, "_pane")
             .agg((F.count(F.lit(1)) if weight is None else F.sum("_w")).alias("_c")))
    steps = panes.select(*keys, F.explode(F.array(
        F.struct((F.col("_pane") + slide).alias("p"), F.col("_c").alias("d")),
        F.struct((F.col("_pane") + size + slide).alias("p"), (-F.col("_c")).alias("d")),
    )).alias("_s")).select(*keys, F.col("_s.p").alias("_p"), F.col("_s.d").alias("_d"))
    if keys:
        # A number of its own keeps small tasks apart: rows that take a few bytes here grow many times in memory.
        tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
        steps = steps.repartition(tasks, *keys)
    w = Window.partitionBy(*keys).orderBy("_p")
    # Two steps may fall on the same end. Both get the sum after it, and the first spans no windows.
    return (steps
            .withColumn("_n", F.sum("_d").over(w.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("_next", F.lead("_p").over(w))
            .where((F.col("_n") > 0) & (F.col("_next") > F.col("_p"))))


def top_n_per(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
              rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` with a gapless rank.

    ``order`` must break every tie so the result is deterministic. Spark
    plans this as a window group limit, so each task keeps only its local
    top ``n`` per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
