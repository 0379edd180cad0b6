"""Skew-safe running counts per key.

A window partitioned by the key alone sorts every row of a key in one task; a
book holding a third of the log would then sit in a single task.  Here rows are
windowed per (key, time slice) instead -- a slice is a fixed span of the log
order (default one hour of record time) -- so a hot key is cut into many
independent, bounded sorts.  A small table with one row per (key, slice)
supplies the count of all earlier slices of the same key.

Only one full shuffle happens (on key and slice); the per-slice totals reuse its
partitioning, and just the small slice table is shuffled by key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.columns import SEED_STAGE

SLICE_MICROS = 3_600_000_000   # one hour of record time per slice
_SEED_SLICE = -(2 ** 62)

_SLICE = "_slice"
_W = "_weight"


def order_slice(ord_col: Column, width_micros: int = SLICE_MICROS) -> Column:
    """Slice number of a log-order struct: seed entries first, then spans of record time."""
    return F.when(ord_col["stage"] == SEED_STAGE, F.lit(_SEED_SLICE)).otherwise(
        F.floor(F.unix_micros(ord_col["ts"]) / F.lit(width_micros)))


def running_count(df: DataFrame, keys: list[str], order: list, name: str,
                  weight=None, total: str | None = None, slice_col: Column | None = None,
                  also: dict | None = None, once: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (a boolean column; default: every row counts) over
    the rows with the same ``keys`` that come strictly earlier in ``order``.  ``order`` must
    be unique within a key and ``slice_col`` must not decrease along it (default:
    :func:`order_slice` of ``ord``).

    ``total``, when given, names a column with the sum of ``weight`` over the whole key.
    ``also`` maps further output names to further weights, or to ``(weight, extra_keys)`` to
    count within a finer key.  All counts share one shuffle on (key, slice): hash
    partitioning on those columns already clusters every finer key.  With ``once``, rows that are
    equal in all columns are copies: they count, and come out, once.  That takes no further shuffle.
    """
    counts = {name: (weight, [])}
    for out_name, spec in (also or {}).items():
        counts[out_name] = spec if isinstance(spec, tuple) else (spec, [])
    if slice_col is None:
        slice_col = order_slice(F.col("ord"))
    sliced = df.withColumn(_SLICE, slice_col)
    if once:
        # The join below drops rows without a slice.  Dropped here, they leave its two sides the same shuffle to read.
        sliced = sliced.filter(F.col(_SLICE).isNotNull()).repartition(*keys, _SLICE).distinct()
    groups: dict = {}
    for i, (wt, extra_keys) in enumerate(counts.values()):
        w = F.lit(1) if wt is None else F.when(wt, 1).otherwise(0)
        sliced = sliced.withColumn(f"{_W}{i}", w.cast("long"))
        groups.setdefault(tuple(extra_keys), []).append(i)
    local = sliced
    for extra_keys, idxs in groups.items():
        part = Window.partitionBy(*keys, _SLICE, *extra_keys)
        before = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        for i in idxs:
            local = local.withColumn(f"_local{i}", F.coalesce(F.sum(f"{_W}{i}").over(before), F.lit(0)))
    out = local
    for extra_keys, idxs in groups.items():
        gkeys = [*keys, *extra_keys]
        # Slice totals straight from the input: a map-side combined sum, not a second pass
        # over the windowed rows.
        per_slice = sliced.groupBy(*gkeys, _SLICE).agg(*[F.sum(f"{_W}{i}").alias(f"_cnt{i}") for i in idxs])
        earlier = Window.partitionBy(*gkeys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_slice
        for i in idxs:
            offsets = offsets.withColumn(f"_before{i}", F.coalesce(F.sum(f"_cnt{i}").over(earlier), F.lit(0)))
        extra = []
        if total and 0 in idxs:
            offsets = offsets.withColumn(total, F.sum("_cnt0").over(Window.partitionBy(*gkeys)))
            extra = [total]
        offsets = offsets.select(*gkeys, _SLICE, *[f"_before{i}" for i in idxs], *extra)
        out = out.join(offsets, [*gkeys, _SLICE])
    for i, name_i in enumerate(counts):
        out = out.withColumn(name_i, F.col(f"_local{i}") + F.col(f"_before{i}"))
    drop = [_SLICE] + [f"{p}{i}" for i in range(len(counts)) for p in (_W, "_local", "_before")]
    return out.drop(*drop)


def neighbours(df: DataFrame, keys: list[str], order: list, values: list[str],
               prev: str | None = "_prev", nxt: str | None = "_next",
               slice_col: Column | None = None) -> DataFrame:
    """Add struct columns ``prev``/``nxt`` holding ``values`` of the previous / next row of
    the same key in ``order`` (null at the ends), without sorting a whole key in one task.

    Rows are windowed per (key, slice); the first and last row of each slice take their
    outside neighbour from a small per-slice table of first and last rows.
    """
    if slice_col is None:
        slice_col = order_slice(F.col("ord"))
    packed = F.struct(*[F.col(v) for v in values])
    sliced = df.withColumn(_SLICE, slice_col).withColumn("_val", packed)
    w = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    local = (sliced.withColumn("_lag", F.lag("_val").over(w))
                   .withColumn("_lead", F.lead("_val").over(w)))
    ordkey = F.struct(*order)
    per_slice = local.groupBy(*keys, _SLICE).agg(
        F.min_by("_val", ordkey).alias("_first"), F.max_by("_val", ordkey).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(_SLICE)
    edges = (per_slice.withColumn("_prev_last", F.lag("_last").over(across))
                      .withColumn("_next_first", F.lead("_first").over(across))
                      .select(*keys, _SLICE, "_prev_last", "_next_first"))
    out = local.join(edges, [*keys, _SLICE])
    if prev:
        out = out.withColumn(prev, F.coalesce(F.col("_lag"), F.col("_prev_last")))
    if nxt:
        out = out.withColumn(nxt, F.coalesce(F.col("_lead"), F.col("_next_first")))
    return out.drop(_SLICE, "_val", "_lag", "_lead", "_prev_last", "_next_first")


def running_max(df: DataFrame, keys: list[str], position: str, value: str, name: str, width: int = 1 << 16) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows of the same ``keys`` up to and including the own ``position``.

    Rows are windowed per (key, ``width`` positions); a table with one row for each of these slices supplies
    the largest value of all earlier ones.
    """
    sliced = df.withColumn(_SLICE, F.floor(F.col(position) / F.lit(width)))
    largest = sliced.groupBy(*keys, _SLICE).agg(F.max(value).alias("_largest"))
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = largest.select(*keys, _SLICE, F.max("_largest").over(earlier).alias("_before"))
    here = Window.partitionBy(*keys, _SLICE).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.withColumn("_here", F.max(value).over(here)).join(before, [*keys, _SLICE])
                  .withColumn(name, F.greatest("_here", "_before")).drop(_SLICE, "_here", "_before"))
