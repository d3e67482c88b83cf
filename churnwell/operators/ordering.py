"""Global ordinals and running sums without a single-partition window.

``row_number() over (order by x)`` with no PARTITION BY moves every row into
one task.  Here the order is cut into buckets that are monotone in the order
(a coarse prefix of it), the per-bucket totals -- a table whose size is bounded
by the bucket count -- are turned into offsets, broadcast back, and the window
runs inside each bucket.  The result equals the global window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Bits of a 64-bit hash kept as bucket number: 4,096 monotone hash buckets.
HASH_BUCKET_BITS = 12
# Rows per bucket aimed at when value buckets are cut from quantiles.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4_096


def hash_order(*cols: Column | str, seed: int | str = 42) -> Column:
    """A reproducible pseudo-random 64-bit order key of ``cols`` and a seed."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts, F.lit(str(seed)))


def hash_bucket(h: Column) -> Column:
    """Bucket of a signed 64-bit hash, non-decreasing in the hash."""
    return F.shiftright(h, 64 - HASH_BUCKET_BITS)


def ordinal(df: DataFrame, order: Sequence[Column | str], bucket: Column,
            partition_by: Sequence[str] = (), name: str = "ordinal") -> DataFrame:
    """Add ``name`` = row_number() over (partition by ``partition_by`` order by ``order``).

    ``bucket`` must be non-decreasing along ``order`` within a partition.  The
    partition columns must have few values (a class label, say): the offset
    table has one row per (partition value, bucket).
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *parts, "_bucket",
        (F.sum("_n").over(Window.partitionBy(*parts).orderBy("_bucket")) - F.col("_n"))
        .alias("_offset"),
    )
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    return (
        b.join(F.broadcast(offsets), [*parts, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def value_buckets(df: DataFrame, col: str, apply_to: str | None = None) -> Column:
    """A bucket column non-decreasing in numeric ``col``, cut at approximate quantiles.

    The cut points are a bounded list read from ``df`` (a count, then one
    ``percentile_approx`` pass when more than one bucket is needed); they only
    balance the buckets, so exactness never depends on them.  The column is
    built over ``apply_to`` (default ``col``).
    """
    n = df.count()
    k = int(min(MAX_BUCKETS, max(1, -(-n // ROWS_PER_BUCKET))))
    if k == 1:
        return F.lit(0)
    probs = [i / k for i in range(1, k)]
    row = df.select(F.percentile_approx(F.col(col).cast("double"), probs, 10_000).alias("q")).first()
    cuts = sorted({float(x) for x in (row["q"] or []) if x is not None})
    if not cuts:
        return F.lit(0)
    # Bucket = number of cut points <= value (binary search would need an ML stage;
    # the list is at most MAX_BUCKETS long).
    arr = F.array(*[F.lit(c) for c in cuts])
    v = F.col(apply_to or col).cast("double")
    return F.size(F.filter(arr, lambda c: c <= v))


def running_sum(df: DataFrame, order_col: str, value_cols: Sequence[str], bucket: Column,
                prefix: str = "cum_", partition_by: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` in ascending ``order_col``, for each ``partition_by`` group.

    ``order_col`` must be unique in a group (aggregate first), ``bucket``
    non-decreasing in it.  Groups must be few, as each has an offset per bucket.
    """
    parts = [*partition_by, "_bucket"]
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*parts).agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    w_b = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *parts, *[F.coalesce(F.sum(f"_t_{c}").over(w_b), F.lit(0)).alias(f"_o_{c}")
                  for c in value_cols])
    w = Window.partitionBy(*parts).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(F.broadcast(offsets), parts)
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(w))
    return out.drop("_bucket", *[f"_o_{c}" for c in value_cols])


def quantile_cuts(df: DataFrame, cols: Sequence[str], parts: int) -> dict[str, list[float]]:
    """For each column the least values with at least k / ``parts`` of its non-null values at or below, k = 1, 2, ...

    Exact, from per-value counts and their running sums; only the cuts reach the driver.
    """
    counts = value_counts_long(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = counts.groupBy("column").agg(F.sum("n").alias("total"))
        reached = running_sum(counts, "v", ["n"], value_buckets(counts, "v"), partition_by=["column"]).join(
            F.broadcast(totals), "column")
        before, upto = (F.floor(F.lit(parts) * n / F.col("total")) for n in (F.col("cum_n") - F.col("n"), F.col("cum_n")))
        rows = reached.where(upto > before).select("column", "v", (upto - before).alias("times")).collect()
    finally:
        counts.unpersist()
    cuts = {c: sorted(v for r in rows if r["column"] == c for v in [r["v"]] * r["times"]) for c in cols}
    return {c: v[:parts - 1] for c, v in cuts.items()}


def value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, v, n): how many rows hold each non-null value of each column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.column", "x.v").filter(F.col("v").isNotNull())
    return long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact linear-interpolated quantiles of each column's non-null values.

    Quantile q is the value at 0-based position q (n - 1) of the sorted values,
    interpolated between neighbours.  Computed without holding a column's
    values in one task: rows become (column, value) counts (a distributed
    aggregate), running counts per column use value buckets cut at
    approximate quantiles, and only the rows covering the needed positions --
    two per quantile and column -- come back to the driver.
    """
    # Cached only inside this function: everything it returns is plain values.
    counts = value_counts_long(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return quantiles_from_counts(counts, cols, probs)
    finally:
        counts.unpersist()


def quantiles_from_counts(counts: DataFrame, cols: Sequence[str],
                           probs: Sequence[float]) -> dict[str, list]:
    """Quantiles from (column, v, n) counts: per-column running counts, then the
    values at the needed ranks."""
    sizes = {r["column"]: r["total"] for r in
             counts.groupBy("column").agg(F.sum("n").alias("total")).collect()}
    out: dict[str, list] = {c: [None] * len(probs) for c in cols}
    if not sizes:
        return out
    k = int(min(MAX_BUCKETS, max(1, -(-max(sizes.values()) // ROWS_PER_BUCKET))))
    bucket = F.lit(0)
    if k > 1:
        q = [i / k for i in range(1, k)]
        cuts = {r["column"]: sorted({float(x) for x in r["q"] if x is not None}) for r in
                counts.groupBy("column").agg(F.percentile_approx("v", q, 10_000).alias("q")).collect()}
        bucket = F.lit(0)
        for c, cs in cuts.items():
            arr = F.array(*[F.lit(x) for x in cs]) if cs else F.array().cast("array<double>")
            bucket = F.when(F.col("column") == c, F.size(F.filter(arr, lambda x: x <= F.col("v")))) \
                .otherwise(bucket)
    b = counts.withColumn("_bucket", bucket)
    totals = b.groupBy("column", "_bucket").agg(F.sum("n").alias("_t"))
    offsets = totals.select(
        "column", "_bucket",
        F.coalesce(F.sum("_t").over(Window.partitionBy("column").orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_o"))
    w = (Window.partitionBy("column", "_bucket").orderBy("v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = b.join(F.broadcast(offsets), ["column", "_bucket"]) \
        .withColumn("cum", F.col("_o") + F.sum("n").over(w))
    wanted = {c: sorted({p for q in probs for p in _positions(sizes[c], q)}) for c in sizes}
    cond = F.lit(False)
    for c, positions in wanted.items():
        for p in positions:
            cond = cond | ((F.col("column") == c) & (F.col("cum") - F.col("n") <= p) & (F.col("cum") > p))
    at = {}
    for r in cum.filter(cond).select("column", "v", "n", "cum").collect():
        for p in wanted[r["column"]]:
            if r["cum"] - r["n"] <= p < r["cum"]:
                at[(r["column"], p)] = r["v"]
    for c, n in sizes.items():
        vals = []
        for q in probs:
            pos = q * (n - 1)
            lo, hi = _positions(n, q)
            vals.append(at[(c, lo)] + (at[(c, hi)] - at[(c, lo)]) * (pos - lo))
        out[c] = vals
    return out


def _positions(n: int, q: float) -> tuple[int, int]:
    """0-based positions of the two sorted values around quantile q of n values."""
    pos = q * (n - 1)
    lo = int(pos // 1)
    return lo, (min(lo + 1, n - 1) if pos > lo else lo)
