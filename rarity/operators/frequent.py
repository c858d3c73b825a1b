"""Frequent items of a stream prefix: exact counts, reservoir sampling, sticky sampling.

Inputs are item rows ``keys..., seq, pos, item`` where ``pos`` is the 0-based
position in sender order and ``seq`` the sender's number that drives the seeded
coins.  A row may carry a weight ``cnt``: it then stands for ``cnt`` copies of
the same (seq, item) at positions pos .. pos+cnt-1.

Every row also carries the run parameters as columns (see ``PARAMS``), constant
per key: n (declared prefix length), phi, eps, delta and seed.  Operators group
by the keys plus those columns, so one plan serves one feed with fixed numbers
or many job runs with their own.

Thresholds are computed in double arithmetic exactly as written: an item is
truly frequent when ``freq >= phi * n``; the sticky cut-off is
``(phi - eps) * n`` truncated toward zero; the sticky admission rate is
``ln(1 / (delta * phi)) / eps / n``; the reservoir has ``ceil(1 / phi)`` slots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarity.functions.hashing import TWO_POW_52, seeded_coins, seeded_uniform
from rarity.operators.params import param
from rarity.session import materialize

PARAMS = ["n", "phi", "eps", "delta", "seed"]
METHODS = ["exact", "reservoir", "sticky"]


def with_params(items: DataFrame, **values) -> DataFrame:
    """Attaches run parameters as columns; each value is a number or a Column."""
    return items.withColumns({name: param(v) if not isinstance(v, str) else F.col(v) for name, v in values.items()})


def _gk(keys: Sequence[str]) -> list[str]:
    return [*keys, *PARAMS]


def _cnt(weighted: bool) -> Column:
    return F.col("cnt") if weighted else F.lit(1)


def reservoir_slots() -> Column:
    return F.ceil(F.lit(1.0) / F.col("phi")).cast("long")


def sticky_rate() -> Column:
    r = F.ln(F.lit(1.0) / (F.col("delta") * F.col("phi"))) / F.col("eps")
    return r / F.col("n").cast("double")


def sticky_cutoff() -> Column:
    return ((F.col("phi") - F.col("eps")) * F.col("n").cast("double")).cast("long")


def prefix(items: DataFrame, weighted: bool = False) -> DataFrame:
    """Items with pos < n; weighted rows are cut so that no copy lies past n."""
    kept = items.where(F.col("pos") < F.col("n"))
    if weighted:
        kept = kept.withColumn("cnt", F.least(F.col("cnt"), F.col("n") - F.col("pos")))
    return kept


def item_counts(pre: DataFrame, keys: Sequence[str], weighted: bool = False) -> DataFrame:
    """Exact histogram of the prefix: keys, params, item, freq (map-side combined)."""
    return pre.groupBy(*_gk(keys), "item").agg(F.sum(_cnt(weighted)).cast("long").alias("freq"))


def true_frequent_items(counts: DataFrame) -> DataFrame:
    """Items with freq >= phi * n (double product, so 0.07 * 100 > 7)."""
    return counts.where(F.col("freq").cast("double") >= F.col("phi") * F.col("n").cast("double"))


def reservoir_sample(pre: DataFrame, keys: Sequence[str], weighted: bool = False) -> DataFrame:
    """Seeded uniform reservoir of ceil(1/phi) positions: keys, params, slot, seq, pos, item.

    The position at pos < s fills slot pos; a later position is admitted when
    u('admit', seq) <= s / (pos + 1) and overwrites slot floor(u('slot', seq) * s).
    Each slot keeps its admitted row with the largest pos, which is what the
    sequential algorithm leaves there.  Admission is a per-row filter, so only
    about s*ln(n/s) rows per key reach the final aggregation.
    """
    s = reservoir_slots()
    seed = F.col("seed")
    u_admit = seeded_uniform(seed, "admit", F.col("seq"))
    u_slot = seeded_uniform(seed, "slot", F.col("seq"))
    sd = s.cast("double")
    if not weighted:
        early = pre.where(F.col("pos") < s).withColumn("slot", F.col("pos"))
        late = (
            pre.where((F.col("pos") >= s) & (u_admit <= sd / (F.col("pos") + 1).cast("double")))
            .withColumn("slot", F.floor(u_slot * sd).cast("long"))
        )
        cand = early.unionByName(late)
    else:
        stop = F.least(F.col("pos") + F.col("cnt"), s) - 1
        early = (
            pre.where(F.col("pos") < s)
            .withColumn("pos", F.explode(F.sequence(F.col("pos"), stop)))
            .withColumn("slot", F.col("pos"))
        )
        lo = F.greatest(F.col("pos"), s)
        hi = F.col("pos") + F.col("cnt") - 1
        u = F.col("_u")

        def ok(q: Column) -> Column:
            return u <= sd / (q + 1).cast("double")

        guess = F.when(u <= 0.0, hi).otherwise(F.least(hi, F.floor(sd / u).cast("long") - 1))
        up = F.when((F.col("_q") + 1 <= hi) & ok(F.col("_q") + 1), F.col("_q") + 1).otherwise(F.col("_q"))
        down = F.when(ok(F.col("_q")), F.col("_q")).otherwise(F.col("_q") - 1)
        late = (
            pre.withColumn("_u", u_admit)
            .withColumn("_lo", lo)
            .withColumn("_hi", hi)
            .where(F.col("_lo") <= F.col("_hi"))
            .withColumn("_q", guess)
            .withColumn("_q", up)
            .withColumn("_q", down)
            .where((F.col("_q") >= F.col("_lo")) & ok(F.col("_q")))
            .withColumn("pos", F.col("_q"))
            .withColumn("slot", F.floor(u_slot * sd).cast("long"))
            .drop("_u", "_lo", "_hi", "_q")
        )
        cand = early.unionByName(late)
    return (
        cand.groupBy(*_gk(keys), "slot")
        .agg(F.max_by(F.struct("seq", "pos", "item"), F.col("pos")).alias("r"))
        .select(*_gk(keys), F.col("slot").cast("int").alias("slot"), "r.seq", "r.pos", "r.item")
    )


def reservoir_frequent_items(reservoir: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every distinct item left in the reservoir, with the number of slots holding it."""
    return reservoir.groupBy(*_gk(keys), "item").agg(F.count("*").cast("int").alias("slots"))


def sticky_counts(pre: DataFrame, keys: Sequence[str], weighted: bool = False) -> DataFrame:
    """Sticky-sampling table: keys, params, item, first_seq, est_freq.

    An untracked item is admitted when u('sticky', seq) <= r/n; that occurrence
    and every later one are counted.  The coin depends only on seq, so the
    admitted occurrence of an item is its smallest admitted seq: one filtered
    aggregation finds it, and a join back counts the occurrences from there.
    The admitted table has about r rows per key; the planner broadcasts it when
    its measured size allows, and splits skewed items otherwise.
    """
    admitted = (
        pre.where(seeded_uniform(F.col("seed"), "sticky", F.col("seq")) <= sticky_rate())
        .groupBy(*_gk(keys), "item")
        .agg(F.min("seq").alias("first_seq"))
    )
    return (
        pre.join(admitted, [*_gk(keys), "item"])
        .where(F.col("seq") >= F.col("first_seq"))
        .groupBy(*_gk(keys), "item", "first_seq")
        .agg(F.sum(_cnt(weighted)).cast("long").alias("est_freq"))
    )


def sticky_frequent_items(table: DataFrame) -> DataFrame:
    """Tracked items with est_freq >= (phi - eps) * n truncated toward zero."""
    return table.where(F.col("est_freq") >= sticky_cutoff())


def label_estimates(estimates: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds flag: '+' when the estimated item is truly frequent, '-' otherwise."""
    t = truth.select(*_gk(keys), "item", F.lit(True).alias("_true"))
    return estimates.join(t, [*_gk(keys), "item"], "left").withColumn(
        "flag", F.when(F.col("_true"), F.lit("+")).otherwise(F.lit("-"))
    ).drop("_true")


def frequent_items_report(
    pre: DataFrame, keys: Sequence[str], base: DataFrame | None = None, weighted: bool = False
) -> DataFrame:
    """Exact, reservoir and sticky answers side by side.

    One row per (key, method, reported item): structure_size, n_reported, item,
    flag.  ``base`` lists the keys (with their parameters) to report on, by
    default those of the prefix; a method that reports nothing for a key keeps
    one row with null item and flag.  The
    prefix and the three state tables are materialized once (they feed several
    branches of the report).
    """
    pre = materialize(pre)
    if base is None:
        base = pre
    counts = materialize(item_counts(pre, keys, weighted))
    reservoir = materialize(reservoir_sample(pre, keys, weighted))
    table = materialize(sticky_counts(pre, keys, weighted))
    return assemble_report(counts, reservoir, table, keys, base)


def assemble_report(
    counts: DataFrame, reservoir: DataFrame, table: DataFrame, keys: Sequence[str], base: DataFrame
) -> DataFrame:
    """The report of ``frequent_items_report`` from the three state tables."""
    gk = _gk(keys)
    truth = true_frequent_items(counts)
    sizes = (
        counts.groupBy(*gk).agg(F.count("*").alias("s")).withColumn("method", F.lit("exact"))
        .unionByName(reservoir.groupBy(*gk).agg(F.count("*").alias("s")).withColumn("method", F.lit("reservoir")))
        .unionByName(table.groupBy(*gk).agg(F.count("*").alias("s")).withColumn("method", F.lit("sticky")))
    )
    reported = (
        truth.select(*gk, "item").withColumn("method", F.lit("exact"))
        .unionByName(reservoir_frequent_items(reservoir, keys).select(*gk, "item").withColumn("method", F.lit("reservoir")))
        .unionByName(sticky_frequent_items(table).select(*gk, "item").withColumn("method", F.lit("sticky")))
    )
    labelled = label_estimates(reported, truth, keys)
    n_rep = labelled.groupBy(*gk, "method").agg(F.count("*").alias("n_reported"))
    grid = base.select(*gk).distinct().withColumn("method", F.explode(F.array(*[F.lit(m) for m in METHODS])))
    return (
        grid.join(sizes, [*gk, "method"], "left")
        .join(n_rep, [*gk, "method"], "left")
        .join(labelled, [*gk, "method"], "left")
        .select(
            *gk,
            "method",
            F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("structure_size"),
            F.coalesce(F.col("n_reported"), F.lit(0)).cast("long").alias("n_reported"),
            "item",
            "flag",
        )
    )


def estimate_quality(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and sampling method: reported, true and false positives, missed, true_frequent."""
    gk = _gk(keys)
    truth = (
        report.where(F.col("method") == "exact")
        .groupBy(*gk)
        .agg(F.count("item").alias("true_frequent"))
    )
    sampled = (
        report.where(F.col("method").isin("reservoir", "sticky"))
        .groupBy(*gk, "method")
        .agg(
            F.max("n_reported").alias("reported"),
            F.count(F.when(F.col("flag") == "+", 1)).alias("true_positives"),
            F.count(F.when(F.col("flag") == "-", 1)).alias("false_positives"),
        )
    )
    return sampled.join(truth, gk).withColumn("missed", F.col("true_frequent") - F.col("true_positives"))


def phi_sweep(counts: DataFrame, keys: Sequence[str], phis: Sequence[float]) -> DataFrame:
    """Per key and phi: how many items have freq >= phi * n, and the least such freq."""
    gk = _gk(keys)
    grid = F.explode(F.array(*[F.lit(float(p)) for p in phis])).alias("sweep_phi")
    swept = counts.select(*gk, "freq", grid)
    hit = F.col("freq").cast("double") >= F.col("sweep_phi") * F.col("n").cast("double")
    return swept.groupBy(*gk, "sweep_phi").agg(
        F.count(F.when(hit, 1)).alias("true_frequent"), F.min(F.when(hit, F.col("freq"))).alias("min_freq")
    )


def frequent_item_changes(items: DataFrame, keys: Sequence[str], period: str, phi: float) -> DataFrame:
    """Items that became or stopped being frequent from one period with items to the next.

    An item is frequent in a period when its share of the key's items in it is at
    least ``phi``.  Returns keys, period, item, change ('entered' or 'left'), freq and
    total of the period itself (freq 0 when the item does not occur).  Periods without
    items are passed over: a period is compared with the latest earlier one that has
    any.  In the first one every frequent item has entered.

    Only the item counts are shuffled; at most 1/phi items per period go further.
    """
    slot = [*keys, period]
    counts = materialize(items.groupBy(*slot, "item").agg(F.count("*").alias("freq")))
    following = Window.partitionBy(*keys).orderBy(period)
    periods = counts.groupBy(*slot).agg(F.sum("freq").alias("total")).withColumn("_next", F.lead(period).over(following))
    held = counts.join(periods, slot).where(F.col("freq").cast("double") >= F.lit(float(phi)) * F.col("total").cast("double"))
    now = held.select(*slot, "item", F.lit(1).alias("_step"))
    before = held.where(F.col("_next").isNotNull()).select(*keys, F.col("_next").alias(period), "item", F.lit(-1).alias("_step"))
    changed = now.unionByName(before).groupBy(*slot, "item").agg(F.sum("_step").alias("_step")).where("_step <> 0")
    return (
        changed.join(counts, [*slot, "item"], "left").join(periods.drop("_next"), slot)
        .select(*slot, "item", F.when(F.col("_step") > 0, "entered").otherwise("left").alias("change"),
                F.coalesce("freq", F.lit(0)).alias("freq"), "total")
    )


def reservoir_inclusion(pre: DataFrame, keys: Sequence[str], seeds: int) -> DataFrame:
    """Every prefix position with ``hits``, how many of the seeds 1 to ``seeds`` leave it in the reservoir.

    Returns keys, pos, hits and ``expected``, seeds * min(s, n) / n.  Each row of the prefix tries the
    coins of all seeds where it lies and passes on only the seeds that admit it, about s * ln(n / s) rows per
    seed; the last one of each slot is then found with one aggregation.  The coins of a seed are drawn
    for thousands of rows at once, as whole numbers over 2**52.
    """
    gk = _gk(keys)
    s = reservoir_slots()
    bound = F.floor(F.least(s / (F.col("pos") + 1), F.lit(1.0)) * F.lit(TWO_POW_52)).cast("long")

    def admitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limit = batch.column("_limit").to_numpy()
            kept, by = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for seed, rows, coins in seeded_coins(seeds, "admit", batch.column("seq").to_numpy()):
                kept.append(rows[coins <= limit[rows]])
                by.append(np.full(len(kept[-1]), seed))
            yield batch.take(pa.array(np.concatenate(kept))).append_column("_seed", pa.array(np.concatenate(by)))

    late = pre.where(F.col("pos") >= s).select(*gk, "seq", "pos", bound.alias("_limit"))
    # Every row costs all seeds' coins, so the rows are dealt evenly to all cores.
    late = late.repartition(4 * pre.sparkSession.sparkContext.defaultParallelism)
    tried = late.mapInArrow(admitted, T.StructType([*late.schema.fields, T.StructField("_seed", T.LongType())]))
    every = F.sequence(F.lit(1).cast("long"), F.lit(seeds).cast("long"))
    slot = F.floor(seeded_uniform(F.col("_seed"), "slot", F.col("seq")) * s.cast("double")).cast("long")
    first = pre.where(F.col("pos") < s).withColumn("_seed", F.explode(every)).withColumn("_slot", F.col("pos"))
    last = (
        first.select(*gk, "_seed", "_slot", "pos").unionByName(tried.withColumn("_slot", slot).select(*gk, "_seed", "_slot", "pos"))
        .groupBy(*gk, "_seed", "_slot").agg(F.max("pos").alias("pos"))
        .groupBy(*gk, "pos").agg(F.count("*").alias("hits"))
    )
    return pre.join(last, [*gk, "pos"], "left").select(
        *keys, "pos", F.coalesce("hits", F.lit(0)).alias("hits"), (F.lit(seeds) * F.least(s, F.col("n")) / F.col("n")).alias("expected")
    )
