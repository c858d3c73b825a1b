"""Reports over the item feeds: parsing, quality, and frequent items of each feed's prefix.

The standard prefix of a feed is its first n = floor(4V/5) items in sender
order, V being the number of items of the feed; the standard parameters are
phi = 0.06, eps = 0.03, delta = 0.1 and seed 42.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.operators import frequent as fq
from rarity.operators import lateness
from rarity.operators.summaries import misra_gries_frequent
from rarity.plans.common import write_table
from rarity.session import fresh_path, materialize
from rarity.sources import feeds as fsrc
from rarity.sources.tables import read_table

KEYS = ["feed_id"]
PHI, EPS, DELTA, SEED = 0.06, 0.03, 0.1, 42
SWEEP_PHI = [0.01, 0.02, 0.05, 0.1, 0.2]
# Reservoirs drawn to check that every position is as likely as any other.
CHECK_SEEDS = 1000


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_lines")


def parse_feed_items(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Numbered items of every feed; malformed arrivals go to a quarantine table."""
    lines = _lines(spark, base)
    write_table(fsrc.feed_line_errors(lines), quarantine_path or fresh_path(spark, "feed_quarantine"))
    return fsrc.feed_items(lines)


def feed_line_errors(spark: SparkSession, base: str) -> DataFrame:
    return fsrc.feed_line_errors(_lines(spark, base))


def feed_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: lines, arrivals, re-deliveries, malformed arrivals, items, distinct items, late arrivals."""
    lines = _lines(spark, base)
    arr = fsrc.classify_arrivals(fsrc.arrivals(lines))
    per_feed = arr.groupBy("feed_id").agg(
        F.sum("copies").alias("lines"),
        F.count("*").alias("arrivals"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("malformed"),
        F.count("item").alias("items"),
        F.countDistinct("item").alias("distinct_items"),
    )
    late = lateness.late_arrivals(arr, KEYS).groupBy("feed_id").agg(F.count("*").alias("late_arrivals"))
    return (
        per_feed.join(late, KEYS, "left")
        .select(
            "feed_id",
            "lines",
            "arrivals",
            (F.col("lines") - F.col("arrivals")).alias("redelivered"),
            "malformed",
            "items",
            "distinct_items",
            F.coalesce(F.col("late_arrivals"), F.lit(0)).alias("late_arrivals"),
        )
    )


def feed_late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals received after an arrival with a larger seq: how many overtook them and by how long."""
    arr = fsrc.arrivals(_lines(spark, base))
    return lateness.late_lines(arr, KEYS).select("feed_id", "seq", "received_at", "overtaken", "lag_us")


def standard_items(spark: SparkSession, base: str, seed=SEED) -> DataFrame:
    """Items of every feed with the standard parameters attached (n = floor(4V/5))."""
    items = fsrc.feed_items(_lines(spark, base), total_col="V")
    sized = items.withColumn("n", F.floor(F.col("V") * 4 / 5).cast("long"))
    return fq.with_params(sized, phi=PHI, eps=EPS, delta=DELTA, seed=F.lit(seed).cast("long"))


def _prefix(spark: SparkSession, base: str, seed=SEED) -> DataFrame:
    return fq.prefix(standard_items(spark, base, seed))


def feed_prefix(spark: SparkSession, base: str) -> DataFrame:
    return _prefix(spark, base).select("feed_id", "seq", "pos", "item")


def item_counts(spark: SparkSession, base: str) -> DataFrame:
    return fq.item_counts(_prefix(spark, base), KEYS).select("feed_id", "item", "freq")


def distinct_item_count(spark: SparkSession, base: str) -> DataFrame:
    """Per feed with items: V, n and the number of distinct items in the prefix."""
    items = standard_items(spark, base)
    sizes = items.select("feed_id", F.col("V").alias("items"), "n").distinct()
    distinct = fq.prefix(items).groupBy("feed_id").agg(F.countDistinct("item").alias("distinct_items"))
    return sizes.join(distinct, KEYS, "left").select(
        "feed_id", "items", "n", F.coalesce(F.col("distinct_items"), F.lit(0)).alias("distinct_items")
    )


def true_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    return fq.true_frequent_items(fq.item_counts(_prefix(spark, base), KEYS)).select("feed_id", "item", "freq")


def reservoir_sample(spark: SparkSession, base: str) -> DataFrame:
    return fq.reservoir_sample(_prefix(spark, base), KEYS).select("feed_id", "slot", "seq", "pos", "item")


def reservoir_sample_unseeded(spark: SparkSession, base: str) -> DataFrame:
    """A reservoir drawn with a fresh random seed on every call (not reproducible by design)."""
    seed = secrets.randbits(62)
    return fq.reservoir_sample(_prefix(spark, base, seed), KEYS).select("feed_id", "slot", "seq", "pos", "item")


def reservoir_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    res = fq.reservoir_sample(_prefix(spark, base), KEYS)
    return fq.reservoir_frequent_items(res, KEYS).select("feed_id", "item", "slots")


def sticky_counts(spark: SparkSession, base: str) -> DataFrame:
    return fq.sticky_counts(_prefix(spark, base), KEYS).select("feed_id", "item", "first_seq", "est_freq")


def sticky_frequent_items(spark: SparkSession, base: str) -> DataFrame:
    table = fq.sticky_counts(_prefix(spark, base), KEYS)
    return fq.sticky_frequent_items(table).select("feed_id", "item", "est_freq")


def reservoir_flags(spark: SparkSession, base: str) -> DataFrame:
    pre = _prefix(spark, base)
    truth = fq.true_frequent_items(fq.item_counts(pre, KEYS))
    est = fq.reservoir_frequent_items(fq.reservoir_sample(pre, KEYS), KEYS)
    return fq.label_estimates(est, truth, KEYS).select("feed_id", "item", "flag")


def sticky_flags(spark: SparkSession, base: str) -> DataFrame:
    pre = _prefix(spark, base)
    truth = fq.true_frequent_items(fq.item_counts(pre, KEYS))
    est = fq.sticky_frequent_items(fq.sticky_counts(pre, KEYS))
    return fq.label_estimates(est, truth, KEYS).select("feed_id", "item", "est_freq", "flag")


def _report(spark: SparkSession, base: str) -> DataFrame:
    # Feeds with a single item have an empty prefix and are reported all the same.
    items = materialize(standard_items(spark, base))
    return fq.frequent_items_report(fq.prefix(items), KEYS, items)


def frequent_items_report(spark: SparkSession, base: str) -> DataFrame:
    return _report(spark, base).select("feed_id", "method", "structure_size", "n_reported", "item", "flag")


def estimate_quality(spark: SparkSession, base: str) -> DataFrame:
    return fq.estimate_quality(_report(spark, base), KEYS).select(
        "feed_id", "method", "reported", "true_positives", "false_positives", "missed", "true_frequent"
    )


def frequent_items_phi_sweep(spark: SparkSession, base: str) -> DataFrame:
    items = materialize(standard_items(spark, base))
    counts = fq.item_counts(fq.prefix(items), KEYS)
    swept = fq.phi_sweep(counts, KEYS, SWEEP_PHI).select("feed_id", F.col("sweep_phi").alias("phi"), "true_frequent", "min_freq")
    # Feeds with a single item have an empty prefix and are reported all the same.
    feeds = items.select("feed_id").distinct().withColumn("phi", F.explode(F.array(*[F.lit(phi) for phi in SWEEP_PHI])))
    return feeds.join(swept, ["feed_id", "phi"], "left").select(
        "feed_id", "phi", F.coalesce("true_frequent", F.lit(0)).alias("true_frequent"), "min_freq"
    )


def frequent_items_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic one-pass frequent items within the sticky-sampling error bounds."""
    return misra_gries_frequent(_prefix(spark, base), KEYS).select("feed_id", "item", "est_freq")


def frequent_item_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and day of receipt: the items that became or stopped being frequent."""
    arr = fsrc.classify_arrivals(fsrc.arrivals(_lines(spark, base))).where(F.col("reason").isNull())
    items = arr.select("feed_id", F.to_date("received_at").alias("day"), "item")
    return fq.frequent_item_changes(items, KEYS, "day", PHI).select("feed_id", "day", "item", "change", "freq", "total")


def reservoir_inclusion_check(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and prefix position: in how many of 1,000 seeded reservoirs it ends up, and how many to expect."""
    return fq.reservoir_inclusion(materialize(_prefix(spark, base)), KEYS, CHECK_SEEDS)


# Reference SQL (DuckDB, tables as views under their names) for the reports above.
_SPACE = "' ' || chr(9) || chr(13) || chr(10)"

ARRIVALS_SQL = f"""
SELECT feed_id, seq, min(received_at) AS received_at, count(*) AS copies, min(line) AS line,
       trim(min(line), {_SPACE}) AS body
FROM feed_lines GROUP BY feed_id, seq
"""

CLASSIFIED_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(body, '[+-]?[0-9]+') THEN TRY_CAST(body AS BIGINT) END AS item,
       CASE WHEN body = '' THEN 'blank'
            WHEN regexp_full_match(body, '[+-]?[0-9]+') AND TRY_CAST(body AS BIGINT) IS NULL THEN 'overflow'
            WHEN NOT regexp_full_match(body, '[+-]?[0-9]+') THEN 'syntax' END AS reason
FROM ({ARRIVALS_SQL}) a
"""

FEED_LINE_ERRORS_SQL = f"SELECT feed_id, seq, line, reason FROM ({CLASSIFIED_SQL}) c WHERE reason IS NOT NULL"

PARSE_FEED_ITEMS_SQL = f"""
SELECT feed_id, seq, (row_number() OVER (PARTITION BY feed_id ORDER BY seq) - 1)::BIGINT AS pos, item
FROM ({CLASSIFIED_SQL}) c WHERE reason IS NULL
"""

FEED_PREFIX_SQL = f"""
SELECT feed_id, seq, pos, item FROM (
  SELECT *, count(*) OVER (PARTITION BY feed_id) AS v FROM ({PARSE_FEED_ITEMS_SQL}) p
) WHERE pos < floor(v * 4 / 5)
"""

ITEM_COUNTS_SQL = f"SELECT feed_id, item, count(*)::BIGINT AS freq FROM ({FEED_PREFIX_SQL}) p GROUP BY feed_id, item"

_N_SQL = f"SELECT feed_id, count(*)::BIGINT AS items, floor(count(*) * 4 / 5)::BIGINT AS n FROM ({PARSE_FEED_ITEMS_SQL}) p GROUP BY feed_id"

DISTINCT_ITEM_COUNT_SQL = f"""
SELECT v.feed_id, v.items, v.n, coalesce(c.d, 0)::BIGINT AS distinct_items
FROM ({_N_SQL}) v LEFT JOIN (SELECT feed_id, count(*) AS d FROM ({ITEM_COUNTS_SQL}) x GROUP BY feed_id) c USING (feed_id)
"""

TRUE_FREQUENT_ITEMS_SQL = f"""
SELECT c.feed_id, c.item, c.freq FROM ({ITEM_COUNTS_SQL}) c JOIN ({_N_SQL}) v USING (feed_id)
WHERE c.freq >= 0.06::DOUBLE * v.n
"""

# u(tag, seq): the first 13 hex digits of md5('42:<tag>:<seq>') over 2**52.
_U = "(('0x' || substr(md5('42:{tag}:' || seq), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)"

RESERVOIR_SAMPLE_SQL = f"""
WITH p AS ({FEED_PREFIX_SQL}),
cand AS (
  SELECT feed_id, seq, pos, item, pos AS slot FROM p WHERE pos < 17
  UNION ALL
  SELECT feed_id, seq, pos, item, floor({_U.format(tag='slot')} * 17)::BIGINT AS slot FROM p
  WHERE pos >= 17 AND {_U.format(tag='admit')} <= 17.0 / (pos + 1)
)
SELECT feed_id, slot::INTEGER AS slot, seq, pos, item FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, slot ORDER BY pos DESC) AS r FROM cand
) WHERE r = 1
"""

RESERVOIR_FREQUENT_ITEMS_SQL = f"""
SELECT feed_id, item, count(*)::INTEGER AS slots FROM ({RESERVOIR_SAMPLE_SQL}) r GROUP BY feed_id, item
"""

STICKY_COUNTS_SQL = f"""
WITH p AS ({FEED_PREFIX_SQL}), v AS ({_N_SQL}),
adm AS (
  SELECT p.feed_id, p.item, min(p.seq) AS first_seq FROM p JOIN v USING (feed_id)
  WHERE {_U.format(tag='sticky')} <= (ln(1.0::DOUBLE / (0.1::DOUBLE * 0.06::DOUBLE)) / 0.03::DOUBLE) / v.n
  GROUP BY p.feed_id, p.item
)
SELECT a.feed_id, a.item, a.first_seq, count(*)::BIGINT AS est_freq
FROM adm a JOIN p ON p.feed_id = a.feed_id AND p.item = a.item AND p.seq >= a.first_seq
GROUP BY a.feed_id, a.item, a.first_seq
"""

STICKY_FREQUENT_ITEMS_SQL = f"""
SELECT s.feed_id, s.item, s.est_freq FROM ({STICKY_COUNTS_SQL}) s JOIN ({_N_SQL}) v USING (feed_id)
WHERE s.est_freq >= trunc((0.06::DOUBLE - 0.03::DOUBLE) * v.n)
"""

RESERVOIR_FLAGS_SQL = f"""
SELECT r.feed_id, r.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END AS flag
FROM ({RESERVOIR_FREQUENT_ITEMS_SQL}) r LEFT JOIN ({TRUE_FREQUENT_ITEMS_SQL}) t USING (feed_id, item)
"""

STICKY_FLAGS_SQL = f"""
SELECT s.feed_id, s.item, s.est_freq, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END AS flag
FROM ({STICKY_FREQUENT_ITEMS_SQL}) s LEFT JOIN ({TRUE_FREQUENT_ITEMS_SQL}) t USING (feed_id, item)
"""

FREQUENT_ITEMS_PHI_SWEEP_SQL = f"""
SELECT v.feed_id, p.phi, count(*) FILTER (WHERE c.freq >= p.phi * v.n)::BIGINT AS true_frequent,
       min(c.freq) FILTER (WHERE c.freq >= p.phi * v.n)::BIGINT AS min_freq
FROM ({_N_SQL}) v LEFT JOIN ({ITEM_COUNTS_SQL}) c USING (feed_id)
CROSS JOIN (VALUES (0.01::DOUBLE), (0.02::DOUBLE), (0.05::DOUBLE), (0.1::DOUBLE), (0.2::DOUBLE)) p(phi)
GROUP BY v.feed_id, p.phi
"""

FEED_QUALITY_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
late AS (
  SELECT feed_id, count(*) AS late_arrivals FROM (
    SELECT feed_id, received_at,
           min(received_at) OVER (PARTITION BY feed_id ORDER BY seq DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM c
  ) WHERE later_min < received_at GROUP BY feed_id
)
SELECT feed_id, sum(copies)::BIGINT AS lines, count(*)::BIGINT AS arrivals,
       (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS malformed,
       count(item)::BIGINT AS items, count(DISTINCT item)::BIGINT AS distinct_items,
       coalesce(max(late.late_arrivals), 0)::BIGINT AS late_arrivals
FROM c LEFT JOIN late USING (feed_id) GROUP BY feed_id
"""

FEED_LATE_LINES_SQL = f"""
WITH a AS ({ARRIVALS_SQL}),
late AS (
  SELECT feed_id, seq, received_at, later_min FROM (
    SELECT feed_id, seq, received_at,
           min(received_at) OVER (PARTITION BY feed_id ORDER BY seq DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM a
  ) WHERE later_min < received_at
)
SELECT l.feed_id, l.seq, l.received_at, count(*)::BIGINT AS overtaken,
       date_diff('microsecond', l.later_min, l.received_at)::BIGINT AS lag_us
FROM late l JOIN a b ON b.feed_id = l.feed_id AND b.seq > l.seq AND b.received_at < l.received_at
GROUP BY l.feed_id, l.seq, l.received_at, l.later_min
"""

FREQUENT_ITEMS_REPORT_SQL = f"""
WITH truth AS ({TRUE_FREQUENT_ITEMS_SQL}),
sizes AS (
  SELECT feed_id, 'exact' AS method, count(*) AS s FROM ({ITEM_COUNTS_SQL}) c GROUP BY feed_id
  UNION ALL SELECT feed_id, 'reservoir', count(*) FROM ({RESERVOIR_SAMPLE_SQL}) r GROUP BY feed_id
  UNION ALL SELECT feed_id, 'sticky', count(*) FROM ({STICKY_COUNTS_SQL}) s GROUP BY feed_id
),
rep AS (
  SELECT feed_id, 'exact' AS method, item FROM truth
  UNION ALL SELECT feed_id, 'reservoir', item FROM ({RESERVOIR_FREQUENT_ITEMS_SQL}) r
  UNION ALL SELECT feed_id, 'sticky', item FROM ({STICKY_FREQUENT_ITEMS_SQL}) s
),
lab AS (
  SELECT r.feed_id, r.method, r.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END AS flag
  FROM rep r LEFT JOIN truth t ON t.feed_id = r.feed_id AND t.item = r.item
),
grid AS (
  SELECT DISTINCT feed_id, m.method FROM ({_N_SQL}) p
  CROSS JOIN (VALUES ('exact'), ('reservoir'), ('sticky')) m(method)
)
SELECT g.feed_id, g.method, coalesce(s.s, 0)::BIGINT AS structure_size,
       (SELECT count(*) FROM lab l2 WHERE l2.feed_id = g.feed_id AND l2.method = g.method)::BIGINT AS n_reported,
       l.item, l.flag
FROM grid g LEFT JOIN sizes s USING (feed_id, method) LEFT JOIN lab l USING (feed_id, method)
"""

ESTIMATE_QUALITY_SQL = f"""
WITH r AS ({FREQUENT_ITEMS_REPORT_SQL}),
t AS (SELECT feed_id, count(item) AS true_frequent FROM r WHERE method = 'exact' GROUP BY feed_id)
SELECT r.feed_id, r.method, max(r.n_reported)::BIGINT AS reported,
       count(*) FILTER (WHERE flag = '+')::BIGINT AS true_positives,
       count(*) FILTER (WHERE flag = '-')::BIGINT AS false_positives,
       (max(t.true_frequent) - count(*) FILTER (WHERE flag = '+'))::BIGINT AS missed,
       max(t.true_frequent)::BIGINT AS true_frequent
FROM r JOIN t USING (feed_id) WHERE r.method IN ('reservoir', 'sticky') GROUP BY r.feed_id, r.method
"""

FREQUENT_ITEM_CHANGES_SQL = f"""
WITH c AS (
  SELECT feed_id, received_at::DATE AS day, item, count(*) AS freq FROM ({CLASSIFIED_SQL}) x WHERE reason IS NULL
  GROUP BY ALL
),
d AS (
  SELECT feed_id, day, sum(freq)::BIGINT AS total, lag(day) OVER (PARTITION BY feed_id ORDER BY day) AS earlier
  FROM c GROUP BY feed_id, day
),
f AS (SELECT c.feed_id, c.day, c.item FROM c JOIN d USING (feed_id, day) WHERE c.freq >= 0.06::DOUBLE * d.total)
SELECT d.feed_id, d.day, f.item, 'entered' AS change, c.freq::BIGINT AS freq, d.total
FROM d JOIN f USING (feed_id, day) JOIN c USING (feed_id, day, item)
WHERE NOT EXISTS (FROM f e WHERE e.feed_id = d.feed_id AND e.day = d.earlier AND e.item = f.item)
UNION ALL
SELECT d.feed_id, d.day, e.item, 'left', coalesce(c.freq, 0)::BIGINT, d.total
FROM d JOIN f e ON e.feed_id = d.feed_id AND e.day = d.earlier
LEFT JOIN c ON c.feed_id = d.feed_id AND c.day = d.day AND c.item = e.item
WHERE NOT EXISTS (FROM f WHERE f.feed_id = d.feed_id AND f.day = d.day AND f.item = e.item)
"""

_SEED_U = "(('0x' || substr(md5(seed || ':{tag}:' || seq), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)"

RESERVOIR_INCLUSION_CHECK_SQL = f"""
WITH p AS ({FEED_PREFIX_SQL}), seeds AS (SELECT unnest(range(1, 1001)) AS seed),
cand AS (
  SELECT feed_id, seed, pos, pos AS slot FROM p CROSS JOIN seeds WHERE pos < 17
  UNION ALL
  SELECT feed_id, seed, pos, floor({_SEED_U.format(tag='slot')} * 17)::BIGINT FROM p CROSS JOIN seeds
  WHERE pos >= 17 AND {_SEED_U.format(tag='admit')} <= 17.0::DOUBLE / (pos + 1)
),
won AS (
  SELECT feed_id, pos, count(*) AS hits FROM (SELECT feed_id, seed, slot, max(pos) AS pos FROM cand GROUP BY ALL) GROUP BY ALL
)
SELECT p.feed_id, p.pos, coalesce(won.hits, 0)::BIGINT AS hits, 1000 * least(17, v.n) / v.n::DOUBLE AS expected
FROM p JOIN ({_N_SQL}) v USING (feed_id) LEFT JOIN won ON won.feed_id = p.feed_id AND won.pos = p.pos
"""
