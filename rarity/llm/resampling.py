"""Quality filtering by importance resampling of hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarity.functions.hashing import seeded_uniform
from rarity.llm.ranks import with_row_number
from rarity.llm.words import mix, portions, word_hashes

BUCKETS = 1 << 16
# Bucket of the bigrams that repeat one word: a sign of junk whatever the word is.
REPEATED_WORD = 1
# Counts added to every bucket of both models.
SMOOTHING = 3


def gram_buckets(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and the text that each comes from."""
    words, counts = word_hashes(text, ends, lower=False)
    owner = np.repeat(np.arange(len(ends)), counts)
    same = owner[1:] == owner[:-1]
    pairs = mix(words[1:] * np.uint64(3) + words[:-1])
    pairs[words[1:] == words[:-1]] = REPEATED_WORD
    grams = np.concatenate((words, pairs[same])) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate((owner, owner[1:][same]))


@dataclass(frozen=True)
class NgramRatio:
    """Counts per bucket in the target texts and in all texts, and the ratio of their totals.

    ``members`` are the hashes of the target texts' ids.
    """

    target: np.ndarray
    raw: np.ndarray
    scale: float
    members: np.ndarray

    def log_weights(self, grams: np.ndarray, owner: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Sum over each text's n-grams of log p(n-gram | target) - log p(n-gram | all texts).

        A text's own counts are taken out of the raw model first, and out of the target model
        where ``own`` says that it is a target text.  Otherwise its rare words would speak against it, or for it,
        only because it was read before.
        """
        cells, counts = np.unique(owner * BUCKETS + grams, return_counts=True)
        bucket, texts = cells % BUCKETS, len(own)
        expected = (self.raw[bucket] - counts) * self.scale
        seen = self.target[bucket] - counts * own[cells // BUCKETS]
        ratio = np.log((np.maximum(seen, 0) + SMOOTHING) / (np.maximum(expected, 0) + SMOOTHING))
        return np.bincount(cells // BUCKETS, weights=counts * ratio, minlength=texts)


def fit_ratio(documents: DataFrame, targets: DataFrame, id_col: str, text_col: str,
                  max_targets: int = 100_000) -> NgramRatio:
    """Fits the hashed n-gram models of target texts and of all texts.

    The raw model counts every document; the target model those named in
    ``targets`` (a column ``id_col``), or the ``max_targets`` of them with the
    smallest hashes, so the ids sent to the tasks are bounded.  With no targets no
    text is favoured.
    """
    chosen = (
        targets.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
        .orderBy(F.xxhash64("id"), "id").limit(max_targets)
    )
    members = np.sort([row[0] for row in chosen.select(F.xxhash64("id")).collect()])  # at most max_targets
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = rows.join(F.broadcast(chosen.withColumn("target", F.lit(True))), "id", "left").select("text", "target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part, text, ends in portions(batch, 0):
                grams, owner = gram_buckets(text, ends)
                wanted = part.column(1).is_valid().to_numpy(zero_copy_only=False)
                every += np.bincount(grams, minlength=BUCKETS)
                target += np.bincount(grams[wanted[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, every[seen], target[seen])], ["bucket", "n", "t"])

    counts = marked.mapInArrow(count, "bucket long, n long, t long").groupBy("bucket").agg(F.sum("n"), F.sum("t"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, t in counts.collect():  # at most BUCKETS rows
        raw[bucket] += n
        target[bucket] += t
    return NgramRatio(target, raw, target.sum() / max(raw.sum(), 1), members)


def log_weight(key: Column, text: Column, ratio: NgramRatio) -> Column:
    """Log importance weight of a whole text with the given id: the sum of its n-grams' log ratios.

    Texts without words, and null, get minus infinity: nothing speaks for them.
    """

    @F.pandas_udf("double")
    def weigh(keys: pd.Series, texts: pd.Series) -> pd.Series:
        own, start = np.isin(keys, ratio.members), 0
        batch = pa.RecordBatch.from_arrays([pa.array(texts, type=pa.string(), from_pandas=True)], ["text"])
        sums = [np.zeros(0)]
        for _, data, ends in portions(batch, 0):
            grams, owner = gram_buckets(data, ends)
            total = ratio.log_weights(grams, owner, own[start:start + len(ends)])
            start += len(ends)
            total[np.bincount(owner, minlength=len(ends)) == 0] = -np.inf
            sums.append(total)
        return pd.Series(np.concatenate(sums))

    return weigh(F.xxhash64(key), text)


def with_priority(documents: DataFrame, id_col: str, text_col: str, ratio: NgramRatio, seed: int) -> DataFrame:
    """Adds ``log_weight`` and ``priority``, the log weight plus seeded Gumbel noise.

    The rows with the largest priorities are a sample without replacement in which
    a document is drawn in proportion to its importance weight.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    noise = -F.log(-F.log(F.greatest(seeded_uniform(F.lit(seed), "gumbel", key), F.lit(1e-300))))
    return documents.withColumn("log_weight", log_weight(F.col(id_col), F.col(text_col), ratio)).withColumn(
        "priority", F.col("log_weight") + noise
    )


def priority_cut(priorities: DataFrame, sample_size: int | None = None, least_log_weight: float = -12.0) -> float:
    """The priority from which on a document belongs to the sample (Gumbel top-k).

    Without a ``sample_size``, k is the number of documents that the target model
    does not clearly reject: each counts min(1, weight / exp(least_log_weight)).
    Ties at the cut all stay.  An empty table, or k = 0, gives infinity.
    """
    share = F.exp(F.least(F.lit(0.0), F.col("log_weight") - least_log_weight))
    k = sample_size if sample_size is not None else round(priorities.agg(F.sum(share)).first()[0] or 0)
    ranked = with_row_number(priorities.select("priority"), [-F.col("priority")], "place")
    last = ranked.where(F.col("place") == min(k, ranked.count()) - 1).first()
    return last["priority"] if last else float("inf")
