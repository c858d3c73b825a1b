"""Mergeable frequent-item summaries (Misra-Gries).

A summary with k counters never overestimates and underestimates any item by
at most n/(k+1).  Summaries merge by adding counters and subtracting the
(k+1)-th largest count (Agarwal et al., Mergeable Summaries, 2012), so each task
summarises its own rows in one pass and one small aggregation per key merges at
most k counters per task.  With k = floor(1/eps) + 1 every estimate is within
eps*n of the truth, so reporting estimates >= (phi - eps)*n returns every item
with freq >= phi*n and none with freq < (phi - eps)*n, deterministically.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarity.operators.frequent import PARAMS


def misra_gries_frequent(pre: DataFrame, keys: Sequence[str], weighted: bool = False) -> DataFrame:
    """keys, params, item, est_freq: items whose merged estimate reaches (phi - eps) * n."""
    gk = [*keys, *PARAMS]
    by_name = {f.name: f for f in pre.schema.fields}
    part_schema = T.StructType(
        [T.StructField(c, by_name[c].dataType, True) for c in gk]
        + [T.StructField("item", T.LongType(), True), T.StructField("c", T.LongType(), True)]
    )
    cols = [*gk, "item"] + (["cnt"] if weighted else [])

    # The helpers live inside this function so that Python workers need nothing but pandas.
    def _reduce(counts: pd.Series, k: int) -> pd.Series:
        """Keeps at most k counters: subtract the (k+1)-th largest count from all, drop non-positive."""
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts - cut
        return kept[kept > 0]

    def _counters(eps: float) -> int:
        return int(math.floor(1.0 / eps)) + 1

    def summarise(batches):
        acc: dict[tuple, pd.Series] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf["cnt"] if weighted else pd.Series(1, index=pdf.index)
            pdf = pdf.assign(_w=w)
            for key, grp in pdf.groupby(gk, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                hist = grp.groupby("item")["_w"].sum()
                prev = acc.get(key)
                merged = hist if prev is None else prev.add(hist, fill_value=0)
                acc[key] = _reduce(merged, _counters(float(grp["eps"].iloc[0])))
        for key, hist in acc.items():
            out = pd.DataFrame({"item": hist.index.astype("int64"), "c": hist.to_numpy().astype("int64")})
            for name, value in zip(gk, key):
                out[name] = value
            yield out[part_schema.fieldNames()]

    partial = pre.select(*cols).mapInPandas(summarise, part_schema)

    out_schema = T.StructType([*part_schema.fields[:-1], T.StructField("est_freq", T.LongType(), True)])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        hist = pdf.groupby("item")["c"].sum()
        k = _counters(float(pdf["eps"].iloc[0]))
        kept = _reduce(hist, k)
        n = float(pdf["n"].iloc[0])
        phi = float(pdf["phi"].iloc[0])
        eps = float(pdf["eps"].iloc[0])
        kept = kept[kept.astype("float64") >= (phi - eps) * n]
        out = pd.DataFrame({"item": kept.index.astype("int64"), "est_freq": kept.to_numpy().astype("int64")})
        for c in gk:
            out[c] = pdf[c].iloc[0]
        return out[out_schema.fieldNames()]

    return partial.groupBy(*gk).applyInPandas(merge, out_schema)
