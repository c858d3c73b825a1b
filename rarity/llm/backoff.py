"""A word bigram model with Katz backoff, counted and applied in packed blocks of word pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.llm.blocks import cells
from rarity.llm.words import mix, portions, word_hashes
from rarity.session import fresh_path, materialize

# Counts up to this one are discounted; larger ones are reliable.
DISCOUNTED = 5
# Keys of the tokens that stand for the edges of a text.  Common words have the keys after them, in order of
# frequency; all other words have negative keys, made from their hashes.
END, START = 0, 1
COMMON = 2**20
# Common words are found in one of so many texts.  This decides only how short the keys are, not any count.
SCANNED = 4
# Tokens that a task packs at once, and characters of training text for each block of the model.
TOKENS = 1_500_000
BLOCK_CHARS = 8_000_000
# Sums of logarithms travel as whole multiples of this.
STEP = 2.0**-24
PACKED = "block int, part int, ids array<long>, data array<binary>"


def pack(values: np.ndarray) -> bytes:
    """Long values, compressed byte by byte, so that small ones take little room."""
    planes = np.ascontiguousarray(values, dtype="<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["block", "part", "ids", "data"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, word hashes and word counts of many texts at once."""
    waiting, size = [], 0
    for batch in batches:
        for rows, text, ends in portions(batch, 1):
            waiting.append((rows.column(0), *word_hashes(text, ends)))
            size += rows.num_rows + len(waiting[-1][1])
            if size >= TOKENS:
                yield _joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(parts: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    ids, hashes, counts = zip(*parts)
    return pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(counts)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the common words, ascending, and their keys."""

    hashes: np.ndarray
    keys: np.ndarray

    def tokens(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct keys, and for each token its text, context and word, the latter two as places among the keys."""
        distinct, at = np.unique(hashes, return_inverse=True)
        keys = (distinct | np.uint64(1 << 63)).view(np.int64)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
            keys = np.where(self.hashes[place] == distinct, self.keys[place], keys)
        owner = np.repeat(np.arange(len(counts)), counts + 1)
        stops = np.cumsum(counts + 1) - 1
        inner = np.ones(len(owner), dtype=bool)
        inner[stops] = False
        word = np.full(len(owner), END, dtype=np.int64)
        word[inner] = at + 2
        context = np.concatenate(([START], word[:-1]))
        context[stops - counts] = START
        return np.concatenate(([END, START], keys)), owner, context, word


def _rows(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def common_words(rows: DataFrame) -> Vocabulary:
    """At most ``COMMON`` frequent words of the texts in ``rows`` (id, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in _texts(batches):
            word, n = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    scanned = rows.where(F.pmod(F.xxhash64("text"), F.lit(SCANNED)) == 0)
    words = materialize(scanned.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    least, total = None, 0
    for row in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        total += row["words"]
        if total > COMMON:
            break
        least = row["n"]
    found = words.where(F.col("n") >= least if least else F.lit(False)).toArrow()
    hashes, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    hashes = hashes[np.lexsort((hashes, -n))]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order + 2)


def good_turing(seen: dict[int, int]) -> list[float]:
    """Discount factors for counts 1, 2, ...; ``seen[r]`` is how many types occur r times.

    Katz's formula, for as many counts as give factors between 0 and 1.  If none do
    (tiny or artificial corpora), single occurrences count half.
    """
    for top in range(DISCOUNTED, 0, -1):
        if all(seen.get(r) for r in range(1, top + 2)):
            rest = (top + 1) * seen[top + 1] / seen[1]
            factors = [((r + 1) * seen[r + 1] / (r * seen[r]) - rest) / (1 - rest) if rest < 1 else 0 for r in range(1, top + 1)]
            if all(0 < d < 1 for d in factors):
                return factors
    return [0.5]


def _discounted(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    """Counts times their discount factors."""
    factor = np.array([1.0, *factors, 1.0])
    return counts * factor[np.minimum(counts, len(factors) + 1)]


def _merged(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct contexts, how many pairs each has, and the words and counts of the pairs."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.flatnonzero(np.concatenate(([True], (context[1:] != context[:-1]) | (word[1:] != word[:-1]))))
    contexts, pairs = np.unique(context[first], return_counts=True)
    return contexts, pairs, word[first], np.add.reduceat(n[order], first)


def _starts(pairs: np.ndarray) -> np.ndarray:
    return np.cumsum(pairs) - pairs


def dealt(packed: DataFrame, blocks: int) -> DataFrame:
    """The rows of each block together, one partition a block: they are small, but take long to count."""
    return packed.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "part")


@dataclass(frozen=True)
class BackoffModel:
    """Word and pair counts in a shared folder, in blocks that hold all pairs of their contexts.

    ``counts`` has the pairs, and ``seen`` what the less common words of each context add to the chance
    of its seen words.  ``common`` are the counts of the common words by key.
    """

    spark: SparkSession | None
    folder: str
    vocabulary: Vocabulary
    blocks: int
    tokens: int
    types: int
    unknown: float
    word_factors: list[float]
    pair_factors: list[float]
    common: np.ndarray

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Chances of words with these counts."""
        return _discounted(counts, self.word_factors) / max(self.tokens, 1)

    def stored(self) -> DataFrame:
        return self.spark.read.schema(PACKED).parquet(f"{self.folder}/counts", f"{self.folder}/seen")

    def block(self, data: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """Contexts with their weights and numbers of pairs, and the words and chances of the pairs.

        A context's weight is what its seen pairs leave over, divided by the chance of its unseen words.
        """
        contexts, pairs, words, counts = map(unpack, data[0])
        known = np.where(words >= 0, self.chance(self.common)[np.maximum(words, 0)], 0)
        seen = np.add.reduceat(known, _starts(pairs))
        for more in data[1:]:
            seen[np.searchsorted(contexts, unpack(more[0]))] += unpack(more[1]).view(np.float64)
        kept = _discounted(counts, self.pair_factors)
        n, left = np.add.reduceat(counts, _starts(pairs)), np.add.reduceat(kept, _starts(pairs))
        # Half a count is set aside in contexts whose pairs are all too frequent to be discounted.
        total = np.where(left < n, n, n + 0.5)
        weights = (1 - left / total) / np.maximum(1 - seen, 1e-12)
        return contexts, weights, pairs, words, kept / np.repeat(total, pairs)

    def table(self, name: str) -> DataFrame:
        """``words``: word, count, p.  ``pairs``: context, word, p.  ``contexts``: context, weight."""
        if name == "words":
            return word_counts(self.spark.read.schema(PACKED).parquet(f"{self.folder}/counts")).withColumn("p", word_chance(self.word_factors, self.tokens))

        model = replace(self, spark=None)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in cells(batches, ["block"]):
                contexts, weights, pairs, words, p = model.block(batch.column(3).to_pylist())
                columns = [contexts, weights] if name == "contexts" else [np.repeat(contexts, pairs), words, p]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "weight"] if name == "contexts" else ["context", "word", "p"])

        schema = {"contexts": "context long, weight double", "pairs": "context long, word long, p double"}[name]
        return dealt(self.stored(), self.blocks).mapInArrow(rows, schema)


def word_chance(factors: list[float], tokens: int) -> Column:
    """The chance of a word by its column ``count``."""
    value = F.col("count").cast("double")
    for r, factor in enumerate(factors, 1):
        value = F.when(F.col("count") == r, r * factor).otherwise(value)
    return value / max(tokens, 1)


def word_counts(counts: DataFrame) -> DataFrame:
    """``word`` and ``count``.  A word is a context as often as it occurs, and there are as many starts as ends."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                contexts, pairs, _, n = map(unpack, data)
                word = np.where(contexts == START, END, contexts)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(np.add.reduceat(n, _starts(pairs)))], ["word", "count"])

    return counts.select("data").mapInArrow(rows, "word long, count long")


def _count_pairs(rows: DataFrame, vocabulary: Vocabulary, blocks: int) -> DataFrame:
    """Exact counts of all word pairs, one row a block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, counts in _texts(batches):
            keys, _, context, word = vocabulary.tokens(hashes, counts)
            pair, n = np.unique(context << 32 | word, return_counts=True)
            context, word = keys[pair >> 32], keys[pair & 0xFFFFFFFF]
            order = np.lexsort((word, context, context & (blocks - 1)))
            context, word, n = context[order], word[order], n[order]
            ends = np.searchsorted(context & (blocks - 1), np.arange(blocks + 1))
            for block in np.flatnonzero(np.diff(ends)):
                at = slice(ends[block], ends[block + 1])
                yield _packed([(block, 0, None, [pack(c) for c in (np.diff(context[at], prepend=0), word[at], n[at])])])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cells(batches, ["block"]):
            parts = [[unpack(c) for c in data] for data in batch.column(3).to_pylist()]
            context = np.concatenate([np.cumsum(p[0]) for p in parts])
            merged = _merged(context, *(np.concatenate([p[i] for p in parts]) for i in (1, 2)))
            yield _packed([(batch.column(0)[0].as_py(), -2, None, [pack(c) for c in merged])])

    return dealt(rows.mapInArrow(count, PACKED), blocks).mapInArrow(merge, PACKED)


def _summary(counts: DataFrame) -> tuple[dict[int, int], dict[int, int], int, int, np.ndarray]:
    """Types by small count for words and pairs, tokens, types, and the counts of common words by key."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(3).to_pylist():
                contexts, pairs, _, n = map(unpack, data)
                words = np.add.reduceat(n, _starts(pairs))
                few = [np.bincount(c[c <= DISCOUNTED + 1], minlength=DISCOUNTED + 2) for c in (words, n)]
                common = contexts >= 0
                yield _packed([(0, 0, None, [pack(c) for c in (*few, np.array([words.sum(), len(words)]), contexts[common], words[common])])])

    parts = [[unpack(c) for c in row["data"]] for row in counts.mapInArrow(sums, PACKED).toLocalIterator()]
    if not parts:
        return {}, {}, 0, 0, np.zeros(2, dtype=np.int64)
    words, pairs, totals = (np.sum([p[i] for p in parts], axis=0) for i in range(3))
    keys, n = (np.concatenate([p[i] for p in parts]) for i in (3, 4))
    common = np.zeros(max(keys.max(initial=0), START) + 1, dtype=np.int64)
    common[keys] = n
    common[END], common[START] = common[START], 0
    return dict(enumerate(words.tolist())), dict(enumerate(pairs.tolist())), int(totals[0]), int(totals[1]), common


def train(documents: DataFrame, id_col: str, text_col: str) -> BackoffModel:
    """Counts all documents and writes the model's tables.

    A text's words (lower-cased A-Z, between ASCII white space) are followed by an end token.
    Words and pairs are discounted by Good-Turing.  A context's weight makes the chances after it
    add up to one exactly.  Unseen words share the mass that the discount takes from the seen ones.
    """
    spark = documents.sparkSession
    folder = fresh_path(spark, "backoff-model")
    rows = _rows(documents, id_col, text_col)
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 << (chars // BLOCK_CHARS).bit_length()
    vocabulary = common_words(rows)
    _count_pairs(rows, vocabulary, blocks).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(PACKED).parquet(f"{folder}/counts")
    word_types, pair_types, tokens, types, common = _summary(counts)
    factors = good_turing(word_types)
    taken = sum(r * (1 - f) * word_types.get(r, 0) for r, f in enumerate(factors, 1))

    def less_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0), batch.column(3).to_pylist()):
                contexts, pairs, words, _ = map(unpack, data)
                rare = words < 0
                context = np.repeat(contexts, pairs)[rare]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(context), block.as_py(), dtype=np.int32)), pa.array(context), pa.array(words[rare])],
                    ["block", "context", "word"],
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cells(batches, ["block"]):
            context, p = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            yield _packed([(batch.column(0)[0].as_py(), -1, None, [pack(context), pack(p.view(np.int64))])])

    words = word_counts(counts).where("word < 0").select("word", word_chance(factors, tokens).alias("p"))
    seen = counts.mapInArrow(less_common, "block int, context long, word long").join(words, "word")
    seen = seen.repartition("block").groupBy("block", "context").agg(F.sum("p").alias("p"))
    seen.sortWithinPartitions("block").mapInArrow(gather, PACKED).write.parquet(f"{folder}/seen")
    return BackoffModel(
        spark, folder, vocabulary, blocks, tokens, types, taken / tokens if tokens else 1.0, factors, good_turing(pair_types), common
    )


def score(documents: DataFrame, id_col: str, text_col: str, model: BackoffModel) -> DataFrame:
    """Log10 probabilities of whole texts under the model, and under add-one word counts.

    Returns per id: ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    and ``score``.  Each token takes its pair's chance, or else backs off to its own
    chance times the context's weight.  Null and empty texts consist of the end
    token.  Rows with the same id are scored together, as one text after another.

    Tokens meet the model's block of their context, and what they add returns to the texts they came
    with.  Those of less common words then look up their own counts one by one.
    """
    vocabulary, blocks, common = model.vocabulary, model.blocks, model.common
    size, bare = float(model.tokens + model.types + 1), replace(model, spark=None)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, hashes, counts) in enumerate(_texts(batches)):
            group = TaskContext.get().partitionId() + (number << 20)
            keys, owner, context, word = vocabulary.tokens(hashes, counts)
            n = np.where(keys < 0, 0, common[np.maximum(keys, 0)])
            base = np.where(keys < 0, 0, np.log10((n + 1) / size))
            sums = [counts + 1, np.bincount(owner, n[word] > 0).astype(np.int64), np.bincount(owner, base[word]).view(np.int64)]
            yield _packed([(group % blocks, group, ids.to_pylist(), [pack(c) for c in sums])])
            block = (keys & (blocks - 1))[context]
            order = np.argsort(block.astype(np.uint16) if blocks <= 2**16 else block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            for b in np.flatnonzero(np.diff(ends)):
                at = order[ends[b]:ends[b + 1]]
                data = [pack(c) for c in (np.diff(owner[at], prepend=0), keys[context[at]], keys[word[at]])]
                yield _packed([(b, group, None, data)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, block, held, state = bare.chance(common), None, [], None
        for batch in batches:
            for b, group, ids, data in zip(*(column.to_pylist() for column in batch.columns)):
                if b != block:
                    block, held, state = b, [], None
                if group < 0:
                    held.append(data)
                elif ids is not None:
                    yield _packed([(group, 0, ids, data)])
                else:
                    state = state or _lookup(bare, held)
                    yield _packed([(group, 1, None, [pack(c) for c in _scored(*map(unpack, data), state, chances)])])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cells(batches, ["block"]):
            ids = batch.column(2)[0].values
            n_tokens, n_known, base = map(unpack, batch.column(3)[0].as_py())
            score, rare = np.zeros(len(ids), dtype=np.int64), []
            for i in range(1, batch.num_rows):
                steps, sums, *others = map(unpack, batch.column(3)[i].as_py())
                score[np.cumsum(steps)] += sums
                rare.append(others)
            text, word, weight = (np.concatenate(c) for c in zip(*rare))
            # Sums look up no word: their keys are no word's, and spread them evenly.
            other, none, zero = np.arange(len(ids)) + 2**40, np.full(len(ids), np.nan), np.zeros(len(text), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([ids, ids.take(pa.array(text))]), pa.array(np.concatenate((other, word))),
                    pa.array(np.concatenate((none, weight.view(np.float64))), from_pandas=True),
                    *(pa.array(np.concatenate((c, zero))) for c in (n_tokens, n_known, base.view(np.float64), score * STEP)),
                ],
                ["id", "word", "weight", "n_tokens", "n_known", "base", "score"],
            )

    packed = _rows(documents, id_col, text_col).mapInArrow(deal, PACKED)
    sums = dealt(model.stored().unionByName(packed), blocks).mapInArrow(look_up, PACKED)
    found = dealt(sums, blocks).mapInArrow(
        add_up, "id long, word long, weight double, n_tokens long, n_known long, base double, score double"
    )
    words = model.table("words").where("word < 0")
    count, rare = F.coalesce("count", F.lit(0)), F.col("word") < 0
    chance = F.greatest(F.col("weight") * F.coalesce("p", F.lit(model.unknown)), F.lit(1e-300))
    return found.join(words, "word", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(rare, F.log10((count + 1) / F.lit(size))).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.when(F.col("weight").isNotNull(), F.log10(chance)).otherwise(0.0)).alias("score"),
    )


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit value a pair; different pairs differ except with a chance of about 2**-64."""
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64))


def _lookup(model: BackoffModel, held: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Pair keys, ascending, with the logarithms of their chances, and contexts with their weights."""
    if not held:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0)
    contexts, weights, pairs, words, p = model.block(held)
    keys = _pair_keys(np.repeat(contexts, pairs), words)
    order = np.argsort(keys)
    return keys[order], np.log10(p[order]), contexts, weights


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values, and which of them are there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def _scored(steps: np.ndarray, context: np.ndarray, word: np.ndarray, state: tuple[np.ndarray, ...], chances: np.ndarray) -> tuple[np.ndarray, ...]:
    """Texts with the sums of their tokens' logarithms, and text, word and weight of each token of a less common word.

    That weight is NaN where the pair was seen, which needs no chance of the word.
    """
    keys, log_p, contexts, weights = state
    text = np.cumsum(steps)
    at, seen = _find(keys, _pair_keys(context, word))
    score, weight = np.zeros(len(text)), np.full(len(text), np.nan)
    score[seen] = log_p[at[seen]]
    place, met = _find(contexts, context[~seen])
    weight[~seen] = np.where(met, weights[place], 1.0) if len(weights) else 1.0
    rare = word < 0
    backed = ~seen & ~rare
    score[backed] = np.log10(np.maximum(weight[backed] * chances[word[backed]], 1e-300))
    texts, of = np.unique(text, return_inverse=True)
    sums = np.rint(np.bincount(of, score) / STEP).astype(np.int64)
    return np.diff(texts, prepend=0), sums, text[rare], word[rare], weight[rare].view(np.int64)
