"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Texts are parsed in stretches of this many letters, side by side.
STRETCH = 512
PORTION_BYTES = 4_000_000
GAP, UNKNOWN = 0, 1
# The most frequent letters have a symbol each; every other known letter is spelled with two.
SINGLE_LETTERS = 250


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``.

    ``table[state, symbol]`` is the next state, or -1 where no substring goes on; 0 is the start.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            after = step[at][symbol]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                copy = len(step)
                step.append(dict(step[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = link[new] = copy
                while at >= 0 and step[at].get(symbol) == after:
                    step[at][symbol] = copy
                    at = link[at]
        last = new
    table = np.full((len(step), symbols), -1, dtype=np.int32)
    for state, row in enumerate(step):
        table[state, list(row)] = list(row.values())
    return table


@dataclass(frozen=True)
class Alphabet:
    """How letters are spelled in symbols, so that large scripts need no more than a few hundred."""

    first: np.ndarray  # symbol of every code point
    second: np.ndarray  # the symbol after it, or GAP
    symbols: int

    @classmethod
    def of(cls, texts: list[str]) -> Alphabet:
        """Knows every letter of the texts, which are in lower case."""
        found = Counter(c for text in texts for c in text if c.isalpha())
        letters = sorted(found, key=lambda c: (-found[c], c))
        single = min(len(letters), SINGLE_LETTERS)
        side = int(np.ceil(np.sqrt(len(letters) - single)))
        first = np.array([UNKNOWN if chr(c).isalpha() else GAP for c in range(0x110000)], dtype=np.uint16)
        second = np.full(len(first), GAP, dtype=np.uint16)
        for i, letter in enumerate(letters):
            for form in {letter, letter.upper()}:
                if len(form) == 1 and i < single:
                    first[ord(form)] = i + 2
                elif len(form) == 1:
                    lead, trail = divmod(i - single, side)
                    first[ord(form)], second[ord(form)] = single + 2 + lead, single + 2 + side + trail
        return cls(first, second, single + 2 + 2 * side)

    def spell(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the code points, and which code point each belongs to."""
        both = np.stack((self.first[codes], self.second[codes]), axis=1)
        used = np.stack((np.ones(len(codes), dtype=bool), both[:, 1] != GAP), axis=1)
        return both[used], np.nonzero(used)[0]


@dataclass(frozen=True)
class LanguageModel:
    """One automaton per language over a common alphabet."""

    languages: list[str]
    alphabet: Alphabet
    table: np.ndarray  # all transitions, flat; states are multiples of the alphabet's size
    roots: np.ndarray
    bits: np.ndarray  # that a phrase costs in each language

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per (language, text), and how many letters each text has.

        A phrase is the longest stretch, from where the last one ended, that occurs in the language's sample.
        One also ends after every ``STRETCH`` symbols of a text, alike in all languages.
        """
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        letters = np.bincount(owner[self.alphabet.first[codes] != GAP], minlength=len(texts))
        symbols, place = self.alphabet.spell(codes)
        owner = owner[place]
        keep = (symbols != GAP) | (np.concatenate(([GAP], symbols[:-1])) != GAP)
        symbols, owner = symbols[keep], owner[keep]
        counts = np.zeros((len(self.languages), len(texts)), dtype=np.int64)
        if not len(symbols):
            return counts, letters
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(first, append=len(owner))
        parts = -(-sizes // STRETCH)
        offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(first, parts) + offset * STRETCH
        left = np.minimum(np.repeat(first + sizes, parts) - start, STRETCH)
        order = np.argsort(-left, kind="stable")
        start, left = start[order], left[order]
        state = np.repeat(self.roots[:, None], len(start), axis=1)
        ended = np.ones(state.shape, dtype=np.int32)
        for i in range(int(left[0])):
            live = np.searchsorted(-left, -i, side="left")
            symbol = symbols[start[:live] + i].astype(np.int64)
            after = self.table[state[:, :live] + symbol]
            stuck = after < 0
            ended[:, :live] += stuck
            again = self.table[self.roots[:, None] + symbol]
            state[:, :live] = np.where(stuck, np.where(again < 0, self.roots[:, None], again), after)
        for language, row in enumerate(ended):
            counts[language] = np.bincount(owner[start], weights=row, minlength=len(texts))
        return counts, letters


def learn_languages(labelled: DataFrame, text_col: str, language_col: str,
                    sample_texts: int = 64, sample_letters: int = 20_000) -> LanguageModel:
    """Builds the automata from a sample of each language's texts.

    Of every language, the ``sample_texts`` texts with the smallest hashes are
    joined and their first ``sample_letters`` symbols used, so the model's size depends
    on the number of languages only.  Rows without a text or language teach nothing,
    repeated rows count as often as they occur, and no rows give a model without languages.
    """
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("text"), "text")
    rows = labelled.select(F.col(language_col).alias("language"), F.left(text_col, F.lit(sample_letters)).alias("text"))
    chosen = (
        rows.dropna().withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= sample_texts)
        .orderBy("language", "rank").select("language", "text").collect()
    )
    samples: dict[str, str] = {}
    for language, text in chosen:
        samples[language] = samples.get(language, "") + " " + text.lower()
    alphabet = Alphabet.of(list(samples.values()))
    width = alphabet.symbols
    tables, roots, bits, size = [np.zeros(0, dtype=np.int64)], [], [], 0
    for text in samples.values():
        codes, _ = alphabet.spell(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32))
        codes = codes[(codes != GAP) | (np.concatenate(([UNKNOWN], codes[:-1])) != GAP)][:sample_letters]
        table = suffix_automaton(codes, width).astype(np.int64)
        tables.append(np.where(table < 0, -1, table * width + size).reshape(-1))
        roots.append(size)
        bits.append(np.log2(len(codes) + 1))
        size += table.size
    return LanguageModel(list(samples), alphabet, np.concatenate(tables).astype(np.int32),
                         np.array(roots, dtype=np.int64), np.array(bits))


def identify(documents: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """``id``, ``language`` and ``score`` of every row.

    The language whose sample needs the fewest bits of phrases to write down the
    whole text wins (ties: the first in order); ``score`` is how much fewer than the
    runner-up's, from 0 to 1.  Texts that are null or have no letter are
    ``UNDETERMINED`` with score 0, and so are all texts if the model knows no language.
    Repeated rows are answered alike; other columns are ignored.
    """

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            portion = np.cumsum([len(t) for t in texts]) // PORTION_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                names, score = np.full(high - low, UNDETERMINED, dtype=object), np.zeros(high - low)
                if model.languages:
                    phrases, letters = model.phrases(texts[low:high])
                    cost = np.sort(phrases * model.bits[:, None], axis=0)
                    best = np.array(model.languages, dtype=object)[(phrases * model.bits[:, None]).argmin(axis=0)]
                    names = np.where(letters > 0, best, UNDETERMINED)
                    if len(cost) > 1:
                        score = np.where(letters > 0, 1 - cost[0] / np.maximum(cost[1], 1e-9), 0.0)
                    else:
                        score = (letters > 0).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names, type=pa.string()), pa.array(score)],
                    ["id", "language", "score"],
                )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(guess, f"id {id_type}, language string, score double")
