"""Text operators against brute-force versions, on small rows with odd cases."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarity.llm import backoff, exact_dedup, jaccard, languages, packing, pieces, privacy, resampling, sharding

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def _text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _documents(spark):
    """Copies, near copies, blank, null, repeated and very long rows, and columns that clash with the operators' own."""
    base = _text(1, 120).split()
    edited = " ".join([*base[:60], "changed", *base[61:]])
    rows = [(1, " ".join(base)), (2, "  ".join(base)), (3, edited), (4, _text(2, 90)), (5, None), (6, ""), (7, " \n"),
            (8, "one"), (9, "One"), (10, _text(3, 20_000)), (11, _text(4, 40)), (11, _text(4, 40)), (None, _text(4, 40))]
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, id int, digest string")


def _shingles(text, k):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def test_exact_dedup_keeps_the_smallest_id_and_remembers_batches(spark):
    documents = _documents(spark)
    index = exact_dedup.DigestIndex(spark, "seen_texts", 4)
    index.drop()
    rows = documents.collect()
    plain = [re.sub("[\x20\x09-\x0D]+", " ", r.text or "") for r in rows]
    smallest = {}
    for r, text in zip(rows, plain):
        smallest[text] = min(smallest.get(text, math.inf), math.inf if r.doc_id is None else r.doc_id)
    sizes = Counter(plain)
    expected = sorted((r.doc_id or 0, smallest[t], sizes[t], hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, plain))
    for _ in range(2):  # a second run of the same batch changes nothing
        got = index.add(documents, "doc_id", "text").collect()
        assert sorted((r.id or 0, r.keep_id, r.group_size, r.digest) for r in got) == expected
    assert spark.table("seen_texts").count() == len(smallest)
    later = spark.createDataFrame([(50, "one"), (51, "new")], "doc_id long, text string")
    assert {r.doc_id for r in exact_dedup.keep_unique(later, index, "doc_id", "text").collect()} == {51}
    index.drop()
    kept = exact_dedup.keep_unique(documents, index, "doc_id", "text")
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 7, 8, 9, 10, 11]
    index.drop()


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_jaccard_groups_equal_brute_force(spark, words, percent):
    rng = np.random.default_rng(words)
    rows = [(r.doc_id, r.text) for r in _documents(spark).collect() if r.doc_id not in (None, 11)]
    for i in range(100, 190):
        text = _text(i // 9, int(rng.integers(1, 60)) if i % 2 else 50).split()
        for _ in range(int(rng.integers(0, 4))):
            text[int(rng.integers(len(text)))] = f"new{i}"
        rows.append((i, " ".join(text)))
    sets = {i: _shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = jaccard.similar_groups(spark.createDataFrame(rows, "d long, t string"), "d", "t", words, percent).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_meeting_key(percent):
    rng = np.random.default_rng(percent)
    linked = 0
    for largest in [8, 30, 300] * 150:
        a = rng.integers(0, 2**63, rng.integers(1, largest + 1), dtype=np.uint64)
        changed = rng.random(len(a)) < rng.random() / 5
        b = np.where(changed, rng.integers(0, 2**63, len(a), dtype=np.uint64), a)[: len(a) - rng.integers(0, 2)]
        shared, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if not len(b) or 100 * shared < percent * union:
            continue
        linked += 1
        keys, counts = jaccard.meeting_keys(np.concatenate((a, b)), np.array([len(a), len(b)]), percent)
        assert np.isin(keys[: counts[0]], keys[counts[0]:]).any()
    assert linked > 100


def test_signature_tree_keeps_every_linked_pair():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate((base[: 60 - i % 9], rng.integers(0, 2**63, i % 40, dtype=np.uint64)))) for i in range(300)]
    got = jaccard.link_sets(np.concatenate(sets), np.array([len(s) for s in sets]), 80)
    label = np.arange(300)
    for i in range(300):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                label[label == max(label[i], label[j])] = min(label[i], label[j])
    assert len(set(zip(got, label))) == len(set(label)) == len(set(got))


def test_personal_data_in_odd_texts(spark):
    # Made-up personal data: reserved domains, documentation numbers and a test card number.
    rows = ["a@b.example, 192.0.2.1 4111 1111 1111 1111 or +1 (456) 555-2186", "x" * 50_000, "1 " * 40_000, "1" * 50_000, None, "",
            "é 日本 a@b.example", "300.1.1.1", "4111 1111 1111 1112"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string")
    spans = privacy.personal_data(F.col("text"))
    got = {r.i: (r.s, r.t) for r in found.select("i", privacy.listed(spans).alias("s"), privacy.redacted(F.col("text"), spans).alias("t")).collect()}
    assert got[0][1] == "[EMAIL], [IP] 4111 1111 1111 1111 or [PHONE]" or got[0][1].count("[") == 4
    assert got[6] == ("email:5:16", "é 日本 [EMAIL]") and got[4] == ("", None)
    assert all(got[i] == ("", rows[i]) for i in (1, 2, 3, 5, 7, 8))


def test_a_word_that_only_occurs_with_an_entity_is_redacted(spark):
    rows = [f"{_text(i, 12)} Quillon jo@mail.example {_text(i + 50, 12)}" for i in range(6)] + [_text(i, 30) for i in range(100, 180)]
    rows += ["met Quillon today", None]
    found = privacy.with_spans(spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string"), "text")
    got = {r.i: r.s for r in found.select("i", privacy.listed(F.col("spans")).alias("s")).collect()}
    assert got[86] == "term:4:11" and got[87] == "" and got[100 - 94] == ""
    assert all("email" in got[i] and "term" in got[i] for i in range(6))


def test_names_far_from_a_value_of_one_text_are_redacted(spark):
    # Made-up names, addresses and numbers.
    rows = [f"Quillon {_text(1, 40)} jo@mail.example", f"+1 (456) 555-2186 {_text(2, 40)}\nVantress", f"{_text(3, 40)} Quorrel"]
    rows += [rows[0]] * 2 + [_text(i, 40) for i in range(100, 180)]
    found = privacy.with_spans(spark.createDataFrame(list(enumerate(rows)), "i int, text string"), "text")
    got = {r.i: r.t for r in found.select("i", privacy.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert got[0] == got[3] == got[4] == f"[TERM] {_text(1, 40)} [EMAIL]" and got[1] == f"[PHONE] {_text(2, 40)}\n[TERM]"
    assert all(got[i] == rows[i] for i in (2, *range(5, len(rows))))


def test_packing_places_every_token_once(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    documents = _documents(spark).where("doc_id <> 11").union(spark.createDataFrame([(20, "a<|endoftext|>b é\n\n x", 0, "")]))
    got = packing.pack_documents(documents, "doc_id", "text", spec, 1, 256).toPandas()
    for row in documents.collect():
        parts = got[got.id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(parts.ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert parts.start.tolist() == [0, *parts.length.cumsum()[:-1]] and (parts.doc_tokens == len(ids)).all()
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 256


def test_backoff_chances_add_up_to_one(spark):
    rows = spark.createDataFrame([(1, "a b a c a b b d"), (2, "a b c d e f a b"), (3, None)], "i long, t string")
    model = backoff.train(rows, "i", "t")
    words = {r.word: r.p for r in model.table("words").collect()}
    pairs = {}
    for r in model.table("pairs").collect():
        pairs.setdefault(r.context, {})[r.word] = r.p
    for r in model.table("contexts").collect():
        unseen = sum(p for w, p in words.items() if w not in pairs[r.context]) + model.unknown
        assert math.isclose(sum(pairs[r.context].values()) + r.weight * unseen, 1)
    scores = {r.id: r for r in backoff.score(rows, "i", "t", model).collect()}
    assert scores[3].n_tokens == 1 and scores[1].n_tokens == 9 and scores[1].score > scores[1].base_score


def test_backoff_takes_little_room_and_scores_all_words_alike(spark, monkeypatch):
    """Stored counts take a few bytes a word, and scores do not depend on which words have short keys."""
    monkeypatch.setattr(backoff, "BLOCK_CHARS", 100_000)
    rng = np.random.default_rng(12)
    rows = [(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 500) % 100_000)) for i in range(300)] + [(None, "w1 w2 new"), (7, "W1 w1")]
    documents = spark.createDataFrame(rows, "i long, t string")
    fitted = documents.where("i % 7 > 0")
    model = backoff.train(fitted, "i", "t")
    assert sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(model.folder) for f in files) < 8 * model.tokens
    scores = {r.id: r for r in backoff.score(documents, "i", "t", model).collect()}
    monkeypatch.setattr(backoff, "COMMON", 2)
    other = {r.id: r for r in backoff.score(documents, "i", "t", backoff.train(fitted, "i", "t")).collect()}
    assert len(scores) == 301 and scores.keys() == other.keys()
    for key, row in scores.items():
        assert np.allclose(row[1:], other[key][1:], rtol=1e-9)

    # The same by counting word by word.
    texts = {}
    for i, text in rows:
        texts.setdefault(i, []).append([*text.lower().split(), None])
    seen = Counter(w for i, parts in texts.items() if i is not None and i % 7 for part in parts for w in part)
    assert model.tokens == seen.total() and model.types == len(seen)
    for i, parts in texts.items():
        words = [w for part in parts for w in part]
        base = sum(math.log10((seen[w] + 1) / (model.tokens + model.types + 1)) for w in words)
        assert (scores[i].n_tokens, scores[i].n_known) == (len(words), sum(w in seen for w in words))
        assert math.isclose(scores[i].base_score, base, rel_tol=1e-9)


def test_suffix_automaton_reads_exactly_the_substrings():
    text = np.random.default_rng(3).integers(0, 3, 40)
    table = languages.suffix_automaton(text, 3)
    inside = {tuple(text[i:j]) for i in range(40) for j in range(i, 41)}
    for word in np.ndindex(3, 3, 3, 3, 3):
        state = 0
        for symbol in word:
            state = table[state, symbol] if state >= 0 else -1
        assert (state >= 0) == (word in inside)


def test_languages_of_held_out_and_odd_texts(spark):
    # Two invented languages with different syllables.
    def invented(syllables, seed):
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(syllables, 3)) for _ in range(40))

    kinds = {"aa": ["ka", "to", "mi"], "bb": ["ere", "lun", "sti"]}
    labelled = spark.createDataFrame([(invented(s, i), k) for k, s in kinds.items() for i in range(20)] + [(None, "aa"), ("x", None)], "t string, l string")
    model = languages.learn_languages(labelled, "t", "l")
    rows = [(i, invented(kinds["bb" if i % 2 else "aa"], 100 + i)) for i in range(20)] + [(20, None), (21, "12 !"), (22, "")]
    got = {r.id: r for r in languages.identify(spark.createDataFrame(rows, "i long, t string"), "i", "t", model).collect()}
    assert all(got[i].language == ("bb" if i % 2 else "aa") and 0 < got[i].score <= 1 for i in range(20))
    assert all(got[i].language == "und" and got[i].score == 0 for i in (20, 21, 22))


def test_languages_with_thousands_of_letters(spark):
    # Made-up texts: random letters of two large scripts.
    def invented(first, seed):
        return "".join(map(chr, first + np.random.default_rng(seed).zipf(1.3, 300) % 3000))

    scripts = {"han": 0x4E00, "hangul": 0xAC00}
    labelled = spark.createDataFrame([(invented(s, i), k) for k, s in scripts.items() for i in range(20)], "t string, l string")
    model = languages.learn_languages(labelled, "t", "l")
    rows = [(100 * (k == "han") + i, invented(s, 50 + i)) for k, s in scripts.items() for i in range(10)]
    got = languages.identify(spark.createDataFrame(rows, "i long, t string"), "i", "t", model).collect()
    assert len(got) == 20 and all(r.language == ("han" if r.id >= 100 else "hangul") for r in got)


def test_sampled_pieces_decode_to_the_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = _documents(spark).union(spark.createDataFrame([(30, " two  spaces\t▁ é日本 \U0001f600\n", 0, "")]))
    encoded = pieces.encode_sampled(documents.withColumn("source", F.col("text")), "doc_id", "text", model, 7)
    rows = encoded.select("doc_id", "source", "pieces", pieces.decoded(F.col("pieces"), model).alias("back")).collect()
    assert all(r.back == (r.source or "") for r in rows)
    again = pieces.encode_sampled(documents.repartition(5), "doc_id", "text", model, 7).collect()
    assert sorted((r.doc_id or 0, r.pieces) for r in again) == sorted((r.doc_id or 0, r.pieces) for r in rows)


def test_pieces_cross_any_place_of_a_long_stretch():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = pieces.PieceTable(file.read())
    stretch = b"internationalisation" * 100
    ids, counts = pieces.sample_pieces([stretch] * 40, np.arange(40, dtype=np.uint64), table)
    ends = [set(np.cumsum(table.lengths[part]).tolist()) for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert all(max(e) == len(stretch) + 1 for e in ends)
    assert not set.intersection(*ends) & set(range(40, len(stretch), 40))
    ids, _ = pieces.sample_pieces([("日本" * 500).encode()], np.zeros(1, dtype=np.uint64), table)
    assert not np.isin(ids, list(table.byte_of.values())).any()


def test_resampling_prefers_texts_like_the_target(spark):
    good = [(i, _text(i, 60)) for i in range(60)]
    junk = [(100 + i, " ".join(w.upper() + "!!" for w in _text(i, 60).split())) for i in range(30)]
    documents = spark.createDataFrame([*good, *junk, (200, None), (201, "")], "i long, t string")
    ratio = resampling.fit_ratio(documents, documents.where("i < 40"), "i", "t")
    scored = resampling.with_priority(documents, "i", "t", ratio, 1)
    cut = resampling.priority_cut(scored.select("log_weight", "priority"), sample_size=60)
    assert {r.i for r in scored.where(F.col("priority") >= cut).collect()} == set(range(60))
    assert resampling.priority_cut(scored.where("i < 0").select("log_weight", "priority")) == math.inf


@pytest.mark.parametrize("n", [1, 2, 5, 97, 1000])
def test_permutation_is_one_to_one_and_undone_by_its_inverse(spark, n):
    there = sharding.permuted(F.col("id"), n, 3)
    rows = spark.range(n).select("id", there.alias("p")).select("id", "p", sharding.permuted(F.col("p"), n, 3, inverse=True).alias("back"))
    got = rows.collect()
    assert sorted(r.p for r in got) == list(range(n)) and all(r.back == r.id for r in got)


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = _documents(spark).select("doc_id", F.length("text").alias("size"))
    got = sharding.shard_rows(rows, "doc_id", 4, 1).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert sum(map(len, slots.values())) == rows.count() and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(rows.limit(0), "doc_id", 4).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "i long, t string")
    assert jaccard.similar_groups(none, "i", "t").count() == 0
    assert privacy.with_spans(none, "t").count() == 0
    index = exact_dedup.DigestIndex(spark, "no_texts", 2)
    assert index.add(none, "i", "t").count() == 0
    index.drop()
    assert backoff.score(none, "i", "t", backoff.train(none, "i", "t")).count() == 0
    assert languages.identify(none, "i", "t", languages.learn_languages(none, "t", "t")).count() == 0


def test_target_texts_do_not_speak_for_themselves(spark):
    """Texts of one kind weigh the same, whether or not the target model was fitted on them."""
    good = [" ".join(np.random.default_rng(i).choice(WORDS[:9], 80)) + f" rare{i} odd{i}" for i in range(200)]
    bad = [" ".join(np.random.default_rng(i).choice(WORDS[9:], 80)) for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "i long, t string")
    ratio = resampling.fit_ratio(rows, rows.where("i < 100"), "i", "t")
    weights = np.array([r.log_weight for r in resampling.with_priority(rows, "i", "t", ratio, 1).orderBy("i").collect()])
    fitted, unseen, other = np.median(weights[:100]), np.median(weights[100:200]), np.median(weights[200:])
    assert abs(fitted - unseen) < 0.05 * (unseen - other)


def test_common_phrases_do_not_tie_unrelated_texts(spark):
    """Texts that share a few stock phrases, but are not similar, are not brought together to be compared."""
    rng = np.random.default_rng(8)
    phrases = [_text(i, 12) for i in range(10)]
    rows = [(i, " ".join([phrases[i % 10], *(f"w{n}" for n in rng.integers(0, 10**9, 40)), phrases[i * 7 % 9]])) for i in range(400)]
    rows.append((400, rows[0][1] + " more"))
    met = jaccard.meetings(spark.createDataFrame(rows, "id long, text string"), 5, 80, 24_000).collect()
    texts_of = Counter(r.key for r in met)
    assert {r.id for r in met if texts_of[r.key] > 1 or r.first is not None} | {r.first for r in met} - {None} == {0, 400}
