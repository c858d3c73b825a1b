"""Conversation tries, token files and whitening, as the catalog reports give them, against brute force."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarity.llm import prefixes, queries, token_files, whitening
from rarity.llm.packing import load_encoder


def _trie(rows, head_of):
    """Nodes of the rebuilt conversations, from the sequences themselves."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            content = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            turns[conv].append(((turn is not None, turn or 0, role, content), (role, text)))
    own = {c: [t for _, t in sorted(x)] for c, x in turns.items()}
    whole = {c: tuple(own.get(head_of(c)[0], [])[:head_of(c)[1]] + own[c][head_of(c)[1]:]) for c in own}
    members = defaultdict(list)
    for c, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(whole[c]) == len(node))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _standard_head(conv):
    return conv - conv % 20, zlib.crc32(str(conv).encode()) % 4


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_conversation_trie_equals_brute_force(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert sorted(map(tuple, queries.conversation_trie(spark, folder).collect()), key=repr) == _trie(rows, _standard_head)


def test_trie_of_copies_long_conversations_and_odd_rows(spark):
    # Invented turns: copies, one conversation that spans many tasks, nulls, repeated rows and empty texts.
    rows = [(c, t, "user", f"turn {t % 3}") for c in (1, 2, 3, 40, 1000) for t in range(4)]
    rows += [(7, t, "user", "again and again") for t in range(300)] + [(8, t, "user", "again and again") for t in range(150)]
    rows += [(9, None, None, None), (9, 1, "user", ""), (9, 1, "user", ""), (None, 1, "user", "x"), (10, 1, "us", "erx")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "c long, t int, r string, x string, depth int")
    got = prefixes.prefix_trie(turns, "c", "t", "r", "x")
    assert sorted(map(tuple, got.collect()), key=repr) == _trie(rows, lambda c: (c, 0))
    splices = {1: (7, 5), 2: (99, 2), 3: (1, 9), 7: (8, 20), 8: (8, 1), 9: (10, 1), 10: (9, 3), 40: (1, 2), 1000: (1, 2)}
    table = spark.createDataFrame([(c, *s) for c, s in splices.items()], "conv long, base long, head long")
    got = prefixes.prefix_trie(turns, "c", "t", "r", "x", table)
    assert sorted(map(tuple, got.collect()), key=repr) == _trie(rows, splices.get)
    assert prefixes.prefix_trie(turns.limit(0), "c", "t", "r", "x").count() == 0


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    rows = [(c, t, "user", f"{c} {t}") for c in range(6) for t in range(3)]
    turns = spark.createDataFrame(rows, "c long, t int, r string, x string")
    good = prefixes.BASES[0]
    # Under the first bases all prefixes of one length have the same fingerprint.
    monkeypatch.setattr(prefixes, "BASES", [(1, 1), good])
    plain, same = prefixes.turn_prefixes, {"a": F.col("place"), "b": F.col("place")}
    monkeypatch.setattr(prefixes, "turn_prefixes", lambda *a: plain(*a).withColumns(same if a[-1] == (1, 1) else {}))
    assert sorted(map(tuple, prefixes.prefix_trie(turns, "c", "t", "r", "x").collect()), key=repr) == _trie(rows, lambda c: (c, 0))


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])  # an unlimited code would need 10 bits
    for limit, cost in ((16, None), (5, None), (4, 4)):
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and sum(2.0**-lengths) == 1
    import heapq
    heap, total = counts.tolist(), 0
    while len(heap) > 1:
        total += (pair := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, pair)
    assert (token_files.code_lengths(counts, 16) * counts).sum() == total
    assert token_files.code_lengths(np.array([3])).tolist() == [1] and len(token_files.code_lengths(np.zeros(0))) == 0
    assert token_files.code_lengths(np.ones(70_000)).max() == 17


def test_codes_of_all_sizes_round_trip():
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.geometric(0.02, 30_000) * rng.integers(1, 400, 30_000), 65_000).astype("<u4")
    used, seen = np.unique(ids, return_counts=True)
    book = token_files.Codebook(used.astype(np.int64), token_files.code_lengths(seen))
    ends = np.array([1, 129, 257, 12_000, 30_000])
    code, sizes, blocks = book.encode(ids, ends)
    at = 0
    for start, end, size, block in zip([0, *ends], ends, sizes, blocks):
        steps = np.concatenate(([0], np.frombuffer(block, "<u4").astype(np.int64))).cumsum()
        counts = np.minimum(end - start - np.arange(len(steps)) * token_files.BLOCK, token_files.BLOCK)
        assert (book.decode(code[at:at + size], steps, counts) == ids[start:end]).all()
        at += size


def test_token_files_give_back_every_document(spark, tmp_path):
    tokenizer = queries.tokenizer_file("byte_bpe_50k.json")
    texts = {3: "one two", 1: None, 2: "", 9: "long " * 30_000, 7: "日本語 é\n\n  x", 8: "!!!", 5: "one two"}
    rows = [(i, t, 0, "x") for i, t in texts.items()] + [(5, "one two", 0, "x")]
    documents = spark.createDataFrame(rows, "doc long, text string, n_tokens int, code string")
    path = str(tmp_path / "files")
    token_files.write_tokens(documents, "doc", "text", tokenizer, 0, path)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == [1, 2, 3, 5, 5, 7, 8, 9]
    encode, start = load_encoder(tokenizer), 0
    for r in got:
        ids = [*encode(texts[r.id] or ""), 0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_tokens(documents.limit(0), "doc", "text", tokenizer, 0, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_stored_tokens_of_odd_documents(spark, data_root):
    from tokenizers import Tokenizer

    folder = os.path.join(data_root, "odd")
    tokenizer = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json"))
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = queries.stored_tokens(spark, folder).collect()
    by_id = {}
    for row in found:
        by_id.setdefault(row[0], set()).add(row[2:])
    assert len(got) == len(found) and all((r.n_tokens, r.ids_crc32) in by_id[r.doc_id] for r in got)
    ordered = sorted(got, key=lambda r: r.start)
    assert [r.doc_id for r in ordered] == [r[0] for r in found]
    assert [r.start for r in ordered] == [0, *np.cumsum([r.n_tokens for r in ordered])[:-1]]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whitened_vectors_equal_a_full_decomposition(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    good = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(np.array([v for _, v in good]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    expected = centred @ directions / np.sqrt(variances)
    got = queries.whitened_vectors(spark, folder).collect()
    assert len(got) == 8 * n
    values = {(r.vec_id, r.component): r for r in got}
    first = np.array([[values[i, c].whitened for c in range(1, 9)] for i, _ in good])
    signs = np.sign((first * expected).sum(axis=0))
    ids = [i for i, _ in good]
    once = [ids.count(i) == 1 for i in ids]
    assert np.abs(first * signs - expected)[once].max() < 1e-8
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert all(values[i, 1].deviation == d for (i, _), d, one in zip(good, deviation.tolist(), once) if one)
    row = values[ids[0], 3]
    assert row.n == n and abs(row.explained / (variances[2] / centred.var(axis=0).sum()) - 1) < 1e-9
    assert row.identity_error < 1e-9


def test_components_of_flat_and_empty_data(spark):
    rng = np.random.default_rng(3)
    # Sixty dimensions, but the rows vary in three directions only.
    x = rng.integers(-50, 50, (200, 3)) @ rng.integers(-9, 9, (3, 60))
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, x array<long>")
    found = whitening.fit_components(vectors, 60, 8)
    values = np.array([r.whitened for r in whitening.whitened(vectors, found).collect()])
    assert values.shape == (200, 3) and np.abs(values.T @ values / 200 - np.eye(3)).max() < 1e-9
    assert found.identity_error < 1e-9 and abs(found.variances.sum() / found.total - 1) < 1e-9
    same = vectors.where("id = 0").unionByName(vectors.where("id = 0"))
    assert len(whitening.fit_components(same, 60, 8).variances) == 0
    assert whitening.fit_components(vectors.limit(0), 60, 8).rows == 0
