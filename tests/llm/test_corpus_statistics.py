"""Collocations, source differences and close vectors against brute force over small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from growthlens.llm.close_vectors import close_vectors
from growthlens.llm.collocations import TILE, collocations, pair_counts
from growthlens.llm.divergence import source_divergence

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, held int, words string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Invented word soup with repeated phrases and odd rows: nulls, blanks, a long text, a row that comes twice."""
    r = random.Random(5)
    words = "Ash birch cedar DATE elm fir Äpfel größe x1 o'clock".split()
    phrases = ["north by NORTH west", "salt and pepper", "to be or not to be", "fir fir fir fir fir fir"]
    texts = [" ".join(r.choice(words + phrases) + r.choice(["", "", "", ",", ".\n", "\t", "!"]) for _ in range(r.randrange(60))) for _ in range(60)]
    texts += [None, "", " \t\n", "...", "one", "salt and pepper " * 400, "a.b;c\rsalt\x0band\x0cpepper", "\x00 \x1f zero"]
    langs, sources = ["en", "en", "en", "de", None, ""], ["web", "web", "books", None, "B", "é"]
    out = [(i, t, r.choice(langs), r.choice(sources), 1, "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[3], (None, "salt and pepper", "xx", "only", None, None, None)]


def expected_phrases(rows, least, longest, top):
    held, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            held.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in held.items() if len(p[1]) > 1 and a >= least}
    inner = {(lang, w[i:j], a) for (lang, w), a in often.items() for i in range(len(w)) for j in range(i + 1, len(w) + 1) if j - i < len(w)}
    found = defaultdict(list)
    for (lang, w), a in often.items():
        if (lang, w, a) not in inner:
            score, k = min((1000 * a * total[lang] // (held[lang, w[:k]] * held[lang, w[k:]]), k) for k in range(1, len(w)))
            found[lang].append((-score, -a, " ".join(w).encode(), held[lang, w[:k]], held[lang, w[k:]]))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
        for lang, every in found.items()
        for i, (score, a, p, left, right) in enumerate(sorted(every)[:top])
    )


@pytest.mark.parametrize("least,top,chunk", [(8, 2000, 500), (30, 5, 1 << 24)])
def test_collocations_match_brute_force(spark, rows, least, top, chunk):
    got = collocations(spark.createDataFrame(rows, DOCS), least=least, top=top, chunk=chunk)
    want = expected_phrases(rows, least, 5, top)
    assert want and sorted(map(tuple, got.collect())) == want


def test_pairs_are_counted_alike_in_crowded_and_sparse_tiles():
    draw = np.random.default_rng(1)
    crowded = draw.integers(0, 40, (2, 150_000)) + [[3 * TILE], [TILE]]
    pairs = np.concatenate([crowded, draw.integers(0, 2**31 - 1, (2, 500)), [[0], [0]]], axis=1)
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in pair_counts(*pairs)))}
    assert got == Counter(zip(*pairs.tolist()))


def expected_divergence(rows, least, top):
    documents, counts = Counter(), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        documents.update((lang or "", w) for w in set(words))
    out = []
    for lang in {g[0] for g in counts}:
        kept = [w for (other, w), n in documents.items() if other == lang and n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in groups if o != s]
            terms = [((p[s][w] - q[w]) ** 2 // q[w], w) for w in kept if groups[s][w] and p[s][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(3, 200), (2, 3), (1000, 200)])
def test_source_divergence_matches_brute_force(spark, rows, least, top):
    got = source_divergence(spark.createDataFrame(rows, DOCS), least_docs=least, top=top)
    assert sorted(map(tuple, got.collect())) == expected_divergence(rows, least, top)


def directions(draw, count, width):
    rows = draw.normal(size=(count, width))
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def expected_links(rows, cosine):
    usable = [(i, np.array(v) / max(map(abs, v))) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 24]
    ids, units = np.array([i for i, _ in usable]), np.stack([v / np.linalg.norm(v) for _, v in usable])
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    group = ids.copy()
    for _ in ids:
        group = np.where(linked, group, ids.max() + 1).min(axis=1, initial=ids.max() + 1).clip(max=group)
    found = {i: (int(n), int(g)) for i, n, g in zip(ids.tolist(), linked.sum(axis=1), group)}
    return sorted(((i, *found.get(i, (0, i)), found.get(i, (0, i))[1] == i) for i, *_ in rows), key=str)


@pytest.mark.parametrize("block", [4096, 9])
def test_close_vectors_match_all_pairs(spark, block):
    draw = np.random.default_rng(4)
    base = directions(draw, 40, 24)
    chain = [base[0] * np.cos(a) + (base[1] - base[1] @ base[0] * base[0]) * np.sin(a) for a in np.linspace(0, 1.2, 7)]
    near = base[2] + 0.02 * directions(draw, 30, 24)
    vectors = [v.tolist() for v in [*base, *chain, *near, 5 * base[3], 1e-200 * base[4]]] + [base[5].tolist()] * 12
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 5]
    rows = [(3 * i + 1, v, "clash", 7) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame([*rows, (None, vectors[0], "clash", 7)], "vec_id long, embedding array<double>, vector string, node int")
    got = sorted(map(tuple, close_vectors(table, cosine=0.9, block=block).collect()), key=str)
    want = expected_links(rows, 0.9)
    assert got == sorted([*want, (None, 0, None, True)], key=str)


def test_pairs_at_the_threshold_are_found(spark):
    draw = np.random.default_rng(6)
    one, other = directions(draw, 1000, 64), directions(draw, 1000, 64)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.sqrt((other**2).sum(axis=1, keepdims=True))
    rows = pd.DataFrame({"vec_id": range(2000), "embedding": np.concatenate([one, 0.901 * one + np.sqrt(1 - 0.901**2) * other]).tolist()})
    links = close_vectors(spark.createDataFrame(rows)).agg({"n_links": "sum"}).first()[0]
    assert links >= 0.98 * 2000


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert collocations(docs).count() == 0
    assert source_divergence(docs).count() == 0
    assert close_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
