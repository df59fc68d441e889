"""Packing, archives, benchmark search, quality, personal data, neighbours and token files."""

import base64
import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.llm import decontaminate, neighbours, packing, personal_data, quality, token_counts, warc
from growthlens.session import fresh_dir

TOKENIZER = packing.tokenizer_file()
ODD_TEXTS = [None, "", " ", "a  b", "a   b", "x \n y", "it's  'll", "\n\n b", "é  b", "tail  ", "\t \tq", "don't\n stop!!", "<|endoftext|> x"]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_token_stream_equals_the_tokenizer(text):
    stream = packing.TokenStream.at(TOKENIZER)
    want = stream.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert np.frombuffer(stream.ids(text or ""), "<u4").tolist() == want


def test_packing_places_every_token_once(spark):
    r = random.Random(1)
    texts = ODD_TEXTS + ["word " * r.randrange(1, 90) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), TOKENIZER, capacity=32).collect()
    stream, sequences, pieces = packing.TokenStream.at(TOKENIZER), defaultdict(list), defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.length))
        pieces[p.doc_id].append(p)
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 32
    for i, text, _ in rows:
        ids = np.frombuffer(stream.ids(text or ""), "<u4").tolist() + [0]
        own = sorted(pieces[i], key=lambda p: p.piece)
        assert [p.length for p in own] == ([len(ids) % 32] if len(ids) % 32 else []) + [32] * (len(ids) // 32)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{p.length}I", *ids[p.start : p.start + p.length]))
    assert len(sequences) <= 1.05 * sum(p.length for p in placed) / 32 + 1


def test_fillings_use_the_whole_histogram_and_waste_little():
    r = random.Random(2)
    histogram = {n: r.randrange(1, 4000) for n in r.sample(range(1, 513), 200)}
    plan, used = packing.plan_fillings(histogram, 512), Counter()
    for count, copies in plan:
        assert sum(n * c for n, c in copies.items()) <= 512
        used.update({n: c * count for n, c in copies.items()})
    assert used == histogram
    need = max(sum(n * c for n, c in histogram.items()) / 512, sum(c for n, c in histogram.items() if n > 256))
    assert sum(count for count, _ in plan) <= 1.01 * need + 1


def test_fillings_hold_when_every_length_is_rare():
    r = random.Random(4)
    histogram = Counter(r.randint(1, 512) for _ in range(10_000))
    plan = packing.plan_fillings(histogram, 512)
    used = sum((Counter({n: c * count for n, c in copies.items()}) for count, copies in plan), Counter())
    assert used == histogram
    assert all(sum(n * c for n, c in copies.items()) <= 512 for _, copies in plan)
    assert sum(count for count, _ in plan) <= 1.008 * sum(n * c for n, c in histogram.items()) / 512


def test_archives_round_trip(spark):
    rows = [(i, f"http://a.test/{i} x\r\ny", f"<p>page {i}</p>" * (i % 40)) for i in range(700)]
    rows += [(900, None, None), (901, "http://b.test", ""), (902, "u", "<p>page 3</p>" * 3), (903, "v", "é" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = fresh_dir(spark, "archive-test")
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    for i, _, html in rows:
        data, own = (html or "").encode(), first[html or ""]
        assert got[i].payload_bytes == len(data) and got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if own == i else ("revisit", own))
        assert own != i or bytes(got[i].payload) == data


def test_damaged_records_are_named():
    # Deliberately corrupted copies of a sound record.
    sound = warc.record_bytes(1, "http://a.test", b"hello", None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(sound)["problem"] is None
    assert warc.parse_record(sound.replace(b"hello", b"hallo"))["problem"] == "wrong payload digest"
    assert warc.parse_record(sound[:-6])["problem"] == "wrong Content-Length"
    assert warc.parse_record(b"nothing")["problem"] == "no WARC header"


def test_block_max_search_finds_all_above_the_threshold():
    r = random.Random(6)
    vocabulary = [f"w{i}" for i in range(120)]
    items = [(i, " ".join(r.choices(vocabulary, k=r.randrange(5, 30)))) for i in range(400)]
    spread = Counter(w for _, t in items for w in set(t.split()))
    index = decontaminate.ItemIndex(items, spread, len(items), 0.5)
    for _ in range(60):
        terms = sorted({index.term[w] for w in r.choices(vocabulary, k=40) if w in index.term})
        score = Counter()
        for t in terms:
            score.update(dict(zip(index.items[t], index.impacts[t])))
        assert {k for k, _ in index.search(terms)} == {k for k, s in score.items() if s >= 0.5}


def test_benchmark_items_are_found_wherever_they_stand(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    items = [(i, " ".join(word() for _ in range(20)) + "? " + " ".join(word() for _ in range(8)) + ".") for i in range(9)]
    filler = " ".join(word() for _ in range(300))
    docs = [(1, filler), (2, f"{filler} {items[4][1].upper()} {filler}"), (3, items[0][1]), (4, None), (5, ""), (6, items[1][1].split("?")[0]), (7, f"{items[2][1]} {items[3][1]}")]
    found = decontaminate.benchmark_matches(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"), spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"), shard_items=4
    )
    assert sorted((m.doc_id, m.item_id) for m in found.collect()) == [(2, 4), (3, 0), (7, 2), (7, 3)]


def test_quality_separates_held_out_rows(spark):
    r = random.Random(8)
    good = lambda: " ".join(r.choice(["river", "stone", "light", "field", "paper"]) + r.choice(["", "s", "ed"]) for _ in range(60)) + "."
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)] + [(9001, None, None), (9002, "", 1)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s.score <= 1 for s in scores.values())
    held = [(scores[i].predicted, q) for i, _, q in rows[:600] if scores[i].held_out]
    assert len(held) > 100 and np.mean([p == q for p, q in held]) > 0.97
    assert {s.score for s in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_all_documents_stay_without_labels(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(docs, labels).count() == 20


def test_isotonic_fit_is_monotone():
    x, y = np.arange(6.0), np.array([0.1, 0.4, 0.2, 0.2, 0.9, 0.8])
    assert np.allclose(quality.isotonic(x, y, np.ones(6))[1], [0.1, 0.8 / 3, 0.85])


def test_pattern_spans_equal_the_plain_expressions():
    # Made-up contact data and digit strings.
    texts = ["a.b@c.de, x@y@z.com +1 (736) 555-2678 10.0.0.256 1.2.3.4.5", "4111 1111 1111 1111 and 0000.1.2.3 @x.y +12-", "é 5500-0000-0000-0004x a@b.c-d@e.f +44 20 7946 0958", "9" * 6000 + " 1.2.3.4"]
    for text in texts:
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert personal_data.pattern_spans(text) == want


def test_random_field_finds_other_notations_and_leaves_clean_text(spark):
    # Made-up contact data.
    r = random.Random(3)
    phone = lambda: f"+1 ({r.randrange(200, 999)}) 555-{r.randrange(1000, 9999)}"
    known = [(i, f"call {phone()} or write to user{i}@mail.example.com today") for i in range(150)]
    new = [(500, "call (736) 555-2678 today"), (501, "plain words, section 2.3. and 12 apples"), (502, None), (503, "")]
    address = "jo.smith at physics-department.example-university.org"
    new.append((504, f"please write to {address} today"))
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(known + new, "doc_id long, text string")).collect()}
    assert got[500].spans == "phone:5:19" and got[500].n_phone == 0
    assert got[501].spans == got[502].spans == got[503].spans == ""
    assert got[504].spans == f"email:16:{16 + len(address)}"
    assert got[3].n_phone == got[3].n_email == 1


def test_regions_hold_the_longest_spans():
    # Made-up addresses.
    for address in ["a" * 40 + " at example.org", "jo at " + "b" * 50 + ".org", "jo(at)" + "c-" * 20 + "d.example.org"]:
        text = f"{'word ' * 30}{address}{' word' * 30}"
        assert any(a <= 150 and b >= 150 + len(address) for a, b in personal_data.regions(text)), address


def test_neighbours_reach_their_recall(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, count=5, block=500).collect()
    exact = vectors[::20].astype(float) @ vectors.astype(float).T
    exact[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = {20 * i: set(np.lexsort((np.arange(3000), -row))[:5].tolist()) for i, row in enumerate(exact.round(9))}
    got = defaultdict(set)
    for f in found:
        got[f.query_id].add(f.vec_id)
        assert abs(f.score - exact[f.query_id // 20, f.vec_id]) < 1e-9
    assert set(got) == set(true) and all(len(g) == 5 for g in got.values())
    assert np.mean([len(true[q] & got[q]) / 5 for q in true]) >= 0.9


def test_blocks_send_back_only_near_vectors(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(2000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    sent, top = [], neighbours._top
    monkeypatch.setattr(neighbours, "_top", lambda found, count: sent.append(found.count()) or top(found, count))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=5, sample=1000, block=50).collect()
    assert len(found) == 500 and sent[-1] < 100 * 5 * 4


def test_queries_are_dealt_over_all_parts(spark):
    dealt = spark.range(0, 20_000, 20).groupBy(neighbours.query_part(F.col("id"), 10).alias("part")).count().collect()
    assert len(dealt) == 10 and max(r["count"] for r in dealt) < 200


@pytest.mark.parametrize("block", [2, 6, 64, 1 << 20])
def test_token_files_are_cut_at_end_ids(spark, block):
    folder = fresh_dir(spark, "token-test")
    os.makedirs(folder)
    files = {"a": [5, 6, 9, 9, 7, 9, 1, 2], "b": [9], "c": [1, 2, 3], "d": [], "e": [4] * 50 + [9] + [3] * 20 + [9]}
    want = {"a": [2, 0, 1, 2], "b": [0], "c": [3], "e": [50, 20]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{folder}/{name}")
    listed = spark.createDataFrame([(f"file://{folder}/{n}", 2 * len(i)) for n, i in files.items()], "path string, length long")
    got = defaultdict(list)
    for r in token_counts.document_lengths(listed, 9, block_bytes=block).orderBy("path", "number").collect():
        assert r.number == len(got[r.path[-1]])
        got[r.path[-1]].append(r.tokens)
    assert got == want


def test_partitions_without_sums_return_no_rows(spark):
    from growthlens.llm.quality import _join_sums

    sums = spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0, 4.0])], "line int, sums array<double>").repartition(9, "line")
    joined = sums.mapInPandas(_join_sums, "line int, sums array<double>").collect()
    assert [tuple(r) for r in joined] == [(1, [4.0, 6.0])]
