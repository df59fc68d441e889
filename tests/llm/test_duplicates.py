"""Duplicate documents, lines and passages against brute force over small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from growthlens.llm import components, passages, simhash
from growthlens.llm.components import connected_components

WORDS = "red green blue house river stone cloud paper light night road tree bird field door glass".split()
SCHEMA = "doc_id long, text string, print string"


def sentence(random_, count):
    return " ".join(random_.choice(WORDS) + str(random_.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    base = [sentence(r, 60) for _ in range(12)]
    edited = [" ".join([*b.split()[:59], "changed"]) for b in base[:6]]
    shared = sentence(r, 30)
    texts = base + base[:3] + edited + [f"{sentence(r, 9)} {shared} {sentence(r, 7)}" for _ in range(6)]
    odd = [None, "", " \n ", "one", "one", "a" * 400, "é" * 130 + shared, f"{shared}\n{shared}", base[0] + "\n" + base[1] + "!"]
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts + odd)]


def test_components_match_union_find(spark):
    r = random.Random(1)
    pairs = [(r.randrange(80), r.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(30)] + [(5, 5)]
    root = {x: x for p in pairs for x in p}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "left long, right long")).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}


def test_covering_masks_miss_any_positions():
    masks = simhash.covering_masks(4)
    r = random.Random(2)
    for _ in range(2000):
        flips = sum(1 << b for b in r.sample(range(64), 4))
        assert any(m & flips == 0 for m in masks)


def test_near_duplicates_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: simhash.fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    assert len(set(group.values())) < len(group)


def test_no_table_of_documents_passes_through_the_driver(spark, rows, monkeypatch):
    plans, checkpointed = [], components.checkpointed

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return checkpointed(df)

    monkeypatch.setattr(components, "checkpointed", noted)
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    plans.append(left._jdf.queryExecution().toString())
    assert len(plans) > 2
    assert not any("Broadcast" in plan for plan in plans)


def test_split_buckets_lose_no_link(spark):
    r = random.Random(5)
    center = r.getrandbits(63)
    prints = list({center ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for _ in range(60)})
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4, block=8)
    roots = {r.node: r.root for r in connected_components(found).collect()}
    assert {roots.get(p, p) for p in prints} == {min(prints)}


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([*rows, (None, rows[0][1], "")], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(groups)
    assert kept.where("doc_id is null").count() == 1


def cut(rows):
    """Bytes left by checking every string of every text in order."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - passages.LENGTH + 1):
            string = data[i : i + passages.LENGTH]
            gone[i : i + passages.LENGTH] |= string in seen
            seen.add(string)
        out[doc_id] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return out


@pytest.mark.parametrize(("group", "part"), [(2000, 1 << 18), (2, 150)])
def test_repeated_passages_match_brute_force(spark, rows, monkeypatch, group, part):
    # Small limits make texts be parsed in parts and groups be dealt out by content.
    if group == 2:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(passages, "PART", part)
    try:
        got = {r.doc_id: r for r in passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = cut(rows)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.kept_sha256 == hashlib.sha256(want[i]).hexdigest() for i, r in got.items())
    assert sum(r.n_removed for r in got.values()) > 1000


def test_oversized_trigger_groups_are_dealt_out(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(passages, "GROUP", 3)
    data = b"".join(bytes([i]) * 20 for i in range(8))
    phrases = pd.DataFrame({"key_a": [7] * 6, "doc_id": range(6), "place": [10 << 24 | 5] * 6, "content": [data[:104]] * 6})
    rows = pd.concat(passages._compare(iter([phrases[:2], phrases[2:]])))
    assert (rows["key_b"] != 0).sum() == 5 and len(rows) == 30
