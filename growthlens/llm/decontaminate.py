"""Finding benchmark items inside training documents.

The items form a BM25 inverted index, and every passage of every document is a
query against it.  An item's score is the share of its own BM25 weight that the
passage holds, so one threshold serves items of any length.  Block-max WAND skips
the items that cannot reach the threshold.  What is retrieved counts only if the
passage really repeats the item's wording, question and answer both.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table

WORD = re.compile(r"\w+")
SHINGLE = 5
K1, B = 1.2, 0.75
BLOCK = 64
COMMON = 0.5
MATCHES = "doc_id long, item_id long, first_word long, score double, overlap double, answer_overlap double"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def answer_of(text: str) -> str:
    """What follows the last question mark, or else the last sentence; nothing if there is only one sentence."""
    body = text.strip()
    cut = body.rfind("?", 0, -1) + 1 or max((m.end() for m in re.finditer(r"[.!]\s", body)), default=0)
    return body[cut:] if cut else ""


class ItemIndex:
    """Postings of the items with impacts as shares of each item's full score, in blocks with their maxima."""

    def __init__(self, items: list[tuple[int, str]], spread: dict[str, int], total: int, threshold: float):
        counted = [(i, text, Counter(words_of(text))) for i, text in items]
        counted = [x for x in counted if x[2]]
        self.ids = [i for i, _, _ in counted]
        self.shingles = [shingles(words_of(text)) for _, text, _ in counted]
        self.answers = [Counter(words_of(answer_of(text))) for _, text, _ in counted]
        self.longest = max((sum(c.values()) for _, _, c in counted), default=1)
        self.threshold = threshold
        mean = sum(sum(c.values()) for _, _, c in counted) / max(1, len(counted))
        postings = defaultdict(list)
        for k, (_, _, counts) in enumerate(counted):
            norm = K1 * (1 - B + B * sum(counts.values()) / mean)
            weight = {w: math.log(1 + (total - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in counts.items()}
            full = sum(weight.values())
            for word, value in weight.items():
                postings[word].append((k, value / full))
        self.term = {word: t for t, word in enumerate(postings)}
        self.items = [[k for k, _ in p] for p in postings.values()]
        self.impacts = [[v for _, v in p] for p in postings.values()]
        self.block_top = [[max(v[i : i + BLOCK]) for i in range(0, len(v), BLOCK)] for v in self.impacts]
        self.top = [max(v) for v in self.block_top]
        # The commonest words make up at most COMMON of the threshold in any item, so a passage that holds
        # the item must get the rest from the item's other words; only their postings are kept flat.
        common, weak = set(), np.zeros(len(counted))
        for t in sorted(range(len(self.items)), key=lambda t: -len(self.items[t])):
            if (weak[self.items[t]] + self.impacts[t] <= COMMON * threshold).all():
                common.add(t)
                weak[self.items[t]] += self.impacts[t]
        self.needed = threshold - weak - 1e-9
        telling = [() if t in common else zip(self.items[t], self.impacts[t]) for t in range(len(self.items))] + [()]
        flat = [list(p) for p in telling]
        self.length = np.array([len(p) for p in flat])
        self.begin = np.cumsum(self.length) - self.length
        self.flat_item = np.array([k for p in flat for k, _ in p], np.int64)
        self.flat_impact = np.array([v for p in flat for _, v in p])

    def promising(self, terms: np.ndarray) -> np.ndarray:
        """Passages, numbered by their first half, whose telling words leave some item within reach."""
        length = self.length[terms]
        if not length.any():
            return np.zeros(0, np.int64)
        ends = np.cumsum(length)
        posting = np.arange(ends[-1]) + np.repeat(self.begin[terms] - ends + length, length)
        half, item = np.repeat(np.arange(len(terms)) // self.longest, length), self.flat_item[posting]
        # Passages overlap by half, so that every item lies whole in at least one.
        key = np.concatenate([half, half[half > 0] - 1]) * len(self.ids) + np.concatenate([item, item[half > 0]])
        value = np.concatenate([self.flat_impact[posting], self.flat_impact[posting[half > 0]]])
        met, which = np.unique(key, return_inverse=True)
        return np.unique(met[np.bincount(which, value) >= self.needed[met % len(self.ids)]] // len(self.ids))

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """Positions and scores of all items at or above the threshold, by block-max WAND."""
        found, at = [], dict.fromkeys(terms, 0)

        def skip(upto: int, item: int) -> None:
            for _, t in heads[:upto]:
                at[t] = bisect_left(self.items[t], item, at[t])

        while True:
            heads = sorted((self.items[t][p], t) for t, p in at.items() if p < len(self.items[t]))
            bound = 0.0
            for n, (pivot, t) in enumerate(heads, 1):
                bound += self.top[t]
                if bound >= self.threshold:
                    break
            else:
                return found
            while n < len(heads) and heads[n][0] == pivot:
                n += 1
            blocks = [(t, bisect_left(self.items[t], pivot, at[t]) // BLOCK) for _, t in heads[:n]]
            if sum(self.block_top[t][b] for t, b in blocks if b < len(self.block_top[t])) < self.threshold:
                ends = [self.items[t][min((b + 1) * BLOCK, len(self.items[t])) - 1] + 1 for t, b in blocks if b < len(self.block_top[t])]
                skip(n, max(pivot + 1, min(ends + [heads[n][0]] if n < len(heads) else ends, default=pivot + 1)))
            elif heads[0][0] == pivot:
                score = sum(self.impacts[t][at[t]] for _, t in heads[:n])
                if score >= self.threshold:
                    found.append((pivot, score))
                skip(n, pivot + 1)
            else:
                skip(n, pivot)

    def matches(self, text: str | None, similarity: float):
        """Best verified passage of a text for each item: item id, first word, score and overlaps."""
        words = words_of(text)
        lookup, none = self.term.get, len(self.term)
        terms = np.array([lookup(w, none) for w in words], np.int64)
        best = {}
        for k in self.promising(terms):
            first = int(k) * self.longest
            inside = terms[first : first + 2 * self.longest]
            distinct = np.unique(inside[inside < none]).tolist()
            if sum(self.top[t] for t in distinct) < self.threshold:
                continue
            for item, score in self.search(distinct):
                passage = words[first : first + 2 * self.longest]
                held, answer = shingles(passage), self.answers[item]
                if len(self.shingles[item]) == 1:
                    (only,) = self.shingles[item]
                    held |= {tuple(passage[i : i + len(only)]) for i in range(len(passage))}
                overlap = len(self.shingles[item] & held) / len(self.shingles[item])
                told = (answer & Counter(passage)).total() / answer.total() if answer else 1.0
                if min(overlap, told) >= similarity and (overlap, score) > best.get(item, (0, 0, 0))[:2]:
                    best[item] = (overlap, score, first, told)
        return [(self.ids[k], first, score, overlap, told) for k, (overlap, score, first, told) in best.items()]


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.6,
    similarity: float = 0.8,
    shard_items: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id`` and how well they match.

    One row per document and item, with the word position of the best passage.
    ``overlap`` is the share of the item's five-word runs, and ``answer_overlap``
    that of its answer's words, found in the passage; both reach ``similarity``.
    Items are indexed ``shard_items`` at a time, so the index that each task holds
    stays bounded, while word frequencies always count all items.  Null or empty
    texts on either side match nothing; rows that repeat are each looked up.
    """
    said = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item_text")).where("item_text is not null")
    total = said.count()
    shards = max(1, math.ceil(total / shard_items))

    @F.udf("array<string>")
    def vocabulary(text):
        return sorted(set(words_of(text)))

    dealt = said.withColumn("shard", F.pmod(F.xxhash64("item_text"), F.lit(shards)))
    uses = dealt.select("shard", F.explode(vocabulary("item_text")).alias("word"))
    spread = uses.groupBy("word").agg(F.count("*").alias("items"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for shard in range(shards):
        own = [(r.item_id, r.item_text) for r in dealt.where(F.col("shard") == shard).collect()]
        known = spread if shards == 1 else spread.join(uses.where(F.col("shard") == shard), "word", "left_semi")
        index = ItemIndex(own, {r.word: r["items"] for r in known.collect()}, total, threshold)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def look(batches, shared=shared):
            index = shared.value
            for rows in batches:
                out = [(d, *m) for d, t in zip(rows["doc_id"], rows["text"]) for m in index.matches(t, similarity)]
                yield pd.DataFrame(out, columns=[c.split()[0] for c in MATCHES.split(", ")])

        part = texts.mapInPandas(look, MATCHES)
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that the stored documents repeat."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those that repeat a benchmark item; rows with a null id are kept."""
    hit = benchmark_matches(docs, items, **options).select(F.col("doc_id").alias("_hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["_hit_id"], "left_anti")
