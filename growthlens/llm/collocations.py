"""Collocations: phrases of several words that occur together far more often than apart.

Phrases grow by one word at a time.  Each is known by a number, and so is each word,
the frequent ones first; a phrase of one more word is then a pair of numbers.  Pairs
are counted in square tiles: a crowded tile directly by address, the others as sorted
coordinates.  The frequent pairs are ranked and numbered in turn, and the next round
counts them with the word that follows.

The text is read once.  It is cut into chunks, each with a list of its own words, so
no task ever holds the words or phrases of the whole corpus: it gets those of its chunk.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table, staged

TILE = 1 << 10
CROWDED = TILE * TILE // 16
ENDS_PIECE = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
COUNTED = "chunk long, lang string, first long, second long, held long, words binary, last binary"
COUNTED_NAMES = [column.split()[0] for column in COUNTED.split(", ")]


def _words(text: str) -> list[bytes]:
    """Words in lower case (A to Z only), with a full stop between pieces."""
    return text.encode("utf-8", "surrogatepass").lower().translate(ENDS_PIECE).replace(b".", b" . ").split()


class _Chunk:
    """Texts of one language as numbers of the chunk's own words; -1 stands between pieces."""

    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.parts, self.size = [], 0
        self.end = self.numbers[b"."]

    def add(self, text: str) -> None:
        words = _words(text)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.parts.append(np.array([self.end], np.int32))
        self.size += len(text)

    def rows(self, number: int, lang: str) -> pd.DataFrame:
        sequence = np.concatenate(self.parts) - 1
        held = np.bincount(sequence[sequence >= 0], minlength=len(self.numbers) - 1)
        words = [w.decode("utf-8", "surrogatepass") for w in self.numbers][1:]
        listed = pd.DataFrame({"word": words, "second": range(len(words)), "held": held})
        whole = pd.DataFrame({"words": [sequence.tobytes()]})
        return pd.concat([listed, whole]).assign(chunk=number, lang=lang).astype({"lang": object, "word": object})[["chunk", "lang", "word", "second", "held", "words"]]


def _chunks(size: int):
    def read(batches):
        first, made, open_chunks = TaskContext.get().partitionId() << 32, 0, {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                chunk = open_chunks.setdefault(lang, _Chunk())
                chunk.add(text)
                if chunk.size >= size:
                    yield open_chunks.pop(lang).rows(first + made, lang)
                    made += 1
        for lang, chunk in open_chunks.items():
            yield chunk.rows(first + made, lang)
            made += 1

    return read


def pair_counts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of numbers below 2 ** 31, and how often each occurs."""
    tile = first // TILE << 32 | second // TILE
    order = np.argsort(tile, kind="stable")
    tile, first, second = tile[order], first[order], second[order]
    tiles, begin, sizes = np.unique(tile, return_index=True, return_counts=True)
    found, sparse = [], np.ones(len(tile), bool)
    for t, a, n in zip(*(x[sizes >= CROWDED].tolist() for x in (tiles, begin, sizes))):
        held = np.bincount(first[a : a + n] % TILE * TILE + second[a : a + n] % TILE)
        at = np.flatnonzero(held)
        found.append(((t >> 32) * TILE + at // TILE, (t & 0xFFFFFFFF) * TILE + at % TILE, held[at]))
        sparse[a : a + n] = False
    pairs, held = np.unique(first[sparse] << 32 | second[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, held))
    return tuple(np.concatenate(x) for x in zip(*found))


def _longer(size: int):
    """Number the frequent phrases of ``size`` words in a chunk and count each with the word behind it."""

    def count(key, sequences: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(sequences) or not len(known):
            return pd.DataFrame(columns=COUNTED_NAMES, dtype=object)
        words = np.frombuffer(sequences["words"][0], np.int32).astype(np.int64)
        shorter = np.zeros_like(words) if size == 1 else np.frombuffer(sequences["last"][0], np.int32).astype(np.int64)
        newest = np.append(words, np.full(size, -1))[size - 1 :][: len(words)]
        pair = np.where((shorter >= 0) & (newest >= 0), shorter << 32 | newest, -1)
        listed = known["first"].to_numpy(np.int64) << 32 | known["second"].to_numpy(np.int64)
        order = np.argsort(listed)
        place = np.minimum(np.searchsorted(listed[order], pair), len(listed) - 1)
        last = np.where(listed[order][place] == pair, known["id"].to_numpy(np.int64)[order][place], -1)
        words = last if size == 1 else words
        after = np.append(words, np.full(size, -1))[size:]
        at = np.flatnonzero((last >= 0) & (after >= 0))
        first, second, held = pair_counts(last[at], after[at])
        # Only phrases that can still grow stay, each with the word behind it, and -1 after every stretch.
        use = np.zeros(len(words) + size + 1, bool)
        for i in range(size + 1):
            use[at + i] = True
        use = use[: len(words)]
        stay = use | np.append(False, use[:-1])
        growing = np.full(len(words), -1)
        growing[at] = last[at]
        left = {"words": np.where(use, words, -1)[stay], "last": growing[stay]}
        left = {name: [numbers.astype(np.int32).tobytes()] for name, numbers in left.items()}
        rows = pd.concat([pd.DataFrame({"first": first, "second": second, "held": held}), pd.DataFrame(left)])
        return rows.assign(chunk=key[0], lang=sequences["lang"][0]).astype({"lang": object})[COUNTED_NAMES]

    return count


def ranked(items: DataFrame, *order: Column | str) -> DataFrame:
    """``items`` with an ``id`` from 0 on in the given order, sorted by all tasks together."""
    rows = staged(items.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    placed = rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn("id", F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_place", "_start")


def frequent_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, chunk: int = 1 << 22, text_col: str = "text", lang_col: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and the words of each language.

    The first table has ``lang``, ``words`` (array) and ``held``, overlapping occurrences
    included; the second ``lang`` and ``n``.  ``chunk`` is how many characters one task
    works on at a time; a longer text is a chunk of its own.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = "chunk long, lang string, word string, second long, held long, words binary"
    table = staged(texts.mapInPandas(_chunks(chunk), schema), "word-chunks")
    listed = table.where("word is not null")
    total = listed.groupBy("lang").agg(F.sum("held").alias("n"))
    counted = listed.groupBy("lang", "word").agg(F.sum("held").alias("held"))
    often = ranked(counted.where(F.col("held") >= least), F.desc("held"), "lang", "word")
    known = listed.join(often.select("lang", "word", "id"), ["lang", "word"]).select(F.col("chunk").alias("of"), F.lit(0).alias("first"), "second", "id")
    single = often.select("id", "lang", F.array("word").alias("words"), "held")
    found = [single]
    for size in range(1, longest):
        sequences = table.where("words is not null").select("chunk", "lang", "words", *(["last"] if size > 1 else []))
        grown = sequences.groupBy("chunk").cogroup(known.groupBy("of")).applyInPandas(_longer(size), COUNTED)
        table = staged(grown, "phrase-chunks")
        pairs = table.where("words is null")
        sums = pairs.groupBy("lang", "first", "second").agg(F.sum("held").alias("held")).where(F.col("held") >= least)
        often = ranked(sums, F.desc("held"), "first", "second")
        known = pairs.join(often.select("first", "second", "id"), ["first", "second"]).select(F.col("chunk").alias("of"), "first", "second", "id")
        begin = found[-1].select(F.col("id").alias("first"), F.col("words").alias("begin"))
        end = single.select(F.col("id").alias("second"), F.col("words").alias("end"))
        spelled = often.join(begin, "first").join(end, "second").select("id", "lang", F.concat("begin", "end").alias("words"), "held")
        found.append(staged(spelled, "phrases"))
    every = found[0]
    for phrases in found[1:]:
        every = every.union(phrases)
    return every.drop("id"), total


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, chunk: int = 1 << 22, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are split at blanks and tabs, in lower case (A to Z), and phrases end at
    punctuation and line ends.  A phrase of 2 to ``longest`` words with ``a >= least``
    occurrences is cut in two where its parts, with ``l`` and ``r`` occurrences, meet
    least unexpectedly; its score is ``1000 * a * n / (l * r)``, rounded down, for the
    ``n`` words of the language.  Phrases that only occur inside a longer one are left
    to that one.  Null and empty texts hold no words; a null language is ``und``; a row
    that comes twice counts twice.
    """
    every, total = frequent_phrases(docs, least, longest, chunk, text_col, lang_col)
    text = lambda words: F.array_join(words, " ")
    spelled = every.select("lang", text(F.col("words")).alias("phrase"), "words", "held", F.size("words").alias("size"))
    longer = spelled.where("size > 2").select("lang", "held", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"))
    inner = longer.select("lang", "held", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1), lambda i: text(F.slice("words", i, F.col("width"))))).alias("phrase"))
    whole = spelled.where("size > 1").join(inner, ["lang", "phrase", "held"], "left_anti")
    cut = whole.select("lang", "phrase", "words", "size", F.col("held").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", text(F.slice("words", F.lit(1), F.col("k"))).alias("begin"), text(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("end"))
    parts = spelled.select("lang", "phrase", "held")
    both = (
        cut.join(parts.select("lang", F.col("phrase").alias("begin"), F.col("held").alias("l")), ["lang", "begin"])
        .join(parts.select("lang", F.col("phrase").alias("end"), F.col("held").alias("r")), ["lang", "end"])
        .join(total, "lang")
    )
    exact = "(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))"
    scored = both.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    listed = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
    return listed.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the stored documents."""
    return collocations(read_table(spark, data_dir, "documents"))
