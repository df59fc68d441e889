"""How far the sources of a language differ in the words they use.

One CountVectorizer fit covers all languages: every word carries its language, so a
word's number of documents, and with it the cut-off for rare words, is per language.
The sparse counts of the documents are summed by source, and sources are compared over
those sums.  Words that neither of two sources uses all add the same, so they are
counted, not visited, and only words that both use are brought together.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table, staged
from growthlens.session import fresh_dir

BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPARSE_VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
GROUP = ["lang", "source"]


def _tagged(texts: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the text's words, each behind its language and a blank."""
    words = F.array_remove(F.split(F.translate("text", UPPER, LOWER), BETWEEN_WORDS), "")
    return texts.select("lang", "source", F.transform(words, lambda word: F.concat("lang", F.lit(" "), word)).alias("words"))


def _word_counts(texts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of every kept word by source (``lang``, ``source``, ``term``, ``held``), and the kept words (``term``, ``lang``, ``word``)."""
    spark, tagged = texts.sparkSession, _tagged(texts)
    # These rows keep the vocabulary from being empty, which the fit would refuse; no word is a lone blank.
    filler = spark.range(least_docs).select(F.lit("").alias("lang"), F.lit("").alias("source"), F.array(F.lit(" ")).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="counts", minDF=least_docs, vocabSize=2**31 - 1).fit(tagged.union(filler))
    folder, fitted = fresh_dir(spark, "word-vectors"), fresh_dir(spark, "word-model")
    model.transform(tagged).select("lang", "source", "counts").write.parquet(folder)
    # Read back as plain columns, the vectors can be taken apart by SQL functions.
    vectors = spark.read.schema(f"lang string, source string, counts {SPARSE_VECTOR}").parquet(folder)
    each = vectors.select("lang", "source", F.explode(F.arrays_zip("counts.indices", "counts.values")).alias("at"))
    sums = each.groupBy("lang", "source", F.col("at.indices").alias("term")).agg(F.sum(F.col("at.values").cast("long")).alias("held"))
    model.save(fitted)
    listed = spark.read.parquet(f"{fitted}/data").select(F.posexplode("vocabulary").alias("term", "tagged")).where("tagged <> ' '")
    word = F.substring_index("tagged", " ", -1)
    lang = F.expr("substring(tagged, 1, length(tagged) - length(substring_index(tagged, ' ', -1)) - 1)")
    return staged(sums, "word-counts"), staged(listed.select("term", lang.alias("lang"), word.alias("word")), "words")


def _share(held: str, total: str, size: str) -> Column:
    """A word's smoothed share of its group's words, in billionths."""
    return F.expr(f"1 + (1000000000 * (cast({held} as decimal(20,0)) + 1)) div (cast({total} as decimal(20,0)) + {size})")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language, seen from ``source`` (``item`` is the other).

    ``none`` is the share of a word that a source lacks.  The sum starts as if both lacked
    every word; words of one of them, grouped by their share, and words of both correct it.
    """
    one = groups.select("lang", "source", "size", F.col("none").alias("p0"))
    two = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("q0"))
    pairs = one.join(two, "lang").where("source <> item")
    start = pairs.select("lang", "source", "item", F.when(F.col("size") > 0, F.col("size") * _apart("p0", "q0")).otherwise(0).alias("value"))
    shares = counts.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    own = shares.join(pairs, GROUP).groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (_apart("p", "q0") - _apart("p0", "q0"))).alias("value"))
    other = shares.withColumnsRenamed({"source": "item", "p": "q"}).join(pairs, ["lang", "item"])
    other = other.groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (_apart("p0", "q") - _apart("p0", "q0"))).alias("value"))
    left = counts.select("term", "lang", "source", "p", F.col("none").alias("p0"))
    right = counts.select("term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("q0"))
    both = left.join(right, "term").where("source <> item")
    mixed = _apart("p", "q") - _apart("p", "q0") - _apart("p0", "q") + _apart("p0", "q0")
    both = both.groupBy("lang", "source", "item").agg(F.sum(mixed).alias("value"))
    return start.union(own).union(other).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Per source of a language, the other sources by difference and its own most typical words.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Words are runs of
    letters in lower case (A to Z); those in fewer than ``least_docs`` documents of the language
    are left out.  A word's share ``p`` of a source is smoothed and in billionths; two shares
    differ by ``(p - q) ** 2 / q``, rounded down.  Part ``pair`` lists every other source with the
    sum over all words, part ``term`` the first ``top`` words that are more frequent than in the
    language as a whole.  Null texts, languages and sources count as empty ones; a source without
    words is compared like any other; a row that comes twice counts twice.  The list of kept
    words passes through Spark's driver, as the fitted model holds it.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    held, words = _word_counts(texts, least_docs)
    sizes = words.groupBy("lang").agg(F.count("*").alias("size"))
    totals = held.groupBy("lang", "source").agg(F.sum("held").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, GROUP, "left").join(sizes, "lang", "left").na.fill(0, ["total", "size"])
    groups = staged(groups.withColumn("none", F.when(F.col("size") > 0, _share("0", "total", "size")).otherwise(1)), "sources")
    counts = staged(held.join(groups, GROUP).withColumn("p", _share("held", "total", "size")), "word-shares")

    whole = counts.groupBy("lang", "size", "term").agg(F.sum("held").alias("held"))
    by_lang = groups.groupBy("lang").agg(F.sum("total").alias("total"))
    whole = whole.join(by_lang, "lang").select("term", _share("held", "total", "size").alias("q"))
    typical = counts.select("term", "lang", "source", "p").join(whole, "term").where("p > q").join(words.select("term", "word"), "term")
    typical = typical.select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), _apart("p", "q").alias("value"))
    pairs = _source_pairs(counts, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of the stored documents, language by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
