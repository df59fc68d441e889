"""Quality scores of documents from a kernel ridge model on text statistics.

Random Fourier features turn a Gaussian kernel over about twenty statistics of a
text into a linear model.  Its normal equations are sums over rows, so each
partition adds up its own and only one matrix of fixed size reaches the driver.
Isotonic regression on rows kept out of the fit turns raw scores into the share
of good documents at that score.
"""

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table, staged

FEATURES = 256
STATISTICS = (
    "log_chars log_words word_length distinct_words top_word repeated_neighbours distinct_pairs upper lower digits "
    "white other_bytes marks strong_marks entropy line_words distinct_lines sentence_ends capital_words marked_words".split()
)
CALIBRATION_BINS = 1000


def _byte_class(test) -> np.ndarray:
    return np.array([b for b in range(128) if test(chr(b))])


UPPER, LOWER, DIGIT, WHITE = (_byte_class(t) for t in (str.isupper, str.islower, str.isdigit, str.isspace))
MARKS = _byte_class(lambda c: c.isprintable() and not c.isalnum() and c != " ")
STRONG = _byte_class(lambda c: c in "!#$%&*+/<=>@[\\]^_`{|}~")


def statistics(text: str | None) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``; all of it counts."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    size, count, rows = max(1, len(raw)), max(1, len(words)), max(1, len(lines))
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = seen[seen > 0] / size
    of = lambda kind: float(seen[kind].sum() / size)
    pairs = set(zip(words, words[1:]))
    return [
        math.log1p(len(raw)),
        math.log1p(len(words)),
        sum(map(len, words)) / count,
        len(set(words)) / count,
        (Counter(words).most_common(1)[0][1] if words else 0) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        len(pairs) / count,
        of(UPPER),
        of(LOWER),
        of(DIGIT),
        of(WHITE),
        float(seen[128:].sum() / size),
        of(MARKS),
        of(STRONG),
        float(-(share * np.log2(share)).sum()),
        math.log1p(len(words) / rows),
        len(set(lines)) / rows,
        sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / rows,
        sum(map(bytes.isupper, words)) / count,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / count,
    ]


def _measure(batches):
    for rows in batches:
        values = np.array([statistics(t) for t in rows["text"]]).reshape(-1, len(STATISTICS))
        yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64")} | dict(zip(STATISTICS, values.T)))


class KernelModel:
    """Standardisation, random Fourier features, ridge weights and calibration curve."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, width: float = 0.5, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.waves = random.normal(0, width / math.sqrt(len(mean)) * 2, (len(mean), FEATURES))
        self.phases = random.uniform(0, 2 * math.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = (np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def features(self, rows: pd.DataFrame) -> np.ndarray:
        x = np.clip((rows[STATISTICS].to_numpy(float) - self.mean) / self.spread, -8, 8)
        return np.column_stack([math.sqrt(2 / FEATURES) * np.cos(x @ self.waves + self.phases), np.ones(len(x))])

    def raw(self, rows: pd.DataFrame) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        """Calibrated scores; a thousandth of the raw score keeps the order where the curve is flat."""
        raw = self.raw(rows)
        return np.clip(0.999 * np.interp(raw, *self.curve) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def _sums(model: KernelModel):
    """The partition's normal equations, one row of the matrix per row, the target in the last column."""

    def add(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for rows in batches:
            z = model.features(rows)
            total += z.T @ np.column_stack([z, rows["good"].to_numpy(float)])
        yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    return add


def _join_sums(batches):
    total: dict[int, np.ndarray] = {}
    for rows in batches:
        for line, sums in zip(rows["line"], rows["sums"]):
            total[line] = total.get(line, 0) + np.asarray(sums)
    if total:
        yield pd.DataFrame({"line": list(total), "sums": list(total.values())})


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and values of the best non-decreasing step fit (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for block in zip(x * weight, mean * weight, weight):
        blocks.append(list(block))
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(examples: DataFrame, ridge: float = 1e-3) -> KernelModel | None:
    """Fit on rows of statistics with a 0/1 column ``good``; rows with ``calibrates`` set shape the curve only.

    Returns nothing when there are no rows to fit on or none to calibrate with.
    """
    fitted = examples.where("not calibrates")
    facts = fitted.agg(F.count("*"), *[F.mean(s) for s in STATISTICS], *[F.stddev_pop(s) for s in STATISTICS]).first()
    if not facts[0]:
        return None
    model = KernelModel(np.array(facts[1 : 1 + len(STATISTICS)], float), np.array(facts[1 + len(STATISTICS) :], float))
    sums = fitted.mapInPandas(_sums(model), "line int, sums array<double>").repartition("line")
    rows = {r.line: r.sums for r in sums.mapInPandas(_join_sums, "line int, sums array<double>").collect()}
    total = np.array([rows[i] for i in range(FEATURES + 1)])
    model.weights = np.linalg.solve(total[:, :-1] + ridge * facts[0] / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    @F.pandas_udf("double")
    def raw(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.raw(rows))

    bins = F.round(F.least(F.greatest(raw(F.struct(*STATISTICS)), F.lit(-0.5)), F.lit(1.5)) * (CALIBRATION_BINS / 2))
    held = examples.where("calibrates").groupBy(bins.alias("bin")).agg(F.mean("good"), F.count("*")).orderBy("bin").collect()
    if not held:
        return None
    x, mean, weight = np.array(held, float).T
    model.curve = isotonic(x * 2 / CALIBRATION_BINS, mean, weight)
    return model


def quality_scores(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (score at least 0.7).

    ``labels`` tells good (1) from bad (0) documents by ``doc_id``.  A hash of the id
    deals documents over four folds: two fit the model, one calibrates it and one,
    marked ``held_out``, is never learned from.  Null and empty texts are scored like
    others; repeated rows get equal scores; null labels are ignored.  Without usable
    labels to fit and to calibrate with, every score is 0.5 and ``predicted`` 0.
    """
    return _judged(docs, labels, label_col, id_col, text_col)[0]


def _judged(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str) -> tuple[DataFrame, bool]:
    """The scores, and whether there were labels enough to learn them from."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    measured = staged(texts.mapInPandas(_measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)), "statistics")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4, F.lit(0))
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)")
    examples = (
        measured.join(known, F.col("doc_id") == F.col("labelled_id")).where(fold != 2).withColumn("calibrates", fold == 3)
    )
    model = fit(examples)

    def score(batches):
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "score": model.score(rows) if model else 0.5})

    scored = measured.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
    return scored, model is not None


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the stored documents, learned from the stored labels."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; rows with a null id are kept, and all rows if labels are too few to judge by."""
    scores, learned = _judged(docs, labels, "quality", "doc_id", "text")
    if not learned:
        return docs
    poor = scores.where("predicted = 0").select(F.col("doc_id").alias("_poor_id")).distinct()
    return docs.join(poor, docs["doc_id"] == poor["_poor_id"], "left_anti")
