"""Personal data in texts: fixed patterns, widened by a semi-Markov random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual notation.  The random field scores whole candidate spans, so it can
use what only a span as a whole shows (its digit count, its check digit, its
outline), and a dynamic program over spans of bounded length picks boundaries and
kinds together.  It learns from the spans that the patterns find, some of them
rewritten in other notations, and adds the spans that the patterns miss.
"""

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]+|\bat\b|\(at\)|\[at\]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
MOST_TOKENS, MOST_CHARS = 24, 64
EXAMPLE_REACH = 24
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost, not overlapping within a kind, by kind and start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and MAIL_NAME.match(text, start - 1):
            start -= 1
        if start < at and (domain := MAIL_DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _inside_token(text: str, at: int) -> bool:
    return 0 < at < len(text) and TOKEN.fullmatch(text, at - 1, at + 1) is not None


def regions(text: str, reach: int = MOST_CHARS) -> list[tuple[int, int]]:
    """Stretches around digits, at-signs and their spelled forms, where an entity can lie.

    They begin and end between tokens and, unless ``reach`` is smaller, hold every span
    of at most ``MOST_CHARS`` characters around such a clue.
    """
    out: list[list[int]] = []
    for m in CLUE.finditer(text):
        if not (m[0][0].isdigit() or m[0] == "@" or "at" in m[0] and "." in text[m.end() : m.end() + MOST_CHARS]):
            continue
        start, end = max(0, m.start() - reach), min(len(text), m.end() + reach)
        while _inside_token(text, start):
            start += 1
        while _inside_token(text, end):
            end -= 1
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


def span_features(text: str, start: int, end: int) -> list[float]:
    """What one candidate span shows as a whole."""
    span = text[start:end]
    digits, letters = _digits(span), sum(map(str.isalpha, span))
    parts = re.split(r"[^0-9]+", span.strip("()[]"))
    octets = len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts)
    mail = re.fullmatch(r"[\w.%+-]+\s?(?:@|[(\[]at[)\]]|\bat\b)\s?[\w-]+(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]+)+", span)
    n = len(digits)
    joined = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    open_ended = re.match(r"[-@_]|\.[^\W_]", text[end : end + 2]) is not None or start > 0 and text[start - 1] in "+-@._%"
    plain = not letters
    dialled = re.fullmatch(r"\+?[0-9]{0,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){2,4}", span)
    return [
        1.0,
        float(joined),
        float(open_ended),
        float(bool(mail)),
        float(bool(mail) and "@" in span),
        float(octets and plain),
        float(octets and plain and len(re.sub("[0-9]", "", span)) == 3),
        float(plain and 13 <= n <= 19 and luhn(digits)),
        float(plain and 13 <= n <= 19),
        float(plain and 9 <= n <= 12),
        float(plain and n < 9),
        float(n > 19),
        float(bool(dialled)),
        float(span[0] == "+"),
        float(letters > 0 and not mail),
        float(bool(re.search(r"\s\s|[^\w\s.()\[\]+@%-]", span))),
        math.log1p(len(parts)),
    ]


def candidates(text: str, start: int, end: int):
    """Token edges of a region, and its candidate spans as (first token, token after) with their features."""
    edges = [start, *(m.end() for m in TOKEN.finditer(text, start, end))]
    spans, features = [], []
    for i, a in enumerate(edges[:-1]):
        if text[a].isspace() or not (text[a].isalnum() or text[a] in "+(["):
            continue
        for j in range(i + 1, min(len(edges), i + MOST_TOKENS + 1)):
            b = edges[j]
            if b - a > MOST_CHARS:
                break
            span = text[a:b]
            if (text[b - 1].isalnum() or text[b - 1] in ")]") and (sum(map(str.isdigit, span)) >= 4 or "@" in span or "at" in span and "." in span):
                spans.append((i, j))
                features.append(span_features(text, a, b))
    return edges, spans, np.array(features)


def _forward(size: int, ends: dict, scores: np.ndarray) -> np.ndarray:
    total = np.zeros(size)
    for j in range(1, size):
        terms = [total[j - 1]] + [total[i] + s for i, k in ends.get(j, ()) for s in scores[k]]
        top = max(terms)
        total[j] = top + math.log(sum(math.exp(t - top) for t in terms))
    return total


def train(examples: list[tuple[str, list[Span]]], passes: int = 12, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray | None:
    """Weights (feature by kind) that make the marked segmentations likely; nothing without examples."""
    prepared = []
    for text, marked in examples:
        edges, spans, features = candidates(text, 0, len(text))
        if spans:
            at = {(edges[i], edges[j]): k for k, (i, j) in enumerate(spans)}
            truth = [(at[s, e], KINDS.index(kind)) for kind, s, e in marked if (s, e) in at]
            prepared.append((len(edges), spans, features, truth))
    if not prepared:
        return None
    weights = np.zeros((prepared[0][2].shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(passes):
        for size, spans, features, truth in prepared:
            scores = features @ weights
            ends, starts = {}, {}
            for k, (i, j) in enumerate(spans):
                ends.setdefault(j, []).append((i, k))
                starts.setdefault(size - 1 - i, []).append((size - 1 - j, k))
            ahead, behind = _forward(size, ends, scores), _forward(size, starts, scores)[::-1]
            i, j = np.array(spans).T
            expected = np.exp(np.minimum(0, (ahead[i] + behind[j] - ahead[-1])[:, None] + scores))
            for k, kind in truth:
                expected[k, kind] -= 1
            slope = features.T @ expected + decay * weights
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)
    return weights


def best_spans(text: str, start: int, end: int, weights: np.ndarray, margin: float = 2.0) -> list[Span]:
    """The best segmentation of a region; a span must beat leaving its text alone by ``margin``."""
    edges, spans, features = candidates(text, start, end)
    if not spans:
        return []
    scores = features @ weights - margin
    kinds, gains = scores.argmax(axis=1), scores.max(axis=1)
    ends: dict[int, list[int]] = {}
    for k in np.flatnonzero(gains > 0):
        ends.setdefault(spans[k][1], []).append(int(k))
    best, chosen = [0.0] * len(edges), [-1] * len(edges)
    for j in range(1, len(edges)):
        best[j] = best[j - 1]
        for k in ends.get(j, ()):
            if best[spans[k][0]] + gains[k] > best[j]:
                best[j], chosen[j] = best[spans[k][0]] + gains[k], k
    out, j = [], len(edges) - 1
    while j > 0:
        if chosen[j] < 0:
            j -= 1
        else:
            i = spans[chosen[j]][0]
            out.append((KINDS[kinds[chosen[j]]], edges[i], edges[j]))
            j = i
    return out[::-1]


def find_spans(text: str | None, weights: np.ndarray | None) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and all spans: those and what the random field adds beside them."""
    text = text or ""
    base = pattern_spans(text)
    added = []
    if weights is not None:
        taken = sorted((s, e) for _, s, e in base)
        for start, end in regions(text):
            near = [t for t in taken if t[0] < end and t[1] > start]
            added += [x for x in best_spans(text, start, end, weights) if all(x[2] <= s or x[1] >= e for s, e in near)]
    return base, sorted({*base, *added}, key=lambda x: (KINDS.index(x[0]), x[1]))


def rewritten(text: str, spans: list[Span], choice: int) -> tuple[str, list[Span]]:
    """A copy of an example whose entities are written another way: spelled at-sign, no country code, dots."""
    changes = {
        "email": lambda s: s.replace("@", (" at ", "(at)", " [at] ")[choice % 3]),
        "ip": lambda s: s.replace(".", "[.]") if choice % 2 else s,
        "card": lambda s: ".".join(re.findall("[0-9]{1,4}", _digits(s))),
        "phone": lambda s: re.sub(r"^\+[0-9]{1,3}[ .-]*", "", s),
    }
    out, marked, at, size = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda x: x[1]):
        if start >= at:
            new = changes[kind](text[start:end])
            size += start - at
            marked.append((kind, size, size + len(new)))
            out += [text[at:start], new]
            size += len(new)
            at = end
    return "".join([*out, text[at:]]), marked


def _examples(batches):
    for rows in batches:
        out = [t[a:b] for t in rows["text"] if t for a, b in regions(t, EXAMPLE_REACH)]
        yield pd.DataFrame({"region": pd.Series(out, dtype="str")}).drop_duplicates()


def fit_field(texts: DataFrame, examples: int = 600) -> np.ndarray | None:
    """Train on at most ``examples`` regions of the texts, drawn by hash, each also in another notation."""
    found = texts.mapInPandas(_examples, "region string").orderBy(F.xxhash64("region"), "region").limit(examples).collect()
    known = [(r.region, pattern_spans(r.region)) for r in found]
    return train(known + [rewritten(*x, i) for i, x in enumerate(known) if x[1]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, examples: int = 600, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: ``doc_id``, counts per kind, ``base`` and ``spans``.

    ``base`` lists what the fixed patterns find and ``spans`` that and what the random
    field adds, as ``kind:start:end`` joined by commas, in code points, end exclusive.
    Counts are those of the patterns.  Null and empty texts have no spans; repeated
    rows are searched each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    weights = fit_field(texts, examples)

    def search(batches):
        for rows in batches:
            found = [find_spans(t, weights) for t in rows["text"]]
            out = {"doc_id": rows["doc_id"].astype("Int64")}
            out |= {f"n_{kind}": [sum(s[0] == kind for s in base) for base, _ in found] for kind in KINDS}
            out |= {"base": [_listed(base) for base, _ in found], "spans": [_listed(all_) for _, all_ in found]}
            yield pd.DataFrame(out)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return texts.mapInPandas(search, f"doc_id long, {counts}, base string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the stored documents, the pattern spans as a digest."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2(F.col("base").cast("binary"), 256)).drop("base")
