"""Exact removal of passages that occur earlier in the corpus, byte by byte.

Every byte covered by a ``LENGTH``-byte string that also starts earlier is removed.
Comparing all strings of all positions would multiply the corpus by their length, so
texts are first parsed into phrases, as prefix-free parsing does for suffix arrays of
repetitive text: a rolling hash picks a trigger in every string, strings in a row with
the same trigger form a phrase, and equal text is parsed alike wherever it stands.
Phrases are sorted by trigger and content.  A phrase seen before settles all of its
strings at once.  Only phrases that share a trigger with a different phrase need their
own suffixes compared, and those are few: they lie where repeated passages begin and end.
"""

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table, staged

LENGTH, GRAM = 100, 24
#: Bytes parsed at a time, so that numpy's arrays stay small; a longer text is parsed in parts.
PART = 1 << 18
#: Phrases of one trigger that a task compares by itself; the strings of larger groups are dealt out by content.
GROUP = 2_000
SLOT = (1 << 24) - 1
ODD = np.uint64(0x9E3779B97F4A7C15)
ROWS = "key_a long, key_b long, doc_id long, place long"
REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_VALUES = np.random.default_rng(5).integers(0, 1 << 64, (3, 256), np.uint64)


def rolling(data: np.ndarray, length: int, values: np.ndarray) -> np.ndarray:
    """A hash of every run of ``length`` bytes, put together from runs of doubled sizes."""
    total, held, run, size = None, 0, values[data], 1
    while size <= length:
        if length & size:
            total = run if total is None else total[: len(run) - held] * ODD ** np.uint64(size) + run[held:]
            held += size
        run, size = run[: max(0, len(run) - size)] * ODD ** np.uint64(size) + run[size:], 2 * size
    mixed = (total ^ (total >> np.uint64(29))) * ODD
    return mixed ^ (mixed >> np.uint64(32))


def triggers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes: where its trigger starts; and the hash of each run of ``GRAM`` bytes."""
    gram = rolling(data, GRAM, _VALUES[0])
    least, span, wanted = (gram & ~np.uint64(SLOT)) | np.arange(len(gram), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if rest := wanted - span:
        least = np.minimum(least[:-rest], least[rest:])
    return (least & np.uint64(SLOT)).astype(np.int64), gram


def _place(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """First string and number of strings in one number that sorts by the first."""
    return start.astype(np.int64) << 24 | count


def _earliest(a: np.ndarray, b: np.ndarray, doc_id: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Rows in corpus order; those whose key came before are settled here and told by ``key_b`` zero."""
    _, first, group = np.unique(a ^ b * np.int64(0x2545F4914F6CDD1D), return_index=True, return_inverse=True)
    first = first[group]
    repeat = (doc_id[first] != doc_id) | (place[first] != place)
    return pd.DataFrame(
        {"key_a": np.where(repeat, doc_id ^ place, a), "key_b": np.where(repeat, 0, np.where(b == 0, 1, b)), "doc_id": doc_id, "place": place}
    )


def _parts(rows: pd.DataFrame):
    """Groups of (doc_id, start, bytes) with at most about ``PART`` bytes, in corpus order."""
    held, size = [], 0
    for doc_id, text in sorted(zip(rows["doc_id"], rows["text"]), key=lambda r: r[0]):
        data = text.encode("utf-8", "surrogatepass")
        for start in range(0, max(0, len(data) - LENGTH + 1), PART):
            piece = data[start : start + PART + LENGTH - 1]
            if held and size + len(piece) > 2 * PART:
                yield held
                held, size = [], 0
            held.append((doc_id, start, piece))
            size += len(piece)
    if held:
        yield held


def _phrases(batches):
    """Each phrase of the texts: trigger hash, content hash, document and place."""
    for rows in batches:
        for part in _parts(rows):
            joined = b"".join(p for _, _, p in part)
            anchor, gram = triggers(np.frombuffer(joined, np.uint8))
            sizes = np.array([len(p) for _, _, p in part])
            begins = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(part)), sizes)[: len(anchor)]
            inside = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= (begins + sizes)[owner])
            new = np.append(True, (np.diff(inside) > 1) | (np.diff(anchor[inside]) != 0) | (np.diff(owner[inside]) != 0))
            start = inside[new]
            count = np.diff(np.append(np.flatnonzero(new), len(inside)))
            digest = xxhash.xxh3_64_intdigest
            content = [digest(joined[i:j]) for i, j in zip(start.tolist(), (start + count + LENGTH - 1).tolist())]
            owner = owner[start]
            ids, shifts = np.array([d for d, _, _ in part], np.int64), np.array([s for _, s, _ in part], np.int64)
            yield _earliest(
                gram[anchor[start]].view(np.int64), np.array(content, np.uint64).view(np.int64), ids[owner], _place(start - begins[owner] + shifts[owner], count)
            )


def _settle(batches):
    """From rows sorted by key, document and place: repeats, and first phrases that share a trigger with others.

    Only the row that may still get company is kept between batches.
    """
    last, waiting = None, None
    for rows in batches:
        if not len(rows):
            continue
        a, b, doc_id, place = (rows[c].to_numpy() for c in ("key_a", "key_b", "doc_id", "place"))
        before = last or (~a[0], 0, 0, 0)
        same_a = a == np.append(before[0], a[:-1])
        same = same_a & (b == np.append(before[1], b[:-1]))
        head = np.maximum.accumulate(np.where(same, -1, np.arange(len(a))))
        first_doc, first_place = np.where(head < 0, before[2], doc_id[head]), np.where(head < 0, before[3], place[head])
        settled = b == 0
        repeat = settled | same & ((doc_id != first_doc) | (place != first_place))
        heads = np.flatnonzero(~same & ~settled)
        followed = np.append(same_a[heads[1:]] & (a[heads[1:]] == a[heads[:-1]]), False) if len(heads) else np.zeros(0, bool)
        mixed = np.zeros(len(a), bool)
        mixed[heads] = followed | same_a[heads] & (np.append(before[1], b[:-1])[heads] != 0)
        if waiting is not None and len(heads) and a[heads[0]] == waiting[0]:
            yield pd.DataFrame({"key_a": [waiting[0]], "doc_id": [waiting[1]], "place": [waiting[2]], "mixed": [True]})
            waiting = None
        out = repeat | mixed
        yield pd.DataFrame({"key_a": a[out], "doc_id": doc_id[out], "place": place[out], "mixed": mixed[out]})
        if len(heads):
            k = heads[-1]
            waiting = None if mixed[k] else (a[k], doc_id[k], place[k])
        last = (a[-1], b[-1], first_doc[-1], first_place[-1])


def _marks(keyed: DataFrame) -> DataFrame:
    """For each document the places that repeat, and those of mixed phrases with their triggers."""
    ordered = keyed.repartition("key_a").sortWithinPartitions("key_a", "key_b", "doc_id", "place")
    found = ordered.mapInPandas(_settle, "key_a long, doc_id long, place long, mixed boolean")
    return found.groupBy(F.col("doc_id").alias("marked_id")).agg(
        F.collect_list(F.when(~F.col("mixed"), F.col("place"))).alias("repeated"),
        F.collect_list(F.when(F.col("mixed"), F.col("place"))).alias("mixed"),
        F.collect_list(F.when(F.col("mixed"), F.col("key_a"))).alias("triggers"),
    )


def _contents(batches):
    """The bytes of every mixed phrase."""
    for rows in batches:
        out = []
        for doc_id, text, places, keys in rows[["doc_id", "text", "mixed", "triggers"]].itertuples(index=False):
            if places is not None and len(places):
                data = text.encode("utf-8", "surrogatepass")
                out += [(k, doc_id, p, data[p >> 24 : (p >> 24) + (p & SLOT) + LENGTH - 1]) for k, p in zip(keys, places)]
        yield pd.DataFrame(out, columns=["key_a", "doc_id", "place", "content"])


def _strings(rows: pd.DataFrame):
    """Two hashes, document and position of all strings of some phrases, in corpus order."""
    rows = rows.sort_values(["doc_id", "place"])
    data = np.frombuffer(b"".join(rows["content"]), np.uint8)
    place = rows["place"].to_numpy()
    count = place & SLOT
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    size = count + LENGTH - 1
    at = np.repeat(np.cumsum(size) - size, count) + step
    one, two = (rolling(data, LENGTH, v)[at].view(np.int64) for v in _VALUES[1:])
    return one, two, np.repeat(rows["doc_id"].to_numpy(), count), np.repeat(place >> 24, count) + step


def _compare(batches):
    """Strings of phrases sorted by trigger: repeats, joined to runs, and all strings of oversized groups."""

    def decided(rows):
        one, two, doc_id, start = _strings(rows)
        told = _earliest(one, two, doc_id, start)
        again = np.flatnonzero(told["key_b"].to_numpy() == 0)
        new = np.append(True, (np.diff(start[again]) != 1) | (np.diff(doc_id[again]) != 0))[: len(again)]
        heads = np.flatnonzero(new)
        place = _place(start[again[heads]], np.diff(np.append(heads, len(again))))
        return pd.DataFrame({"key_a": place ^ doc_id[again[heads]], "key_b": 0, "doc_id": doc_id[again[heads]], "place": place})

    def dealt(rows):
        one, two, doc_id, start = _strings(rows)
        return _earliest(one, two, doc_id, _place(start, np.int64(1)))

    held, large = None, None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        key = rows["key_a"].to_numpy()
        if large is not None and (more := key == large).any():
            yield dealt(rows[more])
            rows, key = rows[~more], key[~more]
        if len(rows):
            _, group, size = np.unique(key, return_inverse=True, return_counts=True)
            if (more := (size[group] > GROUP) & (key != key[-1])).any():
                yield dealt(rows[more])
                rows, key = rows[~more], key[~more]
            whole = key != key[-1]
            if whole.any():
                yield decided(rows[whole])
            held = rows[~whole]
            if len(held) > GROUP:
                large = key[-1]
                yield dealt(held)
                held = None
        else:
            held = None
    if held is not None and len(held):
        yield decided(held)


def _removed(size: int, places: np.ndarray) -> np.ndarray:
    """Mask of the bytes that the listed strings cover."""
    edge = np.zeros(size + 1, np.int64)
    start, count = places >> 24, places & SLOT
    np.add.at(edge, start, 1)
    np.add.at(edge, np.minimum(size, start + count + LENGTH - 1), -1)
    return np.cumsum(edge[:-1]) > 0


def _report(doc_id, data: bytes, places: np.ndarray) -> tuple:
    gone = _removed(len(data), places)
    spans = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def _numbers(values) -> np.ndarray:
    return np.array([] if values is None else values, np.int64)


def _finish(keep_text: bool):
    def finish(batches):
        for rows in batches:
            out = []
            for doc_id, text, repeated, more in rows[["doc_id", "text", "repeated", "more"]].itertuples(index=False):
                data = (text or "").encode("utf-8", "surrogatepass")
                *report, kept = _report(doc_id, data, np.concatenate([_numbers(repeated), _numbers(more)]))
                out.append((*report, kept if keep_text else None))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    return finish


def remove_repeats(docs: DataFrame, keep_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a 100-byte string that starts earlier: in a smaller id, or earlier in the text.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, if ``keep_text``, the remaining bytes as ``kept``.  Strings are judged
    on the whole input, never on what is left of it, and do not reach over documents.  A cut
    may fall inside a character.  Null and empty texts, and those under 100 bytes, keep
    all; so do documents with a null id.  Repeated rows of one document count as one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    long_enough = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    marks = staged(_marks(long_enough.mapInPandas(_phrases, ROWS)), "phrases")
    # Both joins below read one and the same shuffle of the texts.
    dealt = texts.repartition("doc_id").join(marks, F.col("doc_id") == F.col("marked_id"), "left")
    contents = dealt.select("doc_id", "text", "mixed", "triggers").mapInPandas(
        _contents, "key_a long, doc_id long, place long, content binary"
    )
    compared = contents.repartition("key_a").sortWithinPartitions("key_a").mapInPandas(_compare, ROWS)
    more = _marks(compared).select(F.col("marked_id").alias("more_id"), F.col("repeated").alias("more"))
    every = dealt.join(more, F.col("doc_id") == F.col("more_id"), "left").select("doc_id", "text", "repeated", "more")
    found = every.mapInPandas(_finish(keep_text), f"{REPORT}, kept binary")
    return found if keep_text else found.drop("kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each stored document once passages that occur earlier are cut."""
    return remove_repeats(read_table(spark, data_dir, "documents"), keep_text=False)
