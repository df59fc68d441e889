"""Packing tokenised documents into fixed-length training sequences.

How many pieces there are of each length decides how well they pack, not which
they are.  So a configuration linear program is solved over that histogram: its
columns are ways to fill one sequence, priced by a knapsack dynamic program, and
multiplicative weights raise the price of lengths that lag behind.  The rounded
solution is a short list of fillings with a count each, from which every piece
finds its place on its own.
"""

import json
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm.storage import read_table, staged

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_HELD = 600_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


class _Words(dict):
    """Token ids of a space and a word, as little-endian 32-bit numbers, kept once looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_HELD:
            self.clear()
        ids = self[word] = np.array(self.encode(" " + word), "<u4").tobytes()
        return ids


def _byte_level_ranks(path: str) -> dict[bytes, int] | None:
    """Token bytes and ids of a byte-level BPE file, if its ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content.get("pre_tokenizer") or {}
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in model.get("merges", [])]
    plain = content.get("normalizer") is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
    if not plain or any(a >= b for a, b in pairwise(merged)):
        return None
    # In these files a printable byte stands for itself and the others follow from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class TokenStream:
    """Encodes texts to ids as the tokenizer file does, remembering words it has seen.

    In byte-level BPE no token reaches over the start of a word's leading space, so
    a text can be encoded word by word.  Texts where a space follows white space and
    comes before more of it, and tokenizers of other kinds, are encoded whole.
    """

    _open: dict[str, "TokenStream"] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ranks = _byte_level_ranks(path)
        self.words = None
        if ranks:
            same = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.words = _Words(same.encode_ordinary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def at(cls, path: str) -> "TokenStream":
        """The encoder of a file, opened once in each Python worker."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        first, *rest = text.split(" ")
        joint = self.words is None or any(s in text for s in self.special)
        if not joint and (text.endswith(" ") or "  " in text or not text.isascii() or "\n " in text or "\t " in text):
            joint = any(a[-1:].isspace() + (not a) and (not b or b[0].isspace()) for a, b in pairwise([first, *rest]))
        if joint:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        start = np.array(self.words.encode(first), "<u4").tobytes() if first else b""
        return start + b"".join(map(self.words.__getitem__, rest))


def _cutter(tokenizer: str, capacity: int, end_id: int):
    """Rows of pieces; ``nth`` numbers the pieces of one length within a task."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode, task, seen = TokenStream.at(tokenizer).ids, TaskContext.get().partitionId(), Counter()
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = total % capacity if start == 0 and total % capacity else capacity
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    out.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return cut


def best_choices(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """An unbounded knapsack by dynamic programming: for each room up to ``capacity``, a length of its most valuable filling.

    ``lengths`` ascend.  Choices are positions in ``lengths``, or -1 where the last place stays empty.
    """
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            gains = best[room - lengths[:k]] + values[:k]
            if gains[top := gains.argmax()] > best[room]:
                best[room], choice[room] = gains[top], top
    return choice


def _filling_with(first: int, choice: np.ndarray, lengths: np.ndarray) -> tuple[Counter, int]:
    """The most valuable filling that holds length ``first``, and the room it leaves."""
    filling, room, empty = Counter([first]), len(choice) - 1 - int(lengths[first]), 0
    while room > 0:
        if choice[room] < 0:
            room, empty = room - 1, empty + 1
        else:
            filling[int(choice[room])] += 1
            room -= int(lengths[choice[room]])
    return filling, empty


def plan_fillings(histogram: dict[int, int], capacity: int, rounds: int = 240):
    """Ways to fill a sequence and how often to use each: ``[(count, {length: copies}), ...]``.

    Every piece of the histogram is placed.  Each of up to ``rounds`` steps of the
    covering program prices the lengths and takes, for every length from the longest
    on, the best-priced filling that holds it, as often as the pieces last.  Only full
    sequences are taken.  Prices start above proportion for long pieces, which are
    harder to place, and rise for lengths that lag behind.  What no full sequence can
    hold is placed by best fit, longest first.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[int(n)] for n in lengths], np.int64)
    left, plan = demand.copy(), []
    price = (lengths / capacity) ** 3

    def use(copies: dict[int, int]) -> None:
        count = min(int(left[i]) // c for i, c in copies.items())
        if count:
            plan.append((count, {int(lengths[i]): c for i, c in copies.items()}))
            for i, c in copies.items():
                left[i] -= c * count

    for _ in range(rounds):
        open_, before = np.flatnonzero(left), len(plan)
        if not len(open_):
            break
        price[open_] *= np.exp(0.5 * (left[open_] / demand[open_] - (left * lengths).sum() / (demand * lengths).sum()))
        choice = best_choices(lengths[open_], price[open_], capacity)
        for first in reversed(range(len(open_))):
            if left[open_[first]]:
                filling, empty = _filling_with(first, choice, lengths[open_])
                if not empty:
                    use({int(open_[i]): c for i, c in filling.items()})
        if len(plan) == before:
            break
    while left.any():
        room, filling = capacity, {}
        top = int(np.flatnonzero(left)[-1])
        while top >= 0:
            copies = min(int(left[top]), room // int(lengths[top]))
            if copies:
                filling[top] = copies
                room -= copies * int(lengths[top])
            under = np.flatnonzero(left[: min(top, np.searchsorted(lengths, room, side="right"))])
            top = int(under[-1]) if len(under) else -1
        use(filling)
    return plan


def _places(plan) -> dict[int, np.ndarray]:
    """For each length, rows of: first rank that a filling takes, copies in it, its first sequence, offset in it."""
    places, taken, sequence = {}, Counter(), 0
    for count, copies in plan:
        offset = 0
        for length, c in sorted(copies.items(), reverse=True):
            places.setdefault(length, []).append((taken[length], c, sequence, offset))
            taken[length] += c * count
            offset += c * length
        sequence += count
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _placer(places: dict[int, np.ndarray]):
    def place(batches):
        for rows in batches:
            length, rank = rows["length"].to_numpy(), (rows["before"] + rows["nth"]).to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                spot = places[int(n)]
                first, copies, base, begin = spot[np.searchsorted(spot[:, 0], rank[at], side="right") - 1].T
                sequence[at] = base + (rank[at] - first) // copies
                offset[at] = begin + (rank[at] - first) % copies * n
            yield rows[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(sequence_id=sequence, offset=offset)

    return place


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's tokens, ended by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` in the document,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` there.  Only documents
    longer than a sequence are cut, and only their first piece is short.  Null and
    empty texts consist of the end id alone; repeated rows are packed each.
    ``tokenizer`` is the path of a tokenizer file on every executor.  The driver sees
    only the histogram of lengths, which has at most ``capacity`` entries.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = staged(texts.mapInPandas(_cutter(tokenizer, capacity, end_id), PIECES), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    histogram = {r.length: r.held for r in counts.groupBy("length").agg(F.sum("held").alias("held")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"])
    return ranked.mapInPandas(
        _placer(_places(plan_fillings(histogram, capacity))),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder named by the environment variable ``TOKENIZER_DIR``."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file())
