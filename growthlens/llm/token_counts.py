"""Document lengths in flat token files that have no index.

Such a file is a run of fixed-width token ids in which an end-of-document id closes
each document.  Files are read in blocks.  A first pass finds how many separators a
block has and where its last one is, a running total over the blocks of a file tells
each block how many documents began before it and where its first one starts, and a
second pass lists the documents that end in it.
"""

import re

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def separators(path: str, start: int, size: int, end_id: int, dtype: str) -> np.ndarray:
    """Positions, in tokens from the file's start, of the end ids in one block."""
    store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    with store.open_input_file(inner) as file:
        tokens = np.frombuffer(file.read_at(size, start), dtype)
    return np.flatnonzero(tokens == end_id) + start // np.dtype(dtype).itemsize


def document_lengths(files: DataFrame, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document of the files: ``path``, ``number`` in the file (from 0), ``start`` and ``tokens``.

    ``files`` lists ``path`` and ``length`` in bytes.  ``tokens`` leaves the end id out, so
    a document may have none.  Tokens after a file's last end id form a final document;
    a file that ends with an end id has no such rest, and an empty file no document.
    A file listed twice is read once.
    """
    width = np.dtype(dtype).itemsize
    block = block_bytes // width * width
    listed = files.select("path", F.col("length").cast("long").alias("length")).where("length > 0").distinct()
    blocks = listed.select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block).cast("long"))).alias("at")
    ).repartition("path", "at")

    def count(batches):
        for rows in batches:
            found = [separators(p, a, min(block, n - a), end_id, dtype) for p, n, a in zip(rows["path"], rows["length"], rows["at"])]
            last = pd.Series([int(f[-1]) if len(f) else None for f in found], dtype="Int64")
            yield rows.assign(ended=[len(f) for f in found], last=last.to_numpy())

    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.mapInPandas(count, "path string, length long, at long, ended long, last long").select(
        "path",
        "length",
        "at",
        F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"),
    )

    def cut(batches):
        for rows in batches:
            for path, length, at, before, open_ in rows.itertuples(index=False):
                ends = separators(path, at, min(block, length - at), end_id, dtype)
                starts = np.concatenate(([open_], ends + 1))
                if at + block >= length and starts[-1] < length // width:
                    ends = np.append(ends, length // width)
                starts = starts[: len(ends)]
                yield pd.DataFrame({"path": path, "number": before + np.arange(len(ends)), "start": starts, "tokens": ends - starts})

    return carried.repartition("path", "at").mapInPandas(cut, "path string, number long, start long, tokens long")
