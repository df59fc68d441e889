"""Web archives: one WARC record per Zstandard frame, behind a shared dictionary.

An archive file starts with a skippable frame that holds a compression dictionary;
then each record is one frame, so a reader can start at any record.  Pages with
equal payloads are stored once: the page with the smallest id carries the payload
and the others are short ``revisit`` records that refer to it.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.storage import read_table
from growthlens.session import fresh_dir

#: Skippable frames start with this number; the one with the last digit D holds the dictionary.
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
#: A skippable frame without content.  It is plain text, so Spark's text writer can put it between records.
SPACER = "\x50\x2a\x4d\x18\0\0\0\0"
DICTIONARY_BYTES = 1 << 14
DICTIONARY_SAMPLES = 256
READ_BYTES = 1 << 20
RECORD_ID = "<urn:page:{}>"
RECORD_FIELDS = (
    "archive string, record_id string, page_id long, record_type string, target_uri string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id) -> str:
    return RECORD_ID.format("" if pd.isna(page_id) else int(page_id))


def record_bytes(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_id(refers_to)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples' own start where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _frames(date: str, level: int):
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = None
        for rows in batches:
            if not len(rows):
                continue
            records = (
                record_bytes(*row, date) for row in zip(rows["page_id"], rows["url"], rows["payload"], rows["refers_to"])
            )
            out = []
            if packer is None:
                first = list(islice(records, DICTIONARY_SAMPLES))
                content = _dictionary(first)
                out.append(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
                packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content))
                out += map(packer.compress, first)
            out += map(packer.compress, records)
            yield pd.DataFrame({"frame": out})

    return frames


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (``page_id``, ``digest``) that repeat the payload of a page with a smaller id, ``refers_to``."""
    light = pages.where(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    first = light.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return light.join(first, "digest").where("page_id > refers_to").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 3,
) -> None:
    """Write a record per page to new archives in the folder ``path``, one archive per partition.

    The payload is the page's HTML in UTF-8; null counts as empty.  Payloads of at
    least ``least_bytes`` bytes that several pages share are stored with the
    smallest page id only.  Repeated rows of one page are all written.  Spark's own
    writer commits the files, so a lost executor leaves no partial archive.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    )
    seen = revisits(rows, least_bytes).select(F.col("page_id").alias("seen_id"), "refers_to")
    told = rows.join(seen, F.col("page_id") == F.col("seen_id"), "left").select("page_id", "url", "payload", "refers_to")
    told.mapInPandas(_frames(date, level), "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", SPACER
    ).text(path)


class _Source:
    """Bytes of one archive, read ahead in blocks."""

    def __init__(self, stream):
        self.stream, self.ahead = stream, b""

    def take(self, size: int) -> bytes:
        while len(self.ahead) < size and (more := self.stream.read(max(size - len(self.ahead), READ_BYTES))):
            self.ahead += more
        got, self.ahead = self.ahead[:size], self.ahead[size:]
        return got

    def frame(self, unpacker: zstandard.ZstdDecompressor, start: bytes) -> bytes:
        """The content of the frame that begins with ``start``."""
        job, out, data = unpacker.decompressobj(), [], start
        while True:
            out.append(job.decompress(data))
            if job.eof:
                self.ahead = job.unused_data + self.ahead
                return b"".join(out)
            data, self.ahead = self.ahead or self.stream.read(READ_BYTES), b""
            if not data:
                raise ValueError("the archive ends inside a frame")


def records_in(stream) -> Iterator[bytes]:
    """The content of each record frame of an archive; the leading dictionary is applied."""
    source, unpacker, first = _Source(stream), zstandard.ZstdDecompressor(), True
    while magic := source.take(4):
        if int.from_bytes(magic, "little") in SKIPPABLE:
            content = source.take(int.from_bytes(source.take(4), "little"))
            if first and int.from_bytes(magic, "little") == DICTIONARY_FRAME:
                if content.startswith(zstandard.FRAME_HEADER):
                    content = unpacker.decompressobj().decompress(content)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        else:
            yield source.frame(unpacker, magic)
        first = False


def parse_record(record: bytes) -> dict:
    """Fields of one record; ``problem`` names what is wrong with it, null when it is sound."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else -1
    block, digest = rest[: max(size, 0)], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    http, _, payload = block.partition(b"\r\n\r\n")
    told = re.search(rb"(?i)\ncontent-length: *([0-9]+)", http)
    kind = fields.get("warc-type")
    number = lambda name: (m := re.search(r"([0-9-]+)>$", fields.get(name, ""))) and int(m[1])
    problem = None
    if not found or not lines[0].startswith("WARC/"):
        problem = "no WARC header"
    elif size < 0 or rest[size:] != b"\r\n\r\n":
        problem = "wrong Content-Length"
    elif kind == "response" and (told is None or int(told[1]) != len(payload)):
        problem = "wrong payload length"
    elif kind == "response" and digest != _digest(payload):
        problem = "wrong payload digest"
    return {
        "record_id": fields.get("warc-record-id"),
        "page_id": number("warc-record-id"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": number("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(told[1]) if told else len(payload),
        "payload": payload if kind == "response" else None,
        "problem": problem,
    }


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    whole = ["page_id", "refers_to", "payload_bytes"]
    for rows in batches:
        for path in rows["path"]:
            store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
            with store.open_input_stream(inner, compression=None) as stream:
                held, size = [], 0
                for record in records_in(stream):
                    held.append({"archive": path} | parse_record(record))
                    size += len(record)
                    if size > 16 * READ_BYTES:
                        yield pd.DataFrame(held).astype(dict.fromkeys(whole, "Int64"))
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held).astype(dict.fromkeys(whole, "Int64"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, with its payload and what is wrong with it, if anything.

    Archives are read as streams, one record in memory at a time.  The folder may
    be local or in any store that pyarrow opens by its address.
    """
    found = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    return found.select("path").mapInPandas(_read, RECORD_FIELDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored pages and list the records as read back from the archives."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"
    )
