"""Writes web pages to WARC archives and reads archives back.

Pages with equal payloads are stored once: the one with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it. The
archives are written by Spark's text writer, whose line separator is the blank
line that ends a record, so any file system that Spark knows will do.

A payload may itself hold what looks like the start of a record. Reading
therefore takes every such place as a candidate, with the offset at which its
record would end and the next one begin, and then jumps along these links from
the start of the file: only what can be reached is a record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.session import scratch_path
from smogline.sources.tables import read_table

from .tables import stored

LINE = "\r\n"
BLANK = LINE + LINE
HTTP_HEADER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{BLANK}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A file is read by one task, so its size is bounded by its number of records.
RECORDS_PER_FILE = 20_000
#: Equal payloads of fewer bytes are all stored.
MIN_REVISIT_BYTES = 0

CANDIDATES = ("file string, start long, next long, record_type string, page_id long, refers_to long, "
              "url string, payload binary")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC headers carry it."""

    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return pd.Series([base64.b32encode(hashlib.sha1(v or b"").digest()).decode() for v in values], dtype=object)

    return digest(payload)


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)`` of the pages in ``(page_id, digest, size)`` that repeat another's payload."""
    first = pages.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull()).groupBy("digest", "size").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return pages.join(first, ["digest", "size"]).where("page_id <> refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def _header_line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _record_id(number: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to new archives in ``path``.

    A null page is an empty payload. Control characters and blanks in a URL are
    percent-encoded. Only pages that repeat another's payload lose theirs.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html").cast("binary")))
    repeated = stored(revisits(rows.select("page_id", "digest", F.octet_length("html").alias("size")), min_bytes),
                      "revisits")
    rows = rows.join(repeated, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEADER), F.when(again, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.replace("url", F.lit("%"), F.lit("%25")), " ", "%20")
    for code in (9, 10, 13):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"), _header_line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header_line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header_line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header_line("WARC-Target-URI", url),
        _header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header_line("WARC-Refers-To", F.when(again, _record_id(F.col("refers_to")))),
        _header_line("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        _header_line("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    rows.select(record.alias("value")).write.option("lineSep", BLANK).option(
        "maxRecordsPerFile", records_per_file).text(path)


_candidate = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)*)\r\n")


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in header.split(b"\r\n") if line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _page_number(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def _decoded_url(url: str | None) -> str | None:
    return url and re.sub(r"%(20|09|0A|0D|25)", lambda m: chr(int(m[1], 16)), url)


def record_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place in the archives of ``path`` that reads like a record, with the ``next`` record's offset."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, content in ((f, c) for batch in batches for f, c in zip(batch["path"], batch["content"])):
            rows, size = [], 0
            at = 0
            while (found := _candidate.search(content, at)) is not None:
                at = found.start() + 1
                fields = _fields(found[1])
                length = fields.get("content-length", "")
                end = found.end() + int(length) if length.isdecimal() else -1
                if end < 0 or content[end:end + 4] != b"\r\n\r\n":
                    continue
                payload = content[found.end():end].partition(b"\r\n\r\n")[2]
                rows.append((file, found.start(), end + 4, fields.get("warc-type"),
                             _page_number(fields.get("warc-record-id")), _page_number(fields.get("warc-refers-to")),
                             _decoded_url(fields.get("warc-target-uri")), payload))
                size += len(payload)
                if size > 16 << 20:
                    yield _candidate_table(rows)
                    rows, size = [], 0
            yield _candidate_table(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInPandas(scan, CANDIDATES)


def _candidate_table(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in CANDIDATES.split(", ")])
    return table.astype({"page_id": "Int64", "refers_to": "Int64"})


def reachable(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which of the sorted offsets ``starts`` the links lead to from offset 0, by pointer jumping."""
    count = len(starts)
    at = np.searchsorted(starts, following)
    jump = np.append(np.where((at < count) & (starts[np.minimum(at, count - 1)] == following), at, count), count)
    reached = np.zeros(count + 1, bool)
    reached[0] = count > 0 and starts[0] == 0
    while not (jump == count).all():  # each pass doubles the length of the jumps
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:-1]


def true_records(candidates: DataFrame) -> DataFrame:
    """The candidates that are records: those reached from the start of their file."""

    def follow(links: pd.DataFrame) -> pd.DataFrame:
        links = links.sort_values("start", ignore_index=True)
        return links[reachable(links["start"].to_numpy(), links["next"].to_numpy())]

    kept = candidates.select("file", "start", "next").groupBy("file").applyInPandas(
        follow, "file string, start long, next long")
    return candidates.join(kept, ["file", "start", "next"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``; a revisit has an empty payload and says what it ``refers_to``."""
    return true_records(record_candidates(spark, path))


def archived_pages(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive ``pages`` in ``path`` and describe each page from what is read back.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``; size and
    digest are those of the full payload, for a revisit that of the page it refers to.
    """
    write_archives(pages, path, min_bytes)
    found = record_candidates(pages.sparkSession, path).select(
        "file", "start", "next", "record_type", "page_id", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), payload_digest(F.col("payload")).alias("payload_digest"))
    records = true_records(stored(found, "archive-candidates"))
    full = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    again = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(full, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(columns).union(again.select(columns))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every row of ``pages`` in the shared folder and describes what is read back."""
    return archived_pages(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))
