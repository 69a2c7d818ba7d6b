"""WARC archives of web pages: write them, read them back, and merge their capture indexes.

Archives are written by Spark's text sink, one gzip file per task.  Reading
one archive yields its captures sorted by URL key and time: a sorted run.  The
runs are merged into capture histories in one global order: the key space is
range-partitioned, and each task merges its slices of the runs.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.common import saved
from cardwarden.session import fresh_dir

MIN_SHARED_BYTES = 1000
CAPTURE_TIME = "2025-01-01T00:00:00Z"
RECORDS_PER_ARCHIVE = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, url string")
ORDER = ("url_key", "captured", "page_id")


def archive_roles(pages: DataFrame, min_shared: int = MIN_SHARED_BYTES) -> DataFrame:
    """Add payload, digest and ``refers_to``: the page whose record carries an equal payload.

    Of pages with equal payloads of at least ``min_shared`` bytes the one with
    the largest id carries the payload; ``refers_to`` is null for it.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha1(F.col("payload").cast("binary"))).withColumn("bytes", F.octet_length("payload"))
    shared = saved(hashed.where(F.col("bytes") >= min_shared).groupBy("digest").agg(
        F.max("page_id").alias("carrier"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-shared")
    return hashed.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("carrier") != F.col("page_id"), F.col("carrier"))).drop("carrier")


def _header(name: str, value: Column) -> Column:
    """One header line; nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def warc_record(captured: str) -> Column:
    """The WARC record of a page as text, without its last line feed, which the text sink adds."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Date", F.lit(captured)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http, body, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, captured: str = CAPTURE_TIME, min_shared: int = MIN_SHARED_BYTES) -> None:
    """Write one record per page into gzip-compressed WARC files under ``path`` (a new folder).

    Null html is an empty payload, a null URL leaves out the target header,
    and an empty table writes no record.
    """
    archive_roles(pages, min_shared).select(warc_record(captured)).write.option(
        "compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then the rest, so that one site's captures meet."""
    rest = url.partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank line."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode("utf-8", "replace")
    return found


def _page_of(record_id: str | None) -> int | None:
    return int(record_id[len("<urn:page:"):-1]) if record_id else None


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The captures of one archive in file order, in the columns of ``CAPTURES``.

    Length and digest of a response are taken from the payload itself; a
    revisit has them in its headers.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:40]!r}")
        warc = _headers(stream)
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.readline(), stream.readline()
        block.readline()
        http = _headers(block)
        size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        if warc["warc-type"] == "response":
            payload = block.read()
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        url = warc.get("warc-target-uri")
        yield (url_key(url or ""), warc["warc-date"], _page_of(warc["warc-record-id"]), size, digest,
               warc["warc-type"], _page_of(warc.get("warc-refers-to")), url)


def _sorted_runs(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in CAPTURES.split(", ")]
    for batch in files:
        for content in batch["content"]:
            with gzip.open(io.BytesIO(content)) as stream:
                run = pd.DataFrame(list(read_records(stream)), columns=columns, dtype=object)
            yield run.sort_values(list(ORDER))


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, the winner moves up.

    Taking the next item replays one path from its leaf to the root, so it
    costs log2(number of runs) comparisons.
    """

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * max(1, len(self.runs))
        for leaf in range(len(self.runs)):
            self._replay(leaf)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # the tree is still filling: wait here for the opponent
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[best := self.losers[0]] is not None:
            yield self.heads[best]
            self.heads[best] = next(self.runs[best], None)
            self._replay(best)


def _merge_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the run slices of one key range. A slice ends where the key falls."""
    frames, runs, last, at = [], [], None, 0
    for batch in batches:
        for key in zip(*(batch[c] for c in ORDER), strict=True):
            if last is None or key < last:
                runs.append([])
            runs[-1].append((*key, at))
            last, at = key, at + 1
        frames.append(batch)
    if frames:
        yield pd.concat(frames, ignore_index=True).iloc[[item[-1] for item in LoserTree(runs)]]


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives under ``path``, globally ordered by URL key, time and page."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    runs = saved(files.mapInPandas(_sorted_runs, CAPTURES), "warc-runs")
    return runs.repartitionByRange(*ORDER).mapInPandas(_merge_slices, CAPTURES)


def archive_pages(pages: DataFrame, captured: str = CAPTURE_TIME) -> DataFrame:
    """Write the pages to new archives on shared storage and return their merged capture history."""
    path = fresh_dir(pages.sparkSession, "warc")
    write_archives(pages, path, captured)
    return capture_history(pages.sparkSession, path)
