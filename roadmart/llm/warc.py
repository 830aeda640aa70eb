"""Web archives: writing pages as WARC records, reading them back, and merging the captures into one ordered index.

Pages with equal payloads are stored once: the page with the smallest id is the
response, the others are revisits that refer to it. Spark's text files carry
the records, so archives of any size are split among tasks, and every record is
one row.

The index is an external merge. Each reading task sorts the captures it meets
into runs. The runs are cut at common keys into ranges, and one task for each
range merges its pieces of all runs with a loser tree. Keys end with the page's
id, so even the captures of a single URL are spread over several ranges.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.importance import with_place
from roadmart.llm.texts import stored
from roadmart.session import scratch_path

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: Captures that a task sorts at a time, captures of a run that travel together, and such blocks that begin in one range.
RUN, BLOCK, RANGE_BLOCKS = 50_000, 500, 200

_END, _VERSION = "\r\n\r\n", "WARC/1.1\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = ("url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, archive string")
_FIELDS = [f.strip().split(" ") for f in _CAPTURE.split(",")]
_STRUCT = pa.struct([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in _FIELDS])


# Writing --------------------------------------------------------------------------------------


def with_first_copies(pages: DataFrame) -> DataFrame:
    """The pages with their payload's digest and, if an earlier page has the same payload, the smallest id of these.

    Copies are grouped by digest alone, without their texts. The repeated
    digests are written as a table first: Spark broadcasts it if it is small,
    and otherwise splits the join where many pages share one payload.
    """
    digest = F.sha2(F.col("html").cast("binary"), 256)
    pages = pages.withColumn("html", F.coalesce("html", F.lit("")))
    long = F.octet_length("html") >= LEAST_SHARED_BYTES
    groups = pages.where(long).groupBy(digest.alias("_digest")).agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = stored(groups.where("_n > 1").drop("_n"), "repeated-payloads")
    joined = pages.withColumn("_digest", digest).join(repeated, "_digest", "left")
    # A null id comes after all others; pages that share the smallest id are all responses.
    return joined.withColumn("_first", F.when(long & ~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")))


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))


def _page_urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def warc_record(captured: Column) -> Column:
    """A WARC record's text without the empty lines that end it.

    A payload that itself holds the start of a record is written in chunks
    that part it there, so the archive can always be cut between records.
    """
    body = F.col("html")
    chunks = F.filter(F.split(body, "(?=WARC/1\\.1\r\n)"), lambda c: c != "")
    chunked = F.concat(F.array_join(F.transform(chunks, lambda c: F.concat(F.hex(F.octet_length(c).cast("long")), F.lit("\r\n"), c, F.lit("\r\n"))), ""),
                       F.lit("0" + _END))
    inside, revisit = body.contains(_VERSION), F.col("_first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.when(inside & ~revisit, F.lit("Transfer-Encoding: chunked\r\n")).otherwise(_line("Content-Length", F.octet_length(body).cast("string"))),
                    F.lit("\r\n"), F.when(revisit, "").when(inside, chunked).otherwise(body))
    # A valid address has no white space or control characters.
    url = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    head = F.concat(
        F.lit(_VERSION), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), _line("WARC-Record-ID", _page_urn("page_id")),
        _line("WARC-Target-URI", url), _line("WARC-Date", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("_digest"))), _line("WARC-Refers-To", _page_urn("_first")),
        _line("WARC-Profile", F.when(revisit, _REVISIT)), _line("Content-Type", "application/http;msgtype=response"))
    return F.concat(head, _line("Content-Length", F.octet_length(http).cast("string")), F.lit("\r\n"), http)


def write_archives(pages: DataFrame, path: str, captured: Column | None = None) -> None:
    """Write one WARC record per page (page_id, url, html) into archives in the new folder `path`.

    `captured` is the UTC time of a page's capture, by default now. A null
    html is an empty payload; a null url or id leaves its header out.
    """
    when = F.current_timestamp() if captured is None else captured
    marked = with_first_copies(pages.select("page_id", "url", "html", when.alias("_captured")))
    marked.select(warc_record(F.col("_captured")).alias("value")).write.option("lineSep", _END).text(path)


# Reading --------------------------------------------------------------------------------------


def url_key(url: str | None) -> str:
    """The address with its host turned round, so that pages of a site and its subdomains sort together."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").lower()
    if not host:
        return url or ""
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    known = port in (None, 80, 443)
    return f"{labels}{'' if known else f':{port}'}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.decode().lower(): value.strip().decode("utf-8", "surrogatepass") for name, colon, value in pairs if colon}


def _dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + size + 4


def parsed_record(record: bytes) -> tuple[dict, bytes | None]:
    """A capture and its payload (None for a revisit). A record that was cut or changed is an error."""
    head, _, rest = record.removeprefix(_VERSION.encode()).partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc["content-length"])]
    http_head, _, body = block.partition(b"\r\n\r\n")
    http = _headers(http_head)
    revisit = warc["warc-type"] == "revisit"
    payload = None if revisit else _dechunked(body) if "transfer-encoding" in http else body
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc.get('warc-record-id')} does not have its digest")
    number = lambda name: int(warc[name][len("<urn:page:"):-1]) if name in warc else None
    url = warc.get("warc-target-uri")
    return {"url_key": url_key(url), "captured": warc["warc-date"], "page_id": number("warc-record-id"), "url": url,
            "payload_bytes": int(http["content-length"]) if payload is None else len(payload), "payload_digest": digest,
            "record_type": warc["warc-type"], "refers_to": number("warc-refers-to")}, payload


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(record, archive): the text between the starts of two records, as it is."""
    lines = spark.read.option("lineSep", _END + _VERSION).text(path)
    return lines.select(F.col("value").cast("binary").alias("record"), F.col("_metadata.file_name").alias("archive"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record's capture and payload, the latter NULL for revisits."""
    schema = pa.schema([*_STRUCT, ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record, archive in zip(batch.column(0), batch.column(1).to_pylist()):
                capture, payload = parsed_record(record.as_py())
                yield pa.RecordBatch.from_pylist([{**capture, "archive": archive, "payload": payload}], schema)

    return _records(spark, path).mapInArrow(run, f"{_CAPTURE}, payload binary")


# Index ----------------------------------------------------------------------------------------


def order_key(capture: dict) -> tuple:
    """By URL key, time and page id; a null id comes last."""
    return capture["url_key"], capture["captured"], capture["page_id"] is None, capture["page_id"] or 0


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next winner costs one match per level."""

    def __init__(self, runs: Sequence[Iterable[dict]]):
        self.runs = [iter(run) for run in runs]
        self.heads: list[tuple | None] = [None] * len(runs)
        self.items: list[dict | None] = [None] * len(runs)
        for i in range(len(runs)):
            self._advance(i)
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else 0

    def _advance(self, run: int) -> None:
        item = next(self.runs[run], None)
        self.items[run], self.heads[run] = item, None if item is None else order_key(item)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's head goes before run b's; ended runs go last."""
        x, y = self.heads[a], self.heads[b]
        return y is None if x is None or y is None else x <= y

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        left, right = self._play(2 * node), self._play(2 * node + 1)
        won, lost = (left, right) if self._before(left, right) else (right, left)
        self.losers[node] = lost
        return won

    def __iter__(self) -> Iterator[dict]:
        while self.runs and self.heads[self.winner] is not None:
            yield self.items[self.winner]
            run = self.winner
            self._advance(run)
            node = (run + len(self.runs)) // 2
            while node:
                if not self._before(run, self.losers[node]):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


_PIECE = f"run string, block int, captures array<struct<{_CAPTURE.replace(' ', ':').replace(',:', ',')}>>"
_PIECE_ARROW = [("run", pa.string()), ("block", pa.int32()), ("captures", pa.list_(_STRUCT))]


def _sorted_runs(longest: int, block: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a task's records into sorted runs of their captures, cut into blocks."""
    schema = pa.schema(_PIECE_ARROW)

    def as_run(captures: list[dict], number: int) -> Iterator[pa.RecordBatch]:
        captures.sort(key=order_key)
        name = f"{TaskContext.get().partitionId()}-{number}"
        for at in range(0, len(captures), block):
            yield pa.RecordBatch.from_pylist([{"run": name, "block": at // block, "captures": captures[at:at + block]}], schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        number = 0
        for batch in batches:
            for record, archive in zip(batch.column(0), batch.column(1).to_pylist()):
                held.append({**parsed_record(record.as_py())[0], "archive": archive})
                if len(held) == longest:
                    yield from as_run(held, number)
                    held, number = [], number + 1
        yield from as_run(held, number)

    return run


def _split_keys(pieces: DataFrame, blocks: int) -> list[tuple]:
    """The keys at which ranges begin, except the first: those of every so many blocks in order."""
    first = F.col("captures")[0]
    heads = pieces.select(*[first[c].alias(c) for c in ("url_key", "captured", "page_id")])
    order = [F.col("url_key").asc(), F.col("captured").asc(), F.col("page_id").asc_nulls_last()]
    chosen = with_place(heads, *order).where(F.col("place") % blocks == 0).collect()  # one row per range
    return sorted(order_key(r.asDict()) for r in chosen)


def _merged(key: tuple, pieces: pa.Table) -> pa.Table:
    runs: dict[str, list[tuple[int, list[dict]]]] = {}
    for piece in pieces.select(["run", "block", "captures"]).to_pylist():
        runs.setdefault(piece["run"], []).append((piece["block"], piece["captures"]))
    in_order = lambda blocks: (capture for _, captures in sorted(blocks, key=lambda b: b[0]) for capture in captures)
    merged = list(LoserTree([in_order(blocks) for blocks in runs.values()]))
    table = pa.Table.from_pylist(merged, pa.schema(list(_STRUCT)))
    span = pa.array([key[0].as_py()] * len(merged), pa.int32())
    return table.add_column(0, "place", pa.array(range(len(merged)), pa.int32())).add_column(0, "span", span)


def capture_history(spark: SparkSession, path: str, longest_run: int = RUN, block: int = BLOCK, range_blocks: int = RANGE_BLOCKS) -> DataFrame:
    """All captures of the archives in `path`, in the order of their URL key, time and page id.

    The order is that of (span, place): spans follow each other, and place
    counts the captures of a span from 0.
    """
    pieces = stored(_records(spark, path).mapInArrow(_sorted_runs(longest_run, block), _PIECE), "capture-runs")
    splits = _split_keys(pieces, range_blocks)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("span", pa.int32()), *_PIECE_ARROW])
        for batch in batches:
            for piece in batch.to_pylist():
                keys = [order_key(c) for c in piece["captures"]]
                span = bisect_right(splits, keys[0])
                at = 0
                while at < len(keys):
                    end = bisect_left(keys, splits[span]) if span < len(splits) else len(keys)
                    if end > at:
                        yield pa.RecordBatch.from_pylist([{**piece, "span": span, "captures": piece["captures"][at:end]}], schema)
                    at, span = end, span + 1

    return pieces.mapInArrow(cut, f"span int, {_PIECE}").groupBy("span").applyInArrow(_merged, f"span int, place int, {_CAPTURE}")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages as archives into the new folder `path` and return the ordered index of what the archives hold.

    One row per page, repeated pages and empty ones included; an empty table
    gives no rows. Other columns than page_id, url and html are ignored.
    """
    write_archives(pages, path)
    return capture_history(pages.sparkSession, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as the archives hold them: payload size and digest, and which page a revisit refers to."""
    index = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "archives"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive")
