"""Write pages to WARC archives with deduplicated payloads, and read archives that may be corrupt."""

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, count
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_filter, sha1, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.columns import named
from riskloom.llm.arrays import SLICE_BYTES, slice_batches
from riskloom.llm.skew import salted_lookup
from riskloom.llm.storage import create_file, open_file
from riskloom.runtime import checkpoint
from riskloom.sources.folders import Folder

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
REQUIRED_FIELDS = frozenset(
    ("warc-type", "warc-record-id", "warc-date", "content-length")
)
HTTP_HEADER_END = re.compile(BLANK_LINE)
# Headers have no length limit but contain no control characters, so matching those ends the search early on bad data.
HEADER_END = re.compile(BLANK_LINE + rb"|[\x00-\x08]")
ESCAPED_IN_HEADER = {code: f"%{code:02X}" for code in [*range(9), *b"\r\n"]}
READ_BYTES = 1 << 20
STEP_BYTES = 1 << 13
PAGE_BYTES = 1 << 23

ARCHIVE_BYTES = 1 << 30
# Larger blocks are validated and hashed as a stream instead of being loaded into memory.
HELD_BYTES = 1 << 29
ENTRY_OVERHEAD_BYTES = 256
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

ENTRIES = (
    "archive string, offset long, length long, damage string, record_type string, record_id string, url string, "
    "refers_to_record string, payload_bytes long, payload_digest string, fields map<string, string>, payload binary"
)


# Byte-level record encoding and recovery from corrupt archives


class Record(NamedTuple):
    """A validated record, read from ``length`` bytes at ``offset`` in its archive.

    The payload is the part of the block after any HTTP header. ``block`` is ``None`` if it was too large to load.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes | None
    payload_bytes: int
    payload_digest: str


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class MissingRecordsError(RuntimeError):
    """Raised when the number of records read does not match the number written."""


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def sha1_base32(data: bytes) -> str:
    return _base32(hashlib.sha1(data).digest())


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, as its own gzip member if compressed. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        ["WARC/1.1", *(line.translate(ESCAPED_IN_HEADER) for line in lines)]
    )
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, wbits=GZIP_WINDOW) if compress else record


class _BufferedSource:
    """Random-access byte reader with a single read-ahead buffer."""

    def __init__(self, fetch: Callable[[int, int], bytes], size: int):
        self._fetch, self.size = fetch, size
        self._buffer, self._start = b"", 0

    def read(self, offset: int, length: int) -> bytes:
        length = max(min(length, self.size - offset), 0)
        if (
            length
            and not self._start <= offset <= self._start + len(self._buffer) - length
        ):
            self._buffer, self._start = (
                self._fetch(offset, max(length, READ_BYTES)),
                offset,
            )
        return self._buffer[offset - self._start : offset - self._start + length]

    def find(self, pattern: re.Pattern, offset: int, stop: int) -> int:
        """Return the offset of the next match, capped at ``stop``. Matches must be no longer than a version line."""
        overlap = len(b"WARC/1.1\r\n")
        for start in range(offset, stop, STEP_BYTES):
            if match := pattern.search(self.read(start, STEP_BYTES + overlap)):
                return min(start + match.start(), stop)
        return stop


def _read_block(
    source: _BufferedSource, start: int, fields: dict[str, str], held_bytes: int
) -> tuple[bytes | None, int, str]:
    """Validate a block in chunks. Return it (``None`` if over ``held_bytes``) with its payload size and digest."""
    stop = start + int(fields["content-length"])
    chunk_offsets = range(start, stop, READ_BYTES)
    chunks = (
        source.read(offset, min(READ_BYTES, stop - offset)) for offset in chunk_offsets
    )
    # A corrupt content length can be huge, so check the record terminator before reading the remaining chunks.
    first_chunk = next(chunks, b"")
    if source.read(stop, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("record does not end at its length")
    payload_start = start
    if fields.get("content-type", "").startswith("application/http"):
        header_end = (
            start + first_chunk.index(BLANK_LINE)
            if BLANK_LINE in first_chunk
            else source.find(HTTP_HEADER_END, start, stop)
        )
        payload_start = min(header_end + len(BLANK_LINE), stop)

    algorithm, _, declared_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    block_hash = (
        hashlib.new(algorithm)
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )
    payload_hash = hashlib.sha1()
    buffered_chunks = []
    should_buffer = stop - start <= held_bytes
    for offset, chunk in zip(chunk_offsets, chain([first_chunk], chunks)):
        payload_hash.update(chunk[max(payload_start - offset, 0) :])
        if block_hash:
            block_hash.update(chunk)
        if should_buffer:
            buffered_chunks.append(chunk)
    if block_hash and declared_digest.rstrip("=") not in (
        block_hash.hexdigest(),
        _base32(block_hash.digest()).lower().rstrip("="),
    ):
        raise _CorruptRecordError("block digest differs")
    return (
        b"".join(buffered_chunks) if should_buffer else None,
        stop - payload_start,
        _base32(payload_hash.digest()),
    )


def _read_plain(source: _BufferedSource, offset: int, held_bytes: int) -> Record:
    if not VERSION_LINE.match(source.read(offset, STEP_BYTES)):
        raise _CorruptRecordError("no version line")
    start = source.find(HEADER_END, offset, source.size) + len(BLANK_LINE)
    header, terminator, _ = source.read(offset, start - offset).partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = [line.partition(":") for line in lines]
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    required = sorted(
        name.lower() for name, _, _ in parts if name.lower() in REQUIRED_FIELDS
    )
    if (
        not terminator
        or not all(colon for _, colon, _ in parts)
        or required != sorted(REQUIRED_FIELDS)
    ):
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("unusable content length")
    length = start - offset + int(fields["content-length"]) + len(BLANK_LINE)
    return Record(
        offset, length, fields, *_read_block(source, start, fields, held_bytes)
    )


class _GzipMember:
    """Random-access reader for a gzip member of any size, up to the point where decompression fails.

    An initial pass finds its uncompressed ``size``, its ``end`` offset in the archive and any error (``damage``).
    Only one page is cached; others are decompressed on demand from the decompressor state saved at their start.
    """

    def __init__(self, source: _BufferedSource, offset: int):
        self._source = source
        self._starts = []
        self._states = []
        self.size, self.end, self.damage = 0, offset, None
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        while not (decompressor.eof or self.damage):
            self._starts.append(self.size)
            self._states.append((decompressor.copy(), self.end))
            self._page, self.end, self.damage = self._inflate(
                decompressor, self.end, PAGE_BYTES
            )
            self.size += len(self._page)
        self._held = len(self._starts) - 1

    def _inflate(
        self, decompressor: Any, offset: int, length: int
    ) -> tuple[bytes, int, str | None]:
        """Return up to ``length`` decompressed bytes, the next archive offset and the error message, if any."""
        content = bytearray()
        while len(content) < length and not decompressor.eof:
            chunk = self._source.read(offset, STEP_BYTES)
            try:
                decompressed = decompressor.decompress(chunk, length - len(content))
            except zlib.error:
                return bytes(content), offset, "corrupt gzip member"
            if not (chunk or decompressed):
                return bytes(content), offset, "truncated gzip member"
            content += decompressed
            offset += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        return bytes(content), offset, None

    def fetch(self, offset: int, length: int) -> bytes:
        chunks, stop = [], min(offset + length, self.size)
        for page_index in range(
            bisect_right(self._starts, offset) - 1, bisect_right(self._starts, stop - 1)
        ):
            if page_index != self._held:
                decompressor, archive_offset = self._states[page_index]
                self._held, self._page = (
                    page_index,
                    self._inflate(decompressor.copy(), archive_offset, PAGE_BYTES)[0],
                )
            chunks.append(
                self._page[
                    max(offset - self._starts[page_index], 0) : stop
                    - self._starts[page_index]
                ]
            )
        return b"".join(chunks)

    def end_of(self, size: int) -> int:
        """Return the archive offset reached after decompressing the first ``size`` bytes of content."""
        page_index = bisect_right(self._starts, size) - 1
        decompressor, archive_offset = self._states[page_index]
        return self._inflate(
            decompressor.copy(), archive_offset, size - self._starts[page_index]
        )[1]


def _read_member(
    source: _BufferedSource, offset: int, held_bytes: int
) -> tuple[Iterable[Record | CorruptRange], int, str | None]:
    """Return a gzip member's entries, their end offset and any error after them. Entries share the member's range."""
    member = _GzipMember(source, offset)
    size, end = member.size, member.end
    if member.damage:
        size = n_valid = 0
        for entry in _scan(
            _BufferedSource(member.fetch, member.size), held_bytes, members=False
        ):
            if (
                isinstance(entry, CorruptRange)
                or "warc-block-digest" not in entry.fields
            ):
                break
            size, n_valid = size + entry.length, n_valid + 1
        # In a single-record member, the corruption must be in that record.
        if n_valid < 2:
            raise _CorruptRecordError(member.damage)
        end = member.end_of(size)
    content = _BufferedSource(member.fetch, size)
    entries = (
        _scan(content, held_bytes, members=False)
        if size
        else [CorruptRange(0, 0, "empty gzip member")]
    )
    return (
        (entry._replace(offset=offset, length=end - offset) for entry in entries),
        end,
        member.damage,
    )


def _scan(
    source: _BufferedSource, held_bytes: int, members: bool = True
) -> Iterator[Record | CorruptRange]:
    offset, corrupt_range = 0, None
    while offset < source.size:
        try:
            if members and source.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
                entries, end, trailing_error = _read_member(source, offset, held_bytes)
            else:
                record = _read_plain(source, offset, held_bytes)
                entries, end, trailing_error = [record], offset + record.length, None
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = source.find(RECORD_START, offset + 1, source.size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset = end
        corrupt_range = CorruptRange(end, 0, trailing_error) if trailing_error else None
    if corrupt_range:
        yield corrupt_range._replace(length=source.size - corrupt_range.offset)


def recover_records(
    stream: BinaryIO, size: int, held_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive. Together they cover every byte.

    A record must pass the gzip checksum, have a version line and a well-formed header, and match its content length
    and block digest. After a validation failure, reading resumes at the next valid gzip member or plain record.

    A member may contain any number of records, e.g. when a whole file was gzipped at once. If such a member is
    corrupt, the records before the corruption are recovered by verifying their block digests.
    """

    def fetch(offset: int, length: int) -> bytes:
        stream.seek(offset)
        return stream.read(length)

    return _scan(_BufferedSource(fetch, size), held_bytes)


# Writing and reading folders of archives


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    digest = _base32(page["digest"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["payload"] is None:
        original_id = _record_id(page["first_id"], digest)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
    return encode_record(
        fields,
        HTTP_HEADER.format(page["size"]).encode() + (page["payload"] or b""),
        compress,
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the smallest page id for each duplicated payload as ``first_id``, and set revisit payloads to null."""
    payload = coalesce("html", lit("")).cast("binary")
    payload_columns = {
        "payload": payload,
        "size": F.length(payload),
        "digest": unhex(sha1(payload)),
    }
    hashed_pages = pages.select(
        col("page_id").cast("long"), "url", *named(payload_columns)
    )
    by_digest = hashed_pages.where(col("size") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined = salted_lookup(
        hashed_pages,
        digest_stats.where(col("copies") > 1).drop("copies"),
        "digest",
        "page_id",
    )
    is_response = col("first_id").isNull() | col("first_id").eqNullSafe(col("page_id"))
    return joined.withColumn("payload", when(is_response, col("payload")))


def write_archives(
    pages: DataFrame,
    out: Folder,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    archive_bytes: int = ARCHIVE_BYTES,
    date: datetime | None = None,
) -> Folder:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new version of ``out`` and return that version.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the response record and the rest
    get revisit records. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids rank last.
    Duplicate rows produce identical records. Other columns are ignored, and empty input produces no archives.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    with out.new_version() as version:
        folder = version.create()

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                page
                for batch in slice_batches(batches, "payload")
                for page in batch.to_pylist()
            )
            records = (_encode_page_record(page, timestamp, compress) for page in rows)
            for file_index, first_record in zip(count(), records):
                name = f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc{'.gz' * compress}"
                with create_file(f"{folder}/{name}") as archive:
                    archive.write(first_record)
                    n_records = 1
                    while archive.tell() < archive_bytes and (
                        record := next(records, None)
                    ):
                        archive.write(record)
                        n_records += 1
                    size = archive.tell()
                yield pa.record_batch(
                    {"archive": [name], "size": [size], "n_records": [n_records]}
                )

        manifest = deduplicated.mapInArrow(
            write_partition, "archive string, size long, n_records long"
        )
        manifest.write.parquet(f"{version.path}/manifest")
    return version


def _entry_to_row(entry: Record | CorruptRange) -> dict:
    byte_range = {"offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        return {**byte_range, "damage": entry.reason}
    fields, block = entry.fields, entry.block
    is_revisit = fields["warc-type"] == "revisit"
    declared_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return byte_range | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": None if is_revisit else entry.payload_bytes,
        "payload_digest": declared_digest if is_revisit else entry.payload_digest,
        "fields": fields,
        "payload": (
            None
            if is_revisit or block is None
            else block[len(block) - entry.payload_bytes :]
        ),
    }


def recover_archives(folder: Folder, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Return all valid records and corrupt ranges in the ``.warc`` and ``.warc.gz`` files under ``folder``.

    Every row has ``archive``, ``offset`` and ``length``. Corrupt ranges add only the failure reason, in ``damage``.
    Tasks stream whole archives one record at a time. Records larger than ``held_bytes`` are still validated and
    returned with their metadata, but their ``payload`` is null.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRIES))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with open_file(uri) as stream:
                rows, buffered_bytes = [], 0
                for entry in recover_records(stream, stream.size(), held_bytes):
                    rows.append({"archive": uri, **_entry_to_row(entry)})
                    buffered_bytes += (
                        len(rows[-1].get("payload") or b"") + ENTRY_OVERHEAD_BYTES
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # Select only the paths, so Spark lists the files and partitions them by size without reading their contents.
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = folder.spark.read.load(folder.path, "binaryFile", **options)
    return files.select(col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, ENTRIES
    )


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges and their failure reasons."""
    return entries.where(col("damage").isNotNull()).select(
        "archive", "offset", "length", "damage"
    )


def index_records(entries: DataFrame) -> DataFrame:
    """Return an index of response and revisit records with their locations and ``page_id``, excluding payloads."""
    page_id = col("fields")["warc-page-id"].try_cast("long")
    records = entries.where(col("record_type").isin("response", "revisit"))
    return records.withColumn("page_id", page_id).drop("damage", "fields", "payload")


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Look up each revisit's original ``payload_bytes`` and page id (``refers_to``); both are null if unmatched."""
    responses = index.where(col("record_type") == "response")
    revisits = index.where(col("record_type") == "revisit")
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("original_bytes"),
    )
    joined = salted_lookup(revisits, originals, "refers_to_record", "record_id")
    resolved = joined.withColumn("payload_bytes", col("original_bytes")).drop(
        "original_bytes"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def read_archived_pages(archives: Folder, quarantine: Folder) -> DataFrame:
    """Read page metadata from the archives written by :func:`write_archives`, without keeping payloads in memory.

    Corrupt ranges are written to a new version of ``quarantine``. Raises :class:`MissingRecordsError` if the record
    count does not match the manifest; :func:`recover_archives` can still read the remaining records.
    """
    page_field = map_filter("fields", lambda name, _: name == "warc-page-id")
    entries = checkpoint(
        recover_archives(archives, held_bytes=0).withColumn("fields", page_field)
    )
    with quarantine.new_version() as log:
        quarantine_log(entries).write.parquet(log.path)
    index = index_records(entries)
    n_written = (
        archives.spark.read.parquet(f"{archives.path}/manifest")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )
    if (n_read := index.count()) != n_written:
        raise MissingRecordsError(
            f"{n_read} of {n_written} records came back; the gaps are listed in {log.path}"
        )
    return resolve_revisits(index)


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write pages to WARC archives under ``out`` and read back their metadata, logging any corrupt ranges."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = Folder.at(spark, out)
    records = read_archived_pages(write_archives(pages, folder), folder / "quarantine")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# DuckDB SQL equivalent of archived_pages.
ARCHIVED_PAGES_SQL = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), quintets AS (
    SELECT *, [(('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) & 31 FOR n IN range(32)] AS digits
    FROM digests
)
SELECT page_id, payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1) FOR digit IN digits], '')
        AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM quintets"""
