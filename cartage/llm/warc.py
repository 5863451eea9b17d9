"""A deterministic, sharded WARC 1.1 writer for pages, and a reader for committed archives.

Shard boundaries depend only on ids and sizes, each shard is sorted by id, and every header is
derived from its record. The output is therefore byte-identical regardless of input partitioning,
and task retries are idempotent. Each file is renamed to its final path only once it is complete,
and the archive is committed by writing its manifest.
"""

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from cartage.errors import Refused
from cartage.functions.columns import named
from cartage.llm.batches import CHUNK_BYTES, iter_chunks, unpack, to_utf8
from cartage.llm.expressions import collection_literal
from cartage.session import get_total_cores, materialize
from cartage.skew import salted_join
from cartage.sources.storage import Location, WorkFolder, escape_glob
from cartage.sources.store import task_filesystem

MANIFEST_FOLDER = "manifest"

_MANIFEST_SCHEMA = "path string, n_records long, first_id long, last_id long, size_bytes long, sha256 string"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"

# Approximate header overhead per record.
_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 16
_READ_TASK_BYTES = 128 << 20


def write_warc(
    pages: DataFrame,
    destination: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    shard_bytes: int | None = None,
    captured_at: str = "1970-01-01T00:00:00Z",
    content_type: str = "text/html; charset=utf-8",
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per row under ``destination`` and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest integer id
    become response records, and the rest become revisit records that reference that id. Each
    record is a gzip member. Files roll over before exceeding ``file_bytes``, unless a single
    record exceeds it. Each shard holds about ``shard_bytes`` of payload; by default, shard size
    and count both grow with the square root of the input size. Raises ``Refused`` if the
    destination already has a manifest.

    Null payloads are treated as empty, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``; whitespace and control characters in URLs are percent-encoded. A row
    with a null id is always a response. Duplicate rows each get their own record and record id.
    Other columns are dropped, and empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    folder = Location(spark, destination)
    if (folder / MANIFEST_FOLDER).exists():
        raise Refused("destination_exists", f"{folder} already holds an archive")
    rows = pages.select(
        named(id_column).cast("long").alias("id"),
        make_valid_utf8(named(url_column).cast("string")).alias("url"),
        to_utf8(named(payload_column)).alias("payload"),
    )
    content_hash = unhex(sha2("payload", 256)).alias("content")
    digests = materialize(
        rows.select("id", "url", length("payload").alias("size"), content_hash),
        "digests",
    )
    boundaries = _compute_shard_boundaries(digests, shard_bytes)

    # Sort each revisit marker just before its page to avoid a join involving the payloads.
    combined = rows.unionByName(
        _find_revisits(digests, min_revisit_bytes), allowMissingColumns=True
    )
    sorted_rows = (
        combined.withColumn("shard", _shard_index(col("id"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(
            "shard", "id", col("refers_to").isNull(), "url", "payload"
        )
    )
    folder.make_folder()
    writer = _ShardWriter(
        *task_filesystem(folder),
        file_bytes,
        captured_at,
        content_type,
        compression_level,
    )
    staging = WorkFolder(folder / MANIFEST_FOLDER, "writing")
    try:
        manifest = sorted_rows.mapInArrow(writer.write, _MANIFEST_SCHEMA)
        manifest.hint("rebalance").write.parquet(staging.uri)
        staging.rename_to(folder / MANIFEST_FOLDER)
    finally:
        staging.discard()
    return read_manifest(spark, destination)


def read_manifest(spark: SparkSession, archive: str) -> DataFrame:
    """Read an archive's manifest, which has one row per file.

    Columns: ``path``, ``n_records``, ``first_id``, ``last_id``, ``size_bytes`` and ``sha256``.
    """
    manifest = Location(spark, archive) / MANIFEST_FOLDER
    if not manifest.exists():
        raise Refused("missing_source", f"{archive} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(escape_glob(manifest.uri))


def read_warc(
    spark: SparkSession, archive: str, *, with_payloads: bool = True
) -> DataFrame:
    """Stream records from the files in an archive's manifest, verifying their digests.

    Each row has ``page_id``, ``url``, ``record_type``, the full payload's ``payload_bytes`` and
    base32 SHA-1 ``payload_digest``, and ``refers_to`` (the original page id, for revisits).
    ``with_payloads`` adds each response's ``payload``. A corrupt or truncated file fails the read.
    """
    manifest = read_manifest(spark, archive)
    filesystem, root = task_filesystem(Location(spark, archive))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(
                filesystem, f"{root}/{entry['path']}", entry["n_records"]
            ):
                buffer.append(record if with_payloads else record | {"payload": None})
                buffered_bytes += (
                    _HEADER_BYTES + record["payload_bytes"] * with_payloads
                )
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    total_bytes = manifest.agg(F.sum("size_bytes")).first()[0] or 0
    n_tasks = max(get_total_cores(spark), math.ceil(total_bytes / _READ_TASK_BYTES))
    records = (
        manifest.select("path", "n_records")
        .repartition(n_tasks)
        .mapInArrow(read_files, _RECORD_DDL)
    )
    return records if with_payloads else records.drop("payload")


def _find_revisits(digests: DataFrame, min_revisit_bytes: int) -> DataFrame:
    eligible = digests.filter(
        (col("size") >= min_revisit_bytes) & col("id").isNotNull()
    )
    originals = (
        eligible.groupBy("content")
        .agg(F.min(struct("id", "url")).alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .selectExpr("content", "first.id AS refers_to", "first.url AS refers_to_url")
    )
    markers = salted_join(
        eligible.select("id", "content"),
        materialize(originals, "originals"),
        ["content"],
        "inner",
    )
    return markers.filter(col("id") > col("refers_to"))


def _compute_shard_boundaries(digests: DataFrame, shard_bytes: int | None) -> list[int]:
    """Return the starting id of each shard after the first, using a size-weighted hash sample.

    Spark's range partitioner resamples on every run, so its boundaries are not reproducible.
    """
    weight = col("size").cast("long") + _HEADER_BYTES
    if shard_bytes is None:
        shard_bytes = max(
            1 << 20, math.isqrt((digests.agg(F.sum(weight)).first()[0] or 0) << 16)
        )
    is_sampled = (
        pmod(xxhash64("id"), max(1, shard_bytes // _SAMPLES_PER_SHARD)) < weight
    )
    sampled_ids = (
        digests.filter(is_sampled)
        .select("id")
        .dropna()
        .distinct()
        .toArrow()["id"]
        .sort()
    )
    return sampled_ids.to_pylist()[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _shard_index(key: Column, boundaries: list[int]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])
    bounds = collection_literal(boundaries, "array<long>")
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(bounds, idx + step - 1) <= key, idx + step
        ).otherwise(idx),
    )


class _ShardWriter:
    """Writes sorted pages to archive files and yields their manifest rows."""

    def __init__(
        self,
        filesystem: arrow_fs.FileSystem,
        root: str,
        file_bytes: int,
        captured_at: str,
        content_type: str,
        compression_level: int,
    ):
        self._filesystem = filesystem
        self._root = root
        self._file_bytes = file_bytes
        self._captured_at = captured_at
        self._content_type = content_type
        self._level = compression_level

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(self._rows(batches), lambda row: row["shard"]):
            members = self._members(rows)
            member, file_index = next(members, None), 0
            while member is not None:
                entry, member = self._write_file(
                    f"pages-{shard:06d}-{file_index:04d}.warc.gz", member, members
                )
                file_index += 1
                entry["first_id"], entry["last_id"] = (
                    pa.scalar(entry[name], pa.int64())
                    for name in ("first_id", "last_id")
                )
                yield pa.RecordBatch.from_pylist([entry])

    @staticmethod
    def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_chunks(
                unpack(batch["payload"].fill_null(b""))[1], CHUNK_BYTES
            ):
                yield from batch[chunk].to_pylist()

    def _members(self, rows: Iterator[dict]) -> Iterator[tuple[int | None, bytes]]:
        for page_id, page_rows in groupby(rows, lambda row: row["id"]):
            markers, occurrences = {}, Counter()
            for row in page_rows:
                if row["refers_to"] is not None:
                    markers[row["content"]] = row
                else:
                    marker = (
                        markers.get(hashlib.sha256(row["payload"]).digest())
                        if markers
                        else None
                    )
                    yield page_id, self._page_record(row, marker, occurrences)

    def _write_file(
        self, name: str, member: tuple, members: Iterator[tuple]
    ) -> tuple[dict, tuple | None]:
        """Write gzip members up to the size limit; return the manifest row and the next member."""
        temp_path = f"{self._root}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = self._info_record(name)
        checksum = hashlib.sha256(warcinfo)
        entry = {
            "path": name,
            "n_records": 0,
            "first_id": member[0],
            "last_id": None,
            "size_bytes": len(warcinfo),
        }
        with self._filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as out:
            out.write(warcinfo)
            while member is not None:
                page_id, data = member
                if (
                    entry["n_records"]
                    and entry["size_bytes"] + len(data) > self._file_bytes
                ):
                    break
                checksum.update(data)
                entry["size_bytes"] += out.write(data)
                entry["n_records"] += 1
                entry["last_id"] = page_id
                member = next(members, None)
        self._filesystem.move(temp_path, f"{self._root}/{name}")
        return entry | {"sha256": checksum.hexdigest()}, member

    def _info_record(self, name: str) -> bytes:
        headers = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        block = b"software: cartage\r\nformat: WARC File Format 1.1\r\n"
        return self._record("warcinfo", _record_id(name), headers, block)

    def _page_record(
        self, page: dict, marker: dict | None, occurrences: Counter
    ) -> bytes:
        """Build a response record, or a revisit record if ``marker`` is given.

        ``occurrences`` counts earlier records for this page id whose record ids would collide.
        """
        payload = page["payload"]
        uri = _target_uri(page["url"])
        digest = _digest(payload)
        http_headers = (
            f"HTTP/1.1 200 OK\r\nContent-Type: {self._content_type}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        )
        headers = {
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            "Page-Id": page["id"],
        }
        # Pages with a null id are never referenced, so they can share one counter.
        counter_key = None if page["id"] is None else (uri, digest)
        record_id = _record_id(
            page["id"], uri, digest, *filter(None, [occurrences[counter_key]])
        )
        occurrences[counter_key] += 1
        if marker is None:
            return self._record(
                "response", record_id, headers, http_headers.encode() + payload
            )
        original_uri = _target_uri(marker["refers_to_url"])
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(marker["refers_to"], original_uri, digest),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": self._captured_at,
            "Refers-To-Page-Id": marker["refers_to"],
        }
        return self._record("revisit", record_id, headers, http_headers.encode())

    def _record(
        self, record_type: str, record_id: str, headers: dict, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self._captured_at,
            **headers,
            "WARC-Block-Digest": _digest(block),
            "Content-Length": len(block),
        }
        header_lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        )
        return gzip.compress(
            f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
            self._level,
            mtime=0,
        )


def _digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _record_id(*parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_URL
    )


def _read_file(
    filesystem: arrow_fs.FileSystem, path: str, n_records: int
) -> Iterator[dict]:
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=CHUNK_BYTES
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw, mode="rb")
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{path} holds something that is no WARC record")
            header_lines = iter(
                lambda: stream.readline().removesuffix(b"\r\n").decode(), ""
            )
            headers = dict(line.split(": ", 1) for line in header_lines)
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(4) != b"\r\n\r\n"
                or _digest(block) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(
                    f"record {headers['WARC-Record-ID']} of {path} is damaged"
                )
            if headers["WARC-Type"] != "warcinfo":
                n_records -= 1
                yield _parse_record(headers, block)
    if n_records:
        raise ValueError(f"{path} does not hold as many records as its manifest says")


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    page_id, refers_to = (
        headers.get(name) for name in ("Page-Id", "Refers-To-Page-Id")
    )
    digest = _digest(payload) if is_response else headers["WARC-Payload-Digest"]
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }
