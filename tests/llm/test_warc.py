import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from cartage import Refused
from cartage.llm import queries
from cartage.llm.warc import read_warc, write_warc
from tests.llm.corpus import make_edge_case_rows, make_prose, make_df
from tests.support.tables import assert_same_rows, read_rows

COLUMNS = ("page_id", "url", "html")


def reference_warc_records(rows, min_revisit_bytes=0):
    first_id_by_html = {}
    for page_id, _, html in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        first_id_by_html.setdefault(html or "", page_id)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = first_id_by_html.get(html or "")
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            page_id is not None
            and page_id > first_id
            and len(payload) >= min_revisit_bytes
        )
        record_type, refers_to = (
            ("revisit", first_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, record_type, refers_to


def make_pages(count):
    return [
        (7 * n - 50, f"http://site.test/{n}", make_prose(n if n % 3 else 0, 60))
        for n in range(count)
    ]


def read_archives(folder):
    return {file.name: file.read_bytes() for file in folder.glob("*.warc.gz")}


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trips_edge_case_rows(spark, no_broadcasts, tmp_path, min_revisit_bytes):
    rows = [
        (page_id, None, html) for page_id, html in make_edge_case_rows()
    ] + make_pages(30)
    rows += [
        (None, "", ""),
        (9008, "u", make_prose(0, 60)),
        (1, "http://a/ b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
    ]
    write_warc(
        make_df(spark, rows, COLUMNS),
        str(tmp_path),
        shard_bytes=4_000,
        min_revisit_bytes=min_revisit_bytes,
    )
    records_df = read_warc(spark, str(tmp_path))
    metadata_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(metadata_df, reference_warc_records(rows, min_revisit_bytes))
    assert_same_rows(
        records_df.filter("page_id IN (1, 9001)").select("url", "payload"),
        [
            ("http://a/%20b%0D%0AWARC-Type:%20x", b"\r\n\r\nWARC/1.1\r\n"),
            ("about:blank", b""),
        ],
    )


def test_file_rollover_is_ordered_and_independent_of_partitioning(spark, tmp_path):
    rows = make_pages(200)
    size_options = {"shard_bytes": 40_000, "file_bytes": 6_000}
    manifest_df = write_warc(
        make_df(spark, rows, COLUMNS), str(tmp_path / "a"), **size_options
    )
    files = manifest_df.orderBy("path").collect()
    write_warc(
        make_df(spark, rows[::-1], COLUMNS, partitions=7),
        str(tmp_path / "b"),
        **size_options,
    )
    archives = read_archives(tmp_path / "a")
    assert archives == read_archives(tmp_path / "b")
    assert {f.path: f.sha256 for f in files} == {
        name: hashlib.sha256(data).hexdigest() for name, data in archives.items()
    }
    assert len({file.path.split("-")[1] for file in files}) > 1
    assert all(file.size_bytes == len(archives[file.path]) <= 6_000 for file in files)
    assert all(
        previous.last_id < current.first_id
        for previous, current in zip(files, files[1:])
    )

    records = (
        b"".join(map(gzip.decompress, archives.values()))
        .decode()
        .split("WARC/1.1\r\n")[1:]
    )
    headers = [
        dict(line.split(": ", 1) for line in record.split("\r\n\r\n")[0].split("\r\n"))
        for record in records
    ]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    referenced_ids = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert referenced_ids < response_ids
    assert len({header["WARC-Record-ID"] for header in headers}) == 200 + len(files)


def test_duplicate_rows_get_distinct_record_ids(spark, tmp_path):
    rows = [(1, None, "x"), (1, "", "x"), (2, "u", "x"), (None, "u", "y")] * 2
    write_warc(make_df(spark, rows, COLUMNS), str(tmp_path))
    text = b"".join(map(gzip.decompress, read_archives(tmp_path).values())).decode()
    ids = set(re.findall("WARC-Record-ID: (.*)", text))
    assert len(ids) == len(rows) + 1
    assert set(re.findall("WARC-Refers-To: (.*)", text)) < ids


def test_output_is_committed_only_by_manifest(spark, tmp_path):
    # Simulate a partial file left by a killed run.
    (tmp_path / "pages-000009-0000.warc.gz").write_bytes(b"half a file")
    with pytest.raises(Refused, match="missing_source"):
        read_warc(spark, str(tmp_path))
    write_warc(make_df(spark, make_pages(5), COLUMNS), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 5
    with pytest.raises(Refused, match="destination_exists"):
        write_warc(make_df(spark, [], COLUMNS), str(tmp_path))

    # Deliberately corrupt a committed file.
    file = tmp_path / "pages-000000-0000.warc.gz"
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"200 OK", b"201 OK"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_warc(make_df(spark, [], COLUMNS), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_sample_tables(spark, sample_dir):
    rows = [
        tuple(page[name] for name in COLUMNS) for page in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.round_trip_archive(spark, sample_dir), reference_warc_records(rows)
    )
