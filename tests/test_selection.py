"""Tests for resolving a read path to files. The same rules apply to local folders and buckets."""

import gzip

import pytest

from cartage import Refused, list_files, read
from cartage.formats import TEXT
from cartage.sources import patterns, selection
from cartage.sources.selection import select_files
from cartage.sources.storage import Location
from tests.support.tables import assert_same_rows, write_files

# Each file contains its own path, so every row read identifies its source file.
PATHS = [
    "a.txt",
    "b c+%41.txt",
    "[1].txt",
    "A.TXT",
    "a.csv",
    "plain",
    "odd.zx",
    "_hidden.txt",
    ".hidden.txt",
    "_k=v.txt",
    "sub/c.txt",
    "sub/_SUCCESS",
    "sub/deep/d.txt",
    "folder.txt/e.txt",
    "_temporary/f.txt",
    "txt/g.csv",
    "s3a/h.txt",
]
TOP_LEVEL_TXT_PATHS = ["a.txt", "b c+%41.txt", "[1].txt"]
OTHER_EXTENSION_PATHS = ["A.TXT", "a.csv", "plain", "odd.zx"]
SUBFOLDER_PATHS = ["sub/c.txt", "folder.txt/e.txt", "txt/g.csv", "s3a/h.txt"]


@pytest.fixture(params=["folder", "bucket"])
def root(request, tmp_path, store):
    files = {path: path for path in PATHS}
    if request.param == "folder":
        return write_files(tmp_path / "in {a,b}", files)
    bucket = store.new_bucket("rules")
    write_files(tmp_path / "store" / bucket.removeprefix("s3a://") / "in", files)
    return f"{bucket}/in"


@pytest.mark.parametrize(
    ("file_format", "path", "selected"),
    [
        ("text", "", TOP_LEVEL_TXT_PATHS),
        ("TEXT", "/", TOP_LEVEL_TXT_PATHS),
        ("text", "/*", TOP_LEVEL_TXT_PATHS),
        ("text", "/a", ["a.txt"]),
        ("text", "/[1].txt", ["[1].txt"]),
        ("text", "/*.csv", ["a.csv"]),
        ("text", "/*/*", ["sub/c.txt", "folder.txt/e.txt", "s3a/h.txt"]),
        ("text", "/folder.txt", ["folder.txt/e.txt"]),
        ("text", "/z*", []),
        ("custom", "", TOP_LEVEL_TXT_PATHS + OTHER_EXTENSION_PATHS + SUBFOLDER_PATHS),
        ("custom", "/odd.zx", ["odd.zx"]),
        ("custom", "/su*", ["sub/c.txt"]),
    ],
)
def test_read_path_selects_expected_files(spark, root, file_format, path, selected):
    assert_same_rows(
        read(spark, file_format, root + path), [(file_path,) for file_path in selected]
    )


@pytest.mark.parametrize(
    ("file_format", "path", "reason"),
    [
        ("text", "/absent", "missing_source"),
        ("text", "/a.csv", "wrong_extension"),
        ("text", "/txt/g.csv", "wrong_extension"),
        ("text", "/A.TXT", "wrong_extension"),
        ("parquet", "", "no_input_files"),
        ("xml", "", "unknown_format"),
    ],
)
def test_read_rejects_invalid_path_or_format(spark, root, file_format, path, reason):
    with pytest.raises(Refused) as exc_info:
        read(spark, file_format, root + path)
    assert exc_info.value.reason == reason


@pytest.mark.parametrize("name", ["flat [1]", "day=1", "_hidden"])
def test_flat_folder_uses_same_selection_rules(spark, tmp_path, name):
    files = {path: path for path in PATHS if "/" not in path or path.startswith("_")}
    folder = write_files(tmp_path / name, files)
    for file_format, selected in (
        ("text", TOP_LEVEL_TXT_PATHS),
        ("custom", TOP_LEVEL_TXT_PATHS + OTHER_EXTENSION_PATHS),
    ):
        df = read(spark, file_format, folder, path_column="path")
        assert_same_rows(df, [(file_path, file_path) for file_path in selected])


@pytest.mark.parametrize(("folder", "path"), [("", ""), ("day/", "/*/*")])
def test_read_path_resolves_without_globbing(
    spark, tmp_path, monkeypatch, folder, path
):
    globs, count_matches = [], Location.count_matches

    def count_matches_spy(location, glob):
        globs.append(glob)
        return count_matches(location, glob)

    monkeypatch.setattr(Location, "count_matches", count_matches_spy)
    root = write_files(
        tmp_path, {f"{folder}{number}.txt": "line" for number in range(40)}
    )
    assert read(spark, "text", root + path).count() == 40
    assert select_files(spark, TEXT, root + path).globs == (f"file:{root}/{folder}",)
    assert not globs


def test_glob_matches_regardless_of_listing_position(spark, tmp_path):
    root = write_files(tmp_path, {f"{n % 9}/{n}/{n}.txt": str(n) for n in range(80)})
    assert_same_rows(
        read(spark, "text", f"{root}/*/*7/*"), [(str(n),) for n in range(7, 80, 10)]
    )
    for pattern in ("*/*/*.csv", "*/*/*/*", "*/*", "absent/*", "absent/*/*"):
        assert select_files(spark, TEXT, f"{root}/{pattern}").is_empty


@pytest.mark.parametrize("obstacle", ["too many folders", "only Hadoop can list"])
def test_falls_back_to_spark_when_tasks_cannot_expand_glob(
    spark, root, monkeypatch, obstacle
):
    if obstacle == "too many folders":
        monkeypatch.setattr(patterns, "MAX_FOLDERS", 1)
    else:
        for module in (patterns, selection):
            monkeypatch.setattr(module, "tasks_can_open", lambda _: False)
    selected = ["sub/c.txt", "folder.txt/e.txt", "s3a/h.txt"]
    assert_same_rows(
        read(spark, "text", f"{root}/*/*"), [(file_path,) for file_path in selected]
    )
    assert read(spark, "text", f"{root}/z*/*").isEmpty()


@pytest.mark.parametrize("ending", ["", ".gz"])
def test_multiline_json_preserves_partition_columns(spark, tmp_path, ending):
    document = b'{\n "a": 1\n}'
    files = {f"day=7/a.json{ending}": gzip.compress(document) if ending else document}
    df = read(
        spark, "json", write_files(tmp_path, files), name_filter=f"*.json{ending}"
    )
    assert_same_rows(df.select("a", "day"), [(1, "7")])


def test_path_column_identifies_source_file(spark, root):
    rows = read(spark, "custom", root, path_column="path").collect()
    assert rows and all(row.Value == row.path for row in rows)


def test_listing_includes_hidden_and_nested_files(spark, root):
    listing_df = list_files(spark, root).select("path", "size_bytes")
    assert_same_rows(listing_df, [(path, len(path)) for path in PATHS])


def test_distinguishes_missing_bucket_from_unknown_scheme(spark, store):
    with pytest.raises(Refused, match="no_source_bucket"):
        read(spark, "text", f"{store.missing_bucket('absent')}/in")
    with pytest.raises(Refused, match="unknown_scheme"):
        read(spark, "text", "nowhere://bucket/in")


def test_name_filter_finds_compressed_files_and_discovers_partitions(spark, tmp_path):
    files = {"day=007/a.txt.gz": gzip.compress(b"x\ny"), "day=8/b.txt": "skipped"}
    df = read(spark, "text", write_files(tmp_path, files), name_filter="*.txt.gz")
    assert_same_rows(df.select("day", "value"), [("007", "x"), ("007", "y")])


def test_splits_lines_only_on_cr_lf_and_crlf(spark, tmp_path):
    folder = write_files(tmp_path, {"a.txt": "\ufeffa,b \r\n\rc\x0cd\u2028e\n\nopen"})
    expected_rows = [("a,b ",), ("",), ("c\x0cd\u2028e",), ("",), ("open",)]
    assert_same_rows(read(spark, "text", folder), expected_rows)
