"""Test exploding a nested JSON array into a flat table. The malformed inputs are synthetic."""

import json

import pytest

from cartage import CORRUPT_RECORD, read, rejected_records, transfer
from cartage.command import EXIT_REFUSED, main
from tests.support.tables import assert_same_rows, write_files, written_lines

USERS = [
    {"id": 1, "name": "a,]"},
    None,
    7,
    {"id": "two"},
    {"id": 3, "late": {"on": True}},
]
TRUNCATED_JSON = json.dumps({"users": USERS})[:-1]
FILES = {
    "big.json": json.dumps({"users": USERS, "id": 10}, indent=1),
    "few.json": '[{"id": 11, "users": []}, {"id": 12}]',
    "cut.json": TRUNCATED_JSON,
}


@pytest.fixture(params=["whole", "by range"])
def source(request, tmp_path):
    if request.param == "by range":
        request.getfixturevalue("tiny_memory")
    return write_files(tmp_path / "in", FILES)


def test_infers_columns_from_all_array_elements(spark, source):
    df = read(spark, "json", source, multiline=True, each="users", beside="id int")
    assert df.columns == ["_id", "pos", "id", "late", "name", CORRUPT_RECORD]
    expected = [
        (10, 0, "1", None, "a,]", None),
        (10, 1, None, None, None, None),
        (10, 2, None, None, None, "7"),
        (10, 3, "two", None, None, None),
        (10, 4, "3", [True], None, None),
        (11, None, None, None, None, None),
        (12, None, None, None, None, None),
        (None, None, None, None, None, TRUNCATED_JSON),
    ]
    assert_same_rows(df, expected)


def test_transfer_writes_or_rejects_every_element(spark, source, tmp_path):
    table = str(tmp_path / "out")
    options = {"each": "users", "schema": "id int, name string"}
    report = transfer(
        spark, "json", source, table, True, write_format="orc", read_options=options
    )
    counts = (
        report.result.rows_written,
        report.result.rows_rejected,
        report.result.rows_trimmed,
    )
    assert counts == (5, 3, 1)
    expected = [(0, 1, "a,]"), (1, None, None), (4, 3, None), *[(None, None, None)] * 2]
    assert_same_rows(read(spark, "orc", table), expected)
    assert_same_rows(
        rejected_records(spark, f"{table}/_rejected").select(
            "path", "record", "reason"
        ),
        [
            ("big.json", "7", "not_an_object"),
            ("big.json", '{"id":"two"}', "wrong_type"),
            ("cut.json", TRUNCATED_JSON, "not_an_object"),
        ],
    )


def test_resolves_collisions_between_keys_and_generated_columns(spark, tmp_path):
    text = '{"users": [{"pos": 5, "POS": 6, "_corrupt_record": "data", "a.b": 7}]}'
    df = read(spark, "json", write_files(tmp_path, {"a.json": text}), each="users")
    assert df.columns == [
        "_pos",
        "POS",
        f"_{CORRUPT_RECORD}",
        "a.b",
        "pos",
        CORRUPT_RECORD,
    ]
    assert df.collect() == [(0, 6, "data", 7, 5, None)]


def test_missing_array_produces_no_element_columns(spark, tmp_path):
    df = read(spark, "json", write_files(tmp_path, {"a.json": "{}"}), each="users")
    assert df.collect() == [(None, None)]


def test_cli_explodes_array_into_json_lines(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.json": '{"by": "me", "users": [{"id": 1}, {}]}'}
    )
    paths = [source, str(tmp_path / "out")]
    assert main(["json", *paths, "--each", "users", "--beside", "by string"]) == 0
    for invalid_args in (
        ["json", *paths, "--beside", "by string"],
        ["json", *paths, "--each", "users", "--beside", "by what"],
        ["custom", *paths, "--each", "users"],
    ):
        assert main(invalid_args) == EXIT_REFUSED
    assert sorted(written_lines(paths[1])) == [
        '{"by":"me","pos":0,"id":1}',
        '{"by":"me","pos":1}',
    ]
