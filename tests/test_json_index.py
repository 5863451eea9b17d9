"""Test JSON too large for one task against Python's parser, using synthetic and malformed input."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, expr, md5, spark_partition_id

from cartage import (
    CORRUPT_RECORD,
    Refused,
    describe_json_files,
    read,
    read_list,
    transfer,
)
from cartage.operators.accounting import audit_json_files
from cartage.session import settings
from cartage.sources import json_schema, selection
from tests.support import expected, grammar
from tests.support.tables import assert_same_rows, write_files, written_lines

STRINGS = ["", "é📘", '"', "\\", '\\"', "],", '{"a":[', "x\n", "\\" * 9, "long, " * 20]
CORRUPTION_TOKENS = ["", ",", "]", "}", "[", "{", '"', "\\", ":", "x", "\n"]


def random_value(rng, depth):
    if depth == 0 or rng.random() < 0.3:
        return rng.choice([*STRINGS, 1, -2.5, True])
    items = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 4))]
    return items if rng.random() < 0.5 else dict(zip(rng.sample(STRINGS, 4), items))


def random_roster(rng):
    """Return a JSON object string with shuffled and possibly duplicate keys."""
    users = [{"id": n, "more": random_value(rng, 2)} for n in range(rng.randint(0, 6))]
    variants = [users, users, [None, 7, *users], [], None, "none", {"id": [1, 2] * 9}]
    members = [
        ("users", rng.choice(variants)) for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    members += [
        ("by", rng.choice(STRINGS)),
        ("tags", STRINGS[:5]),
        ("x", random_value(rng, 3)),
    ]
    members += [("by", None)] * (rng.random() < 0.2)
    rng.shuffle(members)
    dump_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    text = ", ".join(
        f'"{key}" : {json.dumps(value, **dump_options)}' for key, value in members
    )
    return "{" + text.replace('"users"', rng.choice(['"users"', r'"users"'])) + "}"


def random_files(count):
    """Yield (name, content) for object, array and JSON Lines files; mutate every third file."""
    rng = random.Random(count)
    for n in range(count):
        rosters = [random_roster(rng) for _ in range(rng.randint(1, 2))]
        rosters += ["{}"] * rng.randint(0, 9)
        rng.shuffle(rosters)
        json_lines = "\r\n".join(
            doc.replace("\n", "") for doc in [*rosters, f"[{rosters[0]}]"]
        )
        text = rng.choice([random_roster(rng), f" [{','.join(rosters)}]\n", json_lines])
        if n % 3 == 0:
            pos = rng.choice(
                [pos for pos, character in enumerate(text) if character in '[]{},"']
            )
            text = (
                text[:pos]
                + rng.choice(CORRUPTION_TOKENS)
                + text[pos + rng.randint(0, 1) :]
            )
        yield f"{n}.json", rng.choice(["", "", "﻿", "\n"]) + text


LONG_STRING = '"' + "x" * 70 + '"'
EDGE_CASES = [
    f'[{{"a":{LONG_STRING}}},]',
    f'[,{{"a":{LONG_STRING}}}]',
    f'{{"a":[{LONG_STRING},,1]}}',
    f'{{"a":{LONG_STRING}}},{{}}',
    f'{{"a":[{LONG_STRING},1}}]',
    f'[{{"a":{LONG_STRING}}},1]',
    f'[{{"a":{LONG_STRING}}}]]',
    f"{LONG_STRING}\n{{}}",
    " " * 99,
    f'{{"a":{LONG_STRING[:-1]}\\x"}}',
    f'{{"a":{LONG_STRING},"b"}}',
    f'{{"a":{LONG_STRING}, ' + " " * 70 + "}",
]
FILES = dict(random_files(45)) | {
    f"edge-{n}.json": text for n, text in enumerate(EDGE_CASES)
}


def reference_units(content):
    """Return (text, records) for each line or document, with records set to None if corrupt."""
    layout, records = grammar.parse_json_units(content)
    nonblank_lines = [
        line for line in grammar.lines(content) if not grammar.is_blank(line)
    ]
    return zip(
        nonblank_lines if layout == "lines" else [content.removeprefix("﻿")], records
    )


def reference_file_stats(files):
    for path, content in files.items():
        layout, units = grammar.parse_json_units(content)
        yield path, layout, sum(len(unit or []) for unit in units), units.count(None)


@pytest.fixture
def folder(spark, tmp_path, tiny_memory):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        yield write_files(tmp_path / "in", ALL_FILES)


SPLIT_FILE_RECORDS = [random_roster(random.Random(n)) for n in range(12)]
ALL_FILES = FILES | {"split.json": f"[{','.join(SPLIT_FILE_RECORDS)}]"}
UNITS = [unit for content in ALL_FILES.values() for unit in reference_units(content)]


def test_copy_preserves_all_valid_and_corrupt_records(spark, folder, tmp_path):
    def normalize(value):
        if isinstance(value, dict):
            return str(
                sorted((k, normalize(v)) for k, v in value.items() if v is not None)
            )
        return (
            str(list(map(normalize, value))) if isinstance(value, list) else repr(value)
        )

    result = transfer(spark, "json", folder, str(tmp_path / "out")).result
    corrupt_rows = [
        {CORRUPT_RECORD: text} for text, records in UNITS if records is None
    ]
    expected_rows = corrupt_rows + [
        record for _, records in UNITS for record in records or []
    ]
    copied = map(json.loads, written_lines(tmp_path / "out"))
    assert sorted(map(normalize, copied)) == sorted(map(normalize, expected_rows))
    assert (result.rows_written, result.rows_carried) == (
        len(expected_rows),
        len(corrupt_rows),
    )
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_read_list_explodes_elements_with_parent_fields(spark, folder):
    expected_rows = [(*[None] * 5, text) for text, records in UNITS if records is None]
    for record in (record for _, records in UNITS for record in records or []):
        users = grammar.coerce_to_type(record.get("users"), list)
        parent_values = (
            record.get("by"),
            record.get("tags"),
            None if users is None else len(users),
        )
        if not users:
            expected_rows.append((*parent_values, None, None, None))
        for pos, user in enumerate(users or []):
            expected_rows.append(
                (
                    *parent_values,
                    pos,
                    [user.get("id")] if isinstance(user, dict) else None,
                    None,
                )
            )
    parent_schema = "by string, tags array<string>"
    df = read_list(
        spark, folder, "users", element="struct<id: int>", beside=parent_schema
    )
    assert_same_rows(df, expected_rows)


def test_counts_are_independent_of_size_threshold_at_parser_limits(
    spark, tmp_path, monkeypatch
):
    def make_nested_json(depth):
        return '{"a":[0,' * (depth // 2) + "0" + ",0]}" * (depth // 2)

    last_elements = {
        "digits": '{"n":' + "7" * 1200 + "}",
        "deep": make_nested_json(998),
        "too_deep": make_nested_json(1000),
        "too_long_key": '{"' + "k" * 60_000 + '":[1,2]}',
    }
    prefix = "[\n" + '{"n":1},' * 3000
    files = {f"{name}.json": f"{prefix}{last}]" for name, last in last_elements.items()}
    expected_rows = [
        (path, "document", *((0, 1) if "too" in path else (3001, 0))) for path in files
    ]
    folder = write_files(tmp_path, files | FILES)
    for limit in (selection.WHOLE_TEXT_BYTES, 800):
        monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", limit)
        assert_same_rows(
            audit_json_files(spark, folder),
            [*expected_rows, *reference_file_stats(FILES)],
        )


def test_validates_oversized_records_against_schema(spark, tmp_path, tiny_memory):
    valid, invalid = (
        json.dumps({"n": [*range(40), last], "s": "12"}) for last in (40, "x")
    )
    folder = write_files(tmp_path, {"good.json": valid, "bad.json": invalid})
    df = read(spark, "json", folder, multiline=True, schema="n array<int>, s string")
    assert_same_rows(df, [(list(range(41)), "12", None), (None, None, invalid)])


def test_preserves_value_of_21_million_characters(spark, tmp_path):
    """Use a full-size value because Spark's parsers enforce their own size limits."""
    body = "é, " * 7_000_000
    lines = ['{"id":1}', f'{{"id":2,"body":"{body}"}}', '{"id":3}']
    source = write_files(tmp_path / "in", {"a.json": "\n".join(lines)})
    report = transfer(spark, "json", source, str(tmp_path / "out"), False)
    assert (report.result.rows_carried, report.schema.names) == (
        0,
        ["body", "id", CORRUPT_RECORD],
    )
    assert written_lines(tmp_path / "out") == lines
    df = read(spark, "json", source, multiline=False).select("id", md5("body"))
    assert_same_rows(
        df, [(1, None), (2, hashlib.md5(body.encode()).hexdigest()), (3, None)]
    )


def test_copy_of_300_mib_object_preserves_all_array_elements(spark, tmp_path):
    n_users = 150_000
    note = json.dumps('a "note", {[' * 150)
    with (tmp_path / "huge.json").open("w") as file:
        file.write('{\n "users": [\n')
        file.writelines(
            f'  {{"id": {n}, "note": {note}}},\n' for n in range(n_users - 1)
        )
        file.write(
            f'  {{"id": {n_users - 1}, "note": {note}, "late": true}}\n ],\n "by": "me"\n}}'
        )
    assert (tmp_path / "huge.json").stat().st_size > 300 << 20

    report = transfer(
        spark, "json", str(tmp_path / "huge.json"), str(tmp_path / "out"), True
    )
    assert (report.result.rows_written, report.result.rows_carried) == (1, 0)
    assert report.schema["users"].dataType.elementType.names == ["id", "late", "note"]
    schemas = {"element": "struct<id: long, note: string>", "beside": "by string"}
    users_df = read_list(
        spark, str(tmp_path / "out"), "users", multiline=False, **schemas
    )
    is_valid = expr("element.id = pos AND by = 'me'")
    is_valid &= col("element.note") == json.loads(note)
    partition_counts = (
        users_df.filter(is_valid).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == n_users and len(partition_counts) > 2
    )


def test_describes_and_copies_one_million_distinct_keys(spark, tmp_path):
    bodies = (
        ",".join(f'"k{line}_{n}":{n}' for n in range(50)) for line in range(20_000)
    )
    source = write_files(
        tmp_path / "in", {"a.json": "\n".join(f"{{{body}}}" for body in bodies)}
    )
    schema_df = describe_json_files(spark, source, multiline=False)
    assert schema_df.groupBy("data_type").count().collect() == [("bigint", 1_000_000)]
    report = transfer(spark, "json", source, str(tmp_path / "out"), False)
    assert (
        report.result.rows_written == 20_000
        and len(report.schema) < 2 * json_schema.MAX_FIELDS
    )


def test_reads_wide_nested_object_as_string_and_rejects_too_many_columns(
    spark, tmp_path, monkeypatch
):
    records = (
        {"by_id": {f"u{n}": {"x": 1}}, "few": {"a": n}, f"c{n % 9}": 0}
        for n in range(1100)
    )
    lines = map(json.dumps, records)
    folder = write_files(tmp_path, {"a.json": "\n".join(lines)})
    df = read(spark, "json", folder).filter("few.a = 5").select("by_id", "c5")
    assert_same_rows(df, [('{"u5":{"x":1}}', 0)])
    monkeypatch.setattr(json_schema, "MAX_FIELDS", 8)
    with pytest.raises(Refused, match="too_many_fields"):
        read(spark, "json", folder)


def test_oversized_record_schema_matches_reference(spark, tmp_path, tiny_memory):
    rng = random.Random(1)
    content = json.dumps({f"k{n}": random_value(rng, 3) for n in range(20)})
    schema_df = describe_json_files(
        spark, write_files(tmp_path, {"a.json": content}), True
    )
    assert_same_rows(schema_df, expected.json_schema([{"content": content}]))
