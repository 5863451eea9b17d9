"""Test the JSON reader against Python's parser using synthetic and malformed records."""

import gzip
import json
import random
from datetime import date

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartage import CORRUPT_RECORD, describe_json_files, read, transfer, write
from cartage.functions import json as json_functions
from cartage.jobs.tables import BOOK_SCHEMA, BOOK_KEYS
from cartage.operators.feeds import validate_lines
from cartage.sources import selection
from tests.support import grammar
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    write_files,
    written_lines,
)

VALUES = [
    '"text"',
    '""',
    '"12"',
    '"-1.5e3"',
    '"true"',
    '"NaN"',
    '"{}"',
    '"[x"',
    '"}"',
    '"\\u00e9\\n"',
    "12",
    "-0",
    "12.0",
    "1e2",
    "1E400",
    "-1E400",
    "9223372036854775808",
    "true",
    "null",
    "[]",
    '[1,"}"]',
    '{"id":1}',
]
KEYS = [*grammar.BOOK_TYPES, "ID", "other", "_unreadable_json"]
CORRUPTION_TOKENS = [
    "",
    "}",
    "{",
    "]",
    '"',
    "'",
    ",",
    " ",
    "\t",
    "\\",
    "0",
    "x",
    "{}",
    ",1",
]


def random_lines(count):
    """Yield JSON objects with valid and invalid types and duplicate keys; mutate about a third."""
    rng = random.Random(count)
    for _ in range(count):
        keys = rng.choices(KEYS, k=rng.randint(0, 3))
        line = "{" + ",".join(f'"{key}":{rng.choice(VALUES)}' for key in keys) + "}"
        if rng.random() < 1 / 3:
            pos = rng.choice([0, len(line), rng.randrange(len(line))])
            line = (
                line[:pos]
                + rng.choice(CORRUPTION_TOKENS)
                + line[pos + rng.randint(0, 1) :]
            )
        yield line


def test_validates_line_syntax_and_types_strictly(spark):
    lines = list(random_lines(8000))
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    validated_df = validate_lines(lines_df, BOOK_SCHEMA, BOOK_KEYS)
    expected = [
        (line, status, *values, status in ("loaded", "wrong_type"))
        for line, (status, values) in zip(lines, map(grammar.book_of_line, lines))
    ]
    assert_same_rows(
        validated_df.select("*", json_functions.is_single_object(col("line"))), expected
    )


LINES = '{"a":1}\n{"a":2}\n'
DOCUMENT = '[\n  {"a": 3},\n  {"a": 4}\n]\n'


@pytest.mark.parametrize(
    ("multiline", "numbers", "corrupt"),
    [
        (None, [1, 2, 3, 4], []),
        (True, [3, 4], [LINES]),
        (False, [1, 2, 4], ["[", '  {"a": 3},', "]"]),
    ],
)
def test_wrong_multiline_option_loses_no_data(
    spark, tmp_path, multiline, numbers, corrupt
):
    folder = write_files(tmp_path, {"lines.json": LINES, "document.json": DOCUMENT})
    expected = [(n, None) for n in numbers] + [(None, text) for text in corrupt]
    assert_same_rows(read(spark, "json", folder, multiline=multiline), expected)


def test_reads_all_records_from_oversized_files(spark, tmp_path, tiny_memory):
    records = [{"n": n, "inner": {"text": "x" * n}} for n in range(30)]
    files = {
        "lines.json": "\n" * 100 + "\n".join(map(json.dumps, records)),
        "document.json": json.dumps(records, indent=2),
        "small.json": json.dumps(records[0], indent=1),
    }
    expected = [
        (record["inner"], record["n"], None) for record in records * 2 + records[:1]
    ]
    assert_same_rows(read(spark, "json", write_files(tmp_path, files)), expected)


RECORDS = [{"n": n, "text": "é]}\n" * (n % 4)} for n in range(12)]
CONTENT_BY_LAYOUT = {
    "lines": "\ufeff\n" + "\r\n".join(map(json.dumps, RECORDS)) + "\nnoise",
    "document": json.dumps({"n": 100, "text": "x" * 99}, indent=1),
    "array": "\ufeff" + json.dumps(RECORDS, indent=1, ensure_ascii=False),
    "one_line_array": json.dumps(RECORDS) + "\n\n",
    "arrays_as_lines": "\n".join([json.dumps(RECORDS[:3])] * 2),
    "several_documents": "\n".join(json.dumps(record, indent=1) for record in RECORDS),
    "trailing_text": json.dumps(RECORDS, indent=1) + " x",
    "trailing_comma": json.dumps(RECORDS, indent=1)[:-1] + ",]",
    "scalar_element": json.dumps([*RECORDS, 1], indent=1),
    "not_a_number": json.dumps([*RECORDS, {"n": float("nan")}], indent=1),
    "cut_off": json.dumps(RECORDS, indent=1)[:-9],
    "empty_array": "[" + " " * 99 + "]",
    "blank": " \n" * 50,
}


@pytest.mark.parametrize("multiline", [None, True, False])
def test_results_are_independent_of_size_threshold(
    spark, tmp_path, monkeypatch, multiline
):
    files = {f"kind=a b/{name}.json": text for name, text in CONTENT_BY_LAYOUT.items()}
    files |= {
        f"{path}.gz": gzip.compress(text.encode()) for path, text in files.items()
    }
    folder = write_files(tmp_path, files)

    def read_all():
        return read(
            spark,
            "json",
            folder,
            name_filter="*.json*",
            multiline=multiline,
            path_column="file",
        )

    in_memory_rows = to_multiset(read_all())
    monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", 50)
    assert to_multiset(read_all()) == in_memory_rows
    assert len({row[-2] for row in in_memory_rows}) >= len(files) - 4


def test_oversized_malformed_file_is_copied_as_one_corrupt_record(
    spark, tmp_path, tiny_memory
):
    source = write_files(
        tmp_path / "in",
        {"cut.json": CONTENT_BY_LAYOUT["cut_off"], "good.json": '{"n":1}'},
    )
    result = transfer(spark, "json", source, str(tmp_path / "out"), True).result
    copied = list(map(json.loads, written_lines(tmp_path / "out")))
    assert copied == [{CORRUPT_RECORD: CONTENT_BY_LAYOUT["cut_off"]}, {"n": 1}]
    assert (result.rows_written, result.rows_carried) == (2, 1)


@pytest.mark.parametrize("tail", ["", "\nnoise"])
def test_preserves_keys_that_collide_with_internal_columns(spark, tmp_path, tail):
    line = '{"_fault":1,"_file_path":"keep me","_layout":2,"_unused":3,"origin":4}'
    source = write_files(tmp_path / "in", {"a.json": line + tail})
    transfer(
        spark, "json", source, str(tmp_path / "out"), rejects_to=str(tmp_path / "aside")
    )
    assert written_lines(tmp_path / "out") == [line]


@pytest.mark.parametrize(
    ("multiline", "written", "carried"), [(None, 1000, 0), (True, 1, 1)]
)
def test_explicit_schema_does_not_drop_records(
    spark, tmp_path, multiline, written, carried
):
    text = "".join(f'{{"n":{n}}}\n' for n in range(1000))
    source = write_files(tmp_path / "in", {"a.json": text})
    destination = tmp_path / "out"
    report = transfer(
        spark,
        "json",
        source,
        str(destination),
        multiline,
        read_options={"schema": "n int"},
    )
    assert (report.result.rows_written, report.result.rows_carried) == (
        written,
        carried,
    )
    assert multiline is None or json.loads(written_lines(destination)[0]) == {
        CORRUPT_RECORD: text
    }


def test_schema_inference_merges_fields_and_widens_mixed_types(spark, tmp_path):
    files = {
        "a.json": '{"n":1,"m":1,"s":{"x":1}}',
        "b.json": '{"n":1.5,"m":"x","s":{"y":[]}}',
    }
    df = read(spark, "json", write_files(tmp_path, files)).drop(CORRUPT_RECORD)
    assert df.schema.simpleString() == (
        "struct<m:string,n:double,s:struct<x:bigint,y:array<string>>>"
    )
    assert_same_rows(df, [("1", 1.0, (1, None)), ("x", 1.5, (None, []))])


def test_validates_expected_fields_at_every_depth(spark, tmp_path):
    invalid_lines = ['{"day":"soon"}', '{"tags":[1,"2"]}']
    lines = "\n".join(
        ['{"day":"2025-02-03","tags":[1,null],"more":true}', *invalid_lines]
    )
    folder = write_files(tmp_path, {"a.json": lines})
    df = read(spark, "json", folder, expect="day date, tags array<int>")
    expected = [
        (date(2025, 2, 3), [1, None], True, None),
        *((None, None, None, line) for line in invalid_lines),
    ]
    assert_same_rows(df, expected)


def test_copy_preserves_types_precision_and_case_sensitive_keys(spark, tmp_path):
    records = [
        {"id": 1, "ID": "upper", "size": "large", "deep": {"k": [1, "a", {"x": 2}]}},
        {"size": 12, "exact": 12345678901234567890123, "a.b": {"`": True}},
        {"size": {"width": 1.25}, "exact": 0.5, "value": "v", "_0": 1},
        {"price": 12.0, "long": 0.1234567890123456},
    ]
    lines = "\n".join(map(json.dumps, [*records, {"id": None, "deep": {"k": None}}]))
    source = write_files(tmp_path / "in", {"a.json": lines + "\nnoise"})
    for src, dst in (
        (source, tmp_path / "once"),
        (tmp_path / "once", tmp_path / "twice"),
    ):
        assert transfer(spark, "json", str(src), str(dst)).result.rows_carried == 1
        copied = list(map(json.loads, written_lines(dst)))
        assert len(copied) == 6 and '"price":12.0' in "".join(written_lines(dst))
        assert all(
            record in copied
            for record in [*records, {"deep": {}}, {CORRUPT_RECORD: "noise"}]
        )


FIELD_NAMES = st.sampled_from([*"aAb1é`\n", "a b", "x.y", ":<,>", "value", "select"])
SCALARS = st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.text(max_size=4)
NUMBERS = st.floats(allow_nan=False, allow_infinity=False) | st.sampled_from(
    [0.5, -12.25]
)
JSON_VALUES = st.recursive(
    SCALARS | NUMBERS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(FIELD_NAMES, inner, max_size=3),
    max_leaves=6,
)


def without_null_members(value):
    if isinstance(value, dict):
        return {
            key: without_null_members(item)
            for key, item in value.items()
            if item is not None
        }
    return list(map(without_null_members, value)) if isinstance(value, list) else value


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    records=st.lists(st.dictionaries(FIELD_NAMES, JSON_VALUES), min_size=3),
    as_array=st.booleans(),
)
def test_arbitrary_json_round_trips(spark, tmp_path_factory, records, as_array):
    numbered = [{**record, "n": n} for n, record in enumerate(records)]
    text = (
        json.dumps(numbered, indent=1)
        if as_array
        else "\n".join(map(json.dumps, numbered))
    )
    folder = write_files(tmp_path_factory.mktemp("any"), {"a.json": text})
    transfer(spark, "json", folder, f"{folder}/out")
    copied = sorted(
        map(json.loads, written_lines(f"{folder}/out")), key=lambda record: record["n"]
    )
    assert without_null_members(copied) == without_null_members(numbered)


@pytest.mark.parametrize(
    "line", ["{}", '{"a":{}}', '{"a":[{}],"b":{"c":{}}}', '{"":[[]]}']
)
def test_empty_objects_and_arrays_can_be_copied_and_converted(spark, tmp_path, line):
    source = write_files(tmp_path / "in", {"a.json": line})
    transfer(spark, "json", source, str(tmp_path / "copy"))
    assert written_lines(tmp_path / "copy") == [line]
    if line != "{}":
        transfer(spark, "json", source, str(tmp_path / "table"), write_format="parquet")
        assert read(spark, "parquet", str(tmp_path / "table")).count() == 1


@pytest.mark.parametrize("lossless", [False, True])
def test_malformed_line_does_not_affect_valid_lines(spark, tmp_path, lossless):
    """Fully valid JSON Lines input uses a fast path, which must match the fallback path."""
    lines = [
        f'{{"mixed":{value},"{index}":{value}}}' for index, value in enumerate(VALUES)
    ]
    text = "\ufeff" + "\r\n \t\n".join(
        [*lines, '{"0":null,"0":"last","deep":{"k":[null,1.5]}}']
    )
    for name, tail in (("flawless", ""), ("flawed", "\nnoise")):
        folder = write_files(tmp_path / name, {"a.json": text + tail})
        write(read(spark, "json", folder, lossless=lossless), "json", f"{folder}/out")
    corrupt_line = '{"_corrupt_record":"noise"}'
    valid_output, mixed_output = (
        written_lines(tmp_path / name / "out") for name in ("flawless", "flawed")
    )
    assert sorted([*valid_output, corrupt_line]) == mixed_output


def test_trusted_schema_violation_fails_the_job(spark, tmp_path):
    folder = write_files(tmp_path, {"a.json": '{"n":1}\n{"n":"x"}'})
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read(spark, "json", folder, schema="n int", trusted=True).collect()
    assert_same_rows(
        read(spark, "json", folder, schema="n int"), [(1, None), (None, '{"n":"x"}')]
    )


def test_copy_drops_only_null_members(spark, tmp_path):
    rng = random.Random(0)
    scalars = [
        "null",
        "null",
        "1.50",
        "1E400",
        '":null,"',
        r'"\"a\":null}"',
        "[null]",
        "{}",
    ]

    def make_object(depth):
        values = [
            *scalars,
            *([make_object(depth - 1), f"[{make_object(0)}]"] if depth else []),
        ]
        keys = rng.sample(["a", "null", "", r"\\", ",", "b"], rng.randint(0, 4))
        padding = rng.choice(["", " "])
        members = (f'"{key}"{padding}:{padding}{rng.choice(values)}' for key in keys)
        return f"{{{padding}" + f",{padding}".join(members) + "}"

    def parse_exact(line):
        return json.loads(line, parse_float=str)

    lines = [make_object(2) for _ in range(500)]
    duplicate_key_line = '{"a":1,"a":null}'
    source = write_files(
        tmp_path / "in", {"a.json": "\n".join([*lines, duplicate_key_line])}
    )
    transfer(spark, "json", source, str(tmp_path / "out"))
    copied = written_lines(tmp_path / "out")
    copied.remove(duplicate_key_line)
    assert sorted(map(str, map(parse_exact, copied))) == sorted(
        str(without_null_members(parse_exact(line))) for line in lines
    )


def test_copy_reports_schema_inferred_during_write(spark, tmp_path):
    nested_json = '{"k":' * 60 + "1" + "}" * 60
    files = {
        "a.json": '{"n":1,"s":{"long key to be cut":2}}\nnoise',
        "b.json": f'[{{"n":0.10}},{nested_json}]',
    }
    source = write_files(tmp_path / "in", files)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "copy")
    transfer(spark, "json", source, str(tmp_path / "out"), preview_rows=0)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("copy")) == 1
    assert nested_json in written_lines(tmp_path / "out")

    report = transfer(spark, "json", source, str(tmp_path / "out"))
    assert (
        report.schema.simpleString()
        == read(spark, "json", source).schema.simpleString()
    )
    assert len(report.preview) == 4
    assert ("null", "1", '{"long key to be ...', "null") in report.preview
    assert ("null", "null", "null", "noise") in report.preview


@pytest.mark.parametrize("multiline", [False, None])
def test_preview_is_collected_during_write(spark, tmp_path, multiline):
    lines = ["noise", *(f'{{"n":{n},"s":"{"x" * 50}"}}' for n in range(1, 100))]
    source = write_files(tmp_path / "in", {"a.json": "\n".join(reversed(lines))})
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", f"preview-{multiline}")
    report = transfer(spark, "json", source, str(tmp_path / "out"), multiline)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(f"preview-{multiline}")) == 1
    assert report.preview == [
        (str(n), "x" * 17 + "...", "null") for n in range(99, 79, -1)
    ]


def test_preview_reaches_limit_when_first_partition_is_too_small(
    spark, tmp_path, tiny_splits
):
    files = {f"{n}.json": f'{{"n":{n}}}'.ljust(60) for n in range(30)}
    source = write_files(tmp_path / "in", files)
    report = transfer(spark, "json", source, str(tmp_path / "out"), False)
    assert len({row.n for row in report.preview} & set(map(str, range(30)))) == 20


def test_record_with_whitespace_only_in_null_member_is_written_on_one_line(
    spark, tmp_path
):
    files = {"a.json": '{"a":1,"b":\nnull}', "b.json": '{"b": null,"a":2}'}
    transfer(
        spark, "json", write_files(tmp_path / "in", files), str(tmp_path / "out"), True
    )
    assert written_lines(tmp_path / "out") == ['{"a":1}', '{"a":2}']


def test_counts_rows_with_fields_not_in_schema(spark, tmp_path):
    lines = [
        '{"n":1}',
        '{"n":2,"x":null}',
        '{"n":3,"x":0}',
        '{"s":[{"a":1,"x":0}]}',
        '{"n":"4"}',
    ]
    source = write_files(tmp_path / "in", {"a.json": "\n".join(lines)})
    options = {"schema": "n int, s array<struct<a: int>>"}
    result = transfer(
        spark, "json", source, str(tmp_path / "out"), read_options=options
    ).result
    assert (result.rows_written, result.rows_trimmed, result.rows_carried) == (5, 2, 1)


@pytest.mark.parametrize(
    "files", [{}, {"a.json": ""}, {"a.json": " \n"}, {"a.json": "[]"}]
)
def test_files_without_records_have_no_fields(spark, tmp_path, files):
    source = write_files(tmp_path / "in", files)
    df = read(spark, "json", source)
    assert df.columns == [CORRUPT_RECORD] and df.isEmpty()
    assert describe_json_files(spark, source).isEmpty()
    report = transfer(spark, "json", source, str(tmp_path / "out"), allow_empty=True)
    assert (report.result.rows_written, report.preview) == (0, [])
