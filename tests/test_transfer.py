"""Tests for transfer output, reporting, and data safety when a transfer is rejected or fails."""

import pickle
from pathlib import Path

import pytest
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col

from cartage import ObjectStore, Refused, WriteFailed, migrate_tree, read, transfer
from cartage.command import Command, main
from cartage.session import settings
from cartage.sources.store import check_bucket_name, s3_client
from tests.support.tables import (
    assert_same_rows,
    snapshot_files,
    write_files,
    written_lines,
)


@pytest.fixture
def source(tmp_path):
    return write_files(
        tmp_path / "data" / "in", {"a.txt": "one\ntwo\n", "sub/b.txt": "three"}
    )


def test_transfers_between_local_and_s3_in_all_directions(
    spark, store, source, tmp_path
):
    destinations = [f"{store.new_bucket(name)}/lines" for name in ("first", "second")]
    destinations += [str(tmp_path / "down"), str(tmp_path / "last")]
    write_files(destinations[-1], {"old.txt": "old"})
    for read_path, write_path in zip([source, *destinations], destinations):
        assert transfer(spark, "text", read_path, write_path).result.rows_written == 2
    assert written_lines(destinations[-1]) == ["one", "two"]
    assert not Path(destinations[-1], "old.txt").exists()


@pytest.mark.parametrize(
    ("file_format", "read_path", "write_path", "reason"),
    [
        ("text", "in", "in", "destroys_source"),
        ("text", "in", "in/../in/", "destroys_source"),
        ("text", "in", ".", "destroys_source"),
        ("text", "in", "link", "destroys_source"),
        ("text", "in/a", "in", "destroys_source"),
        ("text", "in/*/*", "in/sub", "destroys_source"),
        ("custom", "in", "in/sub", "destroys_source"),
        ("text", "in", "file", "destination_is_file"),
        ("text", "in", "file/below", "destination_is_file"),
        ("text", "absent", "out", "missing_source"),
        ("json", "in", "out", "no_input_files"),
    ],
)
def test_rejected_transfer_leaves_files_unchanged(
    spark, source, file_format, read_path, write_path, reason
):
    data_dir = Path(
        write_files(Path(source).parent, {"file": "kept", "out/old.txt": "kept"})
    )
    (data_dir / "link").symlink_to(source)
    before = snapshot_files(data_dir)
    with pytest.raises(Refused) as exc_info:
        transfer(
            spark, file_format, f"{data_dir}/{read_path}", f"{data_dir}/{write_path}"
        )
    assert exc_info.value.reason == reason
    assert snapshot_files(data_dir) == before


def test_allows_unread_source_subfolder_as_destination(spark, source):
    transfer(spark, "text", source, f"{source}/sub")
    assert written_lines(f"{source}/sub") == ["one", "two"]


def test_bucket_is_created_only_on_request(spark, store, source):
    destination = f"{store.missing_bucket('fresh')}/lines"
    with pytest.raises(Refused, match="no_destination_bucket"):
        transfer(spark, "text", source, destination, store=store)
    transfer(spark, "text", source, destination, store=store, create_bucket=True)
    assert read(spark, "text", destination).count() == 2


@pytest.mark.parametrize(
    "name", ["ab", "Upper", "a..b", "-ab", "10.0.0.1", "a" * 64, "abc\n"]
)
def test_rejects_invalid_bucket_names(name):
    with pytest.raises(Refused, match="bad_bucket_name"):
        check_bucket_name(name)


def test_connection_configures_hadoop_and_tasks_and_hides_credentials_in_repr(spark):
    # The endpoint and credentials are dummy values.
    connection = ObjectStore(
        "https://store.invalid:9000", "made-up-key", "made-up-secret"
    )
    conf_keys = [f"fs.s3a.{name}" for name in ("endpoint", "access.key", "secret.key")]
    with settings(spark, dict.fromkeys([*conf_keys, "fs.s3a.path.style.access"], "")):
        connection.connect(spark)
        assert spark.conf.get("fs.s3a.endpoint") == "https://store.invalid:9000"
        assert spark.conf.get("fs.s3a.secret.key") == "made-up-secret"
        assert spark.conf.get("fs.s3a.path.style.access") == "true"
        pickled_client = pickle.dumps(s3_client(spark, "bucket"))
        assert (
            b"store.invalid:9000" in pickled_client and b"made-up-key" in pickled_client
        )
    assert "made-up" not in repr(connection)


@pytest.fixture
def client_calls(monkeypatch):
    """Mock Arrow's S3 client and record the path and client options of each create_dir call."""
    calls = []

    class FakeClient:
        def __init__(self, **options):
            self.options = options

        def create_dir(self, path):
            calls.append((path, self.options))

    monkeypatch.setattr(arrow_fs, "S3FileSystem", FakeClient)
    return calls


def test_create_bucket_uses_keys_from_credential_store(spark, tmp_path, client_calls):
    # The endpoint and credentials are dummy values.
    keystore_conf = {
        "hadoop.security.credential.provider.path": f"localjceks://file{tmp_path}/keys.jceks"
    }
    with settings(
        spark,
        keystore_conf
        | {"fs.s3a.endpoint": "store.invalid", "fs.s3a.access.key": "shared"},
    ):
        factory = getattr(
            spark._jvm, "org.apache.hadoop.security.alias.CredentialProviderFactory"
        )
        provider = factory.getProviders(
            spark._jsparkSession.sessionState().newHadoopConf()
        )[0]
        secret_conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(False)
        secret_conf.set("secret", "made-up-secret")
        provider.createCredentialEntry(
            "fs.s3a.bucket.fresh.secret.key", secret_conf.getPassword("secret")
        )
        provider.flush()
        ObjectStore().create_bucket(spark, "fresh")
    ((bucket, options),) = client_calls
    assert bucket == "fresh"
    assert (options["access_key"], options["secret_key"]) == (
        "shared",
        "made-up-secret",
    )
    assert (
        options["endpoint_override"] == "store.invalid"
        and options["allow_bucket_creation"]
    )


def test_create_bucket_rejects_hadoop_only_credentials(spark, client_calls):
    provider = "org.apache.hadoop.fs.s3a.auth.AssumedRoleCredentialProvider"
    with settings(spark, {"fs.s3a.aws.credentials.provider": provider}):
        with pytest.raises(Refused, match="unsupported_credentials"):
            ObjectStore().create_bucket(spark, "fresh")
    assert not client_calls


def test_cli_staged_upload_preserves_destination_on_failure(
    spark, store, source, tmp_path, capsys
):
    destination = f"{store.new_bucket('intake')}/lines"
    assert main(["text", source, destination]) == 0
    # The gzip file is deliberately invalid and comes after the rows that the preview reads.
    corrupt_source = write_files(
        tmp_path / "broken", {"a.txt": "line\n" * 999, "b.txt.gz": "x"}
    )
    assert (
        main(
            ["text", corrupt_source, destination, "--name-filter", "*.txt*", "--staged"]
        )
        == 1
    )
    assert_same_rows(read(spark, "text", destination), [("one",), ("two",)])
    assert main(["text", source, destination, "--staged"]) == 0
    assert ".lines.replaced/" in capsys.readouterr().out


def test_migrate_tree_processes_each_folder_and_is_idempotent(spark, tmp_path):
    files = {
        "top.log.txt": "a\n\n",
        "top.txt": "",
        "k=v/a.json": '{"a":1}\nnoise',
        "k=v/_b.json": "{}",
        "k=v/deep er/b.json": '[\n{"b":2},{}]',
        ".hidden/c": "c",
    }
    source = write_files(tmp_path / "in", files)
    destination = tmp_path / "out"
    for _ in range(2):
        formats = {".json": "json", ".txt": "text", ".log.txt": "custom"}
        assert_same_rows(
            migrate_tree(spark, source, str(destination), formats),
            [
                (".", "custom", 1, 0, 2, 0),
                (".", "text", 1, 0, 0, 0),
                ("k=v", "json", 1, 1, 1, 1),
                ("k=v/deep er", "json", 1, 0, 2, 0),
                (".hidden", "custom", 0, 1, 0, 0),
            ],
        )
    migrated_lines = written_lines(
        destination / "source_format=json" / "source_folder=k%3Dv"
    )
    assert migrated_lines == ['{"_corrupt_record":"noise"}', '{"a":1}']
    with pytest.raises(Refused, match="destroys_source"):
        migrate_tree(spark, source, f"{source}/copy", formats)


def test_migrate_tree_handles_deep_paths_reserved_keys_and_failed_upload(
    spark, store, tmp_path
):
    deep_path = "/".join(f"level {n} of forty é" for n in range(40))
    lines = '{"source_folder":1}\n{"_corrupt_record":"data"}\n{"a":1,"_corrupt_record":2}\nnoise'
    source = write_files(
        tmp_path / "in", {f"{deep_path}/a/x.json": lines, f"{deep_path}/b/x.json": "{}"}
    )
    destination = f"{store.new_bucket('intake')}/tree"
    formats = {".json": "json"}
    expected_rows = [
        (f"{deep_path}/a", "json", 1, 0, 3, 1),
        (f"{deep_path}/b", "json", 1, 0, 1, 0),
    ]
    assert_same_rows(migrate_tree(spark, source, destination, formats), expected_rows)
    datasets_df = read(spark, "parquet", f"{destination}/_datasets", columns=["folder"])
    assert_same_rows(datasets_df, [row[:1] for row in expected_rows])

    before = snapshot_files(tmp_path / "store")
    # The gzip file is deliberately invalid.
    write_files(source, {"broken.gz": "x"})
    with pytest.raises(WriteFailed):
        migrate_tree(spark, source, destination, formats)
    assert snapshot_files(tmp_path / "store") == before


def test_failed_write_preserves_destination_and_can_be_retried(spark, source, tmp_path):
    destination = write_files(tmp_path / "out" / "lines", {"part-old.txt": "old\n"})
    before = snapshot_files(tmp_path / "out")

    def fail_on_second_line(df):
        return df.filter(assert_true(col("value") != "two", "no second line").isNull())

    with pytest.raises(WriteFailed, match="no second line"):
        transfer(spark, "text", source, destination, transform=fail_on_second_line)
    assert snapshot_files(tmp_path / "out") == before
    replaced_path = transfer(spark, "text", source, destination).result.displaced
    assert written_lines(destination) == ["one", "two"]
    assert written_lines(replaced_path.removeprefix("file:")) == ["old"]


def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, tiny_splits):
    lines = [f"line {n}" for n in range(50)]
    source = write_files(tmp_path / "in", {"a.txt": "\n".join(lines)})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task is lost after handing over its rows")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    report = transfer(
        spark, "text", source, str(tmp_path / "out"), transform=inject_task_failure
    )
    assert written_lines(tmp_path / "out") == sorted(lines)
    assert report.result.rows_written == len(lines)


def test_corrupt_records_bypass_transform(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.json": '{"n":1}\n{"n":2}\n{"n":\n'})
    report = transfer(
        spark,
        "json",
        source,
        str(tmp_path / "out"),
        transform=lambda df: df.filter("n > 1"),
    )
    assert written_lines(tmp_path / "out") == [
        '{"_corrupt_record":"{\\"n\\":"}',
        '{"n":2}',
    ]
    assert (report.result.rows_written, report.result.rows_carried) == (2, 1)


def test_report_shows_schema_and_twenty_truncated_rows(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": "abcdefghijklmnopqrstu\n" * 30})
    report = transfer(spark, "custom", source, str(tmp_path / "out"))
    assert_same_rows(report.preview, [("abcdefghijklmnopq...",)] * 20)
    assert "Value: string" in str(report) and "written: 30 rows" in str(report)


@pytest.mark.parametrize(
    ("write_path", "flags", "multiline", "create_bucket"),
    [
        ("/out", [], True, False),
        ("/out", ["FALSE"], False, False),
        ("/out", ["CreateBucket"], True, False),
        ("s3a://b/out", ["CreateBucket", "false"], False, True),
        ("s3a://b/out", ["false", "createbucket"], True, False),
        ("s3a://b/out", ["false", "false"], True, False),
    ],
)
def test_flags_apply_only_if_all_are_valid(write_path, flags, multiline, create_bucket):
    command = Command.parse(["JSON", "/in", write_path, *flags])
    assert command == Command("json", "/in", write_path, multiline, create_bucket)


@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (["json", "/in"], "missing_argument"),
        (["txt", "/in", "/out"], "unknown_format"),
        (["json", "/a.json", "/b.json", "/c.json", "/out"], "too_many_arguments"),
    ],
)
def test_cli_exits_with_reason_on_invalid_arguments(capsys, arguments, reason):
    assert main(arguments) == 2
    assert reason in capsys.readouterr().err


def test_cli_converts_folder_with_mixed_json_layouts(spark, tmp_path, capsys):
    files = {"lines.json": '{"a":1}\n{"a":2}', "document.json": '[\n  {"b": "x"}\n]\n'}
    source = write_files(tmp_path / "in", files)
    destination = str(tmp_path / "out")
    assert main(["json", source, destination, "--detect-layout", "--to", "csv"]) == 0
    assert written_lines(destination) == [",x", "1,", "2,"]
    assert "written: 3 rows" in capsys.readouterr().out
