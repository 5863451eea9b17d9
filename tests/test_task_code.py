"""Python task code must run on executors that do not have Cartage installed."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from cartage import read, transfer
from tests.support.tables import write_files

LOAD_WITHOUT_CARTAGE = """
import pickle, sys
sys.modules["cartage"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.mark.parametrize(
    "name, text",
    [("csv", 'a,"b\nc"\n' * 30), ("json", '{"a": [' + '{"b": 1},' * 30 + "{}]}")],
    ids=["csv", "json"],
)
def test_large_file_tasks_deserialize_without_cartage(
    spark, tmp_path, tiny_memory, monkeypatch, name, text
):
    dataframe_cls = type(spark.range(0))
    pickled_tasks = []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        pickled_tasks.append(cloudpickle.dumps(func))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    source = write_files(tmp_path / "in", {f"a.{name}": text})
    transfer(spark, name, source, str(tmp_path / "out"))
    assert read(spark, name, source).count() and pickled_tasks
    command = [sys.executable, "-c", LOAD_WITHOUT_CARTAGE]
    subprocess.run(command, input=pickle.dumps(pickled_tasks), check=True)
