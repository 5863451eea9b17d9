"""Distributed schema inference for JSON records, using a table of field paths and types.

A record's *shape* is its Spark type string, such as ``OBJECT<id: STRING>``. Distinct shapes are
flattened into one row per field path, then aggregated to merge the types seen at each path.
This scales to feeds that use IDs as keys, and bounds the amount of data collected to the driver
to build a table schema.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cartage.errors import Refused
from cartage.session import (
    CASE_SENSITIVE_CONF,
    materialize,
    materialize_with_counts,
    settings,
)
from cartage.skew import salted_join

# Maximum number of fields in a table, across all nesting levels.
MAX_FIELDS = 10_000
# A nested object that exceeds the distinct key or depth limit is kept as a single value.
MAX_KEYS, MAX_DEPTH = 1_000, 50

# Bit flags for value types. _SHORT is a decimal of at most 15 digits, which a double preserves.
_OBJECT, _ARRAY, _STRING, _BOOLEAN, _WHOLE, _SHORT, _FRACTION, _MIXED = (
    1 << n for n in range(8)
)
_NUMERIC_MASK = _WHOLE | _SHORT | _FRACTION
_TYPE_FLAGS = {
    "VOID": 0,
    "OBJECT<": _OBJECT,
    "ARRAY<": _ARRAY,
    "STRING": _STRING,
    "BOOLEAN": _BOOLEAN,
    "BIGINT": _WHOLE,
    "DOUBLE": _FRACTION,
    "VARIANT": _MIXED,
    **{
        f"DECIMAL({precision}": _SHORT if precision <= 15 else _FRACTION
        for precision in range(39)
    },
}
_TOKEN = re.compile(r"(?:(`(?:[^`]|``)*+`|\w++): )?+([A-Z]++(?:<|\(\d++)?+)|>")

# A path is a list of segments: ".key" for an object field, or this marker for array elements.
_ELEMENTS = "[]"

# Shapes within these count and length limits are parsed on the driver to avoid extra Spark jobs.
_FEW_SHAPES, _SHORT_SHAPE = 1_000, 4_096

TypeFlagsByPath = Mapping[tuple[str, ...], int]


def _iter_field_paths(shape: str) -> Iterator[tuple[tuple[str, ...], int]]:
    """Yield each field path below the root of a shape, with its type flag."""
    parents = [()]
    for key, type_name in _TOKEN.findall(shape)[1:]:
        if not type_name:
            parents.pop()
            continue
        name = key[1:-1].replace("``", "`") if key.startswith("`") else key
        path = (*parents[-1], f".{name}" if key else _ELEMENTS)
        yield path, _TYPE_FLAGS[type_name]
        if type_name.endswith("<"):
            parents.append(path)


def _merge_shapes(shapes: list[str]) -> TypeFlagsByPath:
    flags_by_path = defaultdict(int)
    for shape in shapes:
        for path, flag in _iter_field_paths(shape):
            flags_by_path[path] |= flag
    return flags_by_path


def _aggregate_path_types(shapes: DataFrame, max_keys: int | None = None) -> DataFrame:
    """Aggregate the ``shape`` column into type flags (``kinds``) per field path (``steps``).

    Descendants of mixed-type paths are omitted. An object with more than ``max_keys`` keys is
    treated as mixed-type.
    """
    schema = pa.schema({"steps": pa.list_(pa.string()), "kinds": pa.int32()})

    def flatten_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags_by_path = _merge_shapes(batch["shape"].to_pylist())
            yield pa.record_batch(
                [list(flags_by_path), list(flags_by_path.values())], schema
            )

    distinct_shapes = shapes.select("shape").dropna().distinct()
    paths = distinct_shapes.mapInArrow(flatten_shapes, "steps array<string>, kinds int")
    paths = paths.groupBy("steps").agg(bit_or("kinds").alias("kinds"))
    flags, depth = col("kinds"), size("steps")
    is_opaque = (flags.bitwiseAND(_OBJECT | _ARRAY) > 0) & ~flags.isin(_OBJECT, _ARRAY)
    with settings(shapes.sparkSession, CASE_SENSITIVE_CONF):
        paths, n_opaque = materialize_with_counts(paths, "paths", is_opaque)
    if max_keys is not None:
        parents = paths.filter(depth > 1).groupBy(
            F.slice("steps", 1, depth - 1).alias("steps")
        )
        too_wide = (
            parents.count().filter(col("count") > max_keys).select("steps", lit(_MIXED))
        )
        flagged = (
            paths.union(too_wide).groupBy("steps").agg(bit_or("kinds").alias("kinds"))
        )
        paths, n_opaque = materialize_with_counts(flagged, "paths", is_opaque)
    if not n_opaque:
        return paths
    prefixes = transform(sequence(lit(1), depth - 1), lambda n: F.slice("steps", 1, n))
    ancestors = paths.filter(depth > 1).select(
        "steps", explode(prefixes).alias("ancestor")
    )
    opaque_paths = paths.filter(is_opaque).select(col("steps").alias("ancestor"))
    opaque_descendants = salted_join(ancestors, opaque_paths, ["ancestor"], "left_semi")
    return paths.join(opaque_descendants, "steps", "left_anti")


def describe_shapes(shapes: DataFrame) -> DataFrame:
    """Return ``field_path``, ``data_type`` and ``nullable`` per path, without collecting rows.

    Integers map to ``bigint`` and any other combination of numbers to ``double``. Other mixed
    types and all-null fields map to ``string``. A key containing dots is merged with the nested
    path of the same name.
    """
    flags = col("kinds")
    data_type = when(
        (flags > _WHOLE) & (flags.bitwiseOR(_NUMERIC_MASK) == _NUMERIC_MASK), "double"
    )
    type_names = {
        _OBJECT: "struct",
        _ARRAY: "array",
        _BOOLEAN: "boolean",
        _WHOLE: "bigint",
    }
    for flag, type_name in type_names.items():
        data_type = data_type.when(flags == flag, type_name)
    return (
        _aggregate_path_types(shapes)
        .groupBy(substr(array_join("steps", ""), lit(2)).alias("field_path"))
        .agg(bit_or("kinds").alias("kinds"))
        .select("field_path", data_type.otherwise("string").alias("data_type"))
        .withColumn("nullable", lit(True))
    )


class ShapeObserver:
    """Observes the ``shape`` column of ``rows`` while another Spark job evaluates them.

    Shapes are tracked in a bounded-size sketch, which is exact if they are few and short.
    :meth:`schema` re-evaluates the rows only when the sketch is insufficient.
    """

    def __init__(self, rows: DataFrame, *metrics: Column):
        self._unwatched, self._seen = rows, Observation()
        short_shape = f"if(octet_length(shape) <= {_SHORT_SHAPE}, shape, null)"
        # The sketch tracks far more items than it returns, so the counts sum to the total only if
        # no item was evicted.
        sketch = f"to_json(approx_top_k({short_shape}, {_FEW_SHAPES}, {4 * _FEW_SHAPES})) AS shapes"
        self.rows = rows.observe(
            self._seen, expr(sketch), expr("count(shape) AS n"), *metrics
        )

    def evaluate(self) -> None:
        """Trigger the observation. This materializes the rows, so they should be few or small."""
        with settings(self.rows.sparkSession, CASE_SENSITIVE_CONF):
            self._unwatched = materialize(self.rows, "shapes")

    @cached_property
    def measured(self) -> dict:
        """The observed values by name, including any additional ``metrics``."""
        return self._seen.get

    @cached_property
    def _kinds(self) -> TypeFlagsByPath:
        top_shapes = [
            entry for entry in json.loads(self.measured["shapes"]) if "item" in entry
        ]
        if sum(entry["count"] for entry in top_shapes) == self.measured["n"]:
            flags_by_path = _merge_shapes([entry["item"] for entry in top_shapes])
            if len(flags_by_path) <= MAX_KEYS:
                return flags_by_path
        paths = _aggregate_path_types(self._unwatched, MAX_KEYS).filter(
            size("steps") <= MAX_DEPTH
        )
        limited_paths = paths.orderBy(size("steps"), "steps").limit(MAX_FIELDS + 1)
        return {tuple(segments): flags for segments, flags in limited_paths.collect()}

    def schema(self, lossless: bool, may_cut: bool = False) -> StructType:
        """Return the schema inferred from all records, with fields sorted by name.

        Numeric fields with non-integer values become doubles, and mixed-type fields become strings.
        With ``lossless``, a variant is used wherever those would change a value's JSON type or
        digits. Raises ``Refused`` for more than ``MAX_FIELDS`` fields, unless ``may_cut`` is set.
        """
        if len(self._kinds) > MAX_FIELDS and not may_cut:
            detail = f"the records have over {MAX_FIELDS} fields; describe them and give a schema"
            raise Refused("too_many_fields", detail)
        return _build_schema(self._kinds, lossless)


def _build_schema(kinds: TypeFlagsByPath, lossless: bool) -> StructType:
    children = defaultdict(list)
    for path in sorted(kinds):
        children[path[:-1]].append(path)

    def build_struct(path: tuple) -> StructType:
        return StructType(
            [StructField(p[-1][1:], infer_type(p)) for p in children[path]]
        )

    def infer_type(path: tuple) -> DataType:
        flags = kinds[path]
        # No file format supports empty structs.
        if children[path] and len(path) < MAX_DEPTH and flags in (_OBJECT, _ARRAY):
            return (
                build_struct(path)
                if flags == _OBJECT
                else ArrayType(infer_type(*children[path]))
            )
        primitives = {
            0: StringType,
            _STRING: StringType,
            _BOOLEAN: BooleanType,
            _WHOLE: LongType,
        }
        if flags in primitives:
            return primitives[flags]()
        if lossless and flags != _SHORT:
            return VariantType()
        return DoubleType() if flags | _NUMERIC_MASK == _NUMERIC_MASK else StringType()

    return build_struct(())
