"""Column pruning and predicate pushdown for text-based formats.

Parquet and ORC prune columns and skip row groups natively. Text readers still have to locate
every record, but can skip parsing those whose raw text cannot match the filter, and parse only
the requested fields of the rest.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StringType, StructType

from cartage.formats import CORRUPT_RECORD

# Predicates on a column and a literal that can only be true if the column contains the literal.
_LITERAL_PREDICATES = {"EqualTo", "EqualNullSafe", "StartsWith", "EndsWith", "Contains"}


@dataclass(frozen=True)
class PushdownSpec:
    """The ``fields`` a query uses (``None`` for all) and the substrings its rows must contain."""

    fields: frozenset[str] | None = None
    texts: tuple[str, ...] = ()

    def prune(self, schema: StructType) -> StructType:
        if self.fields is None:
            return schema
        return StructType(
            [field for field in schema if field.name.lower() in self.fields]
        )


def build_pushdown_spec(
    spark: SparkSession,
    schema: StructType,
    columns: Sequence[str] | None,
    where: Column | str | None,
) -> PushdownSpec:
    """Build a pushdown spec from the selected columns and filter.

    Nothing is pushed down if the filter references a column outside ``schema``.
    """
    nodes = []
    if where is not None:
        empty_df = spark.range(0).select(inline(array(lit(None).cast(schema))))
        try:
            condition = (
                empty_df.filter(where)
                ._jdf.queryExecution()
                .analyzed()
                .expressions()
                .head()
            )
        except AnalysisException:
            return PushdownSpec()
        nodes = json.loads(condition.toJSON())
    string_columns = {
        field.name.lower() for field in schema if field.dataType == StringType()
    }
    substrings = (
        tuple(
            _required_substrings(
                _build_expression_tree(iter(nodes)), string_columns - {CORRUPT_RECORD}
            )
        )
        if nodes
        else ()
    )
    referenced = {
        name.lower()
        for name in (*(columns or ()), *(node.get("name", "") for node in nodes))
    }
    return PushdownSpec(
        (
            None
            if columns is None or CORRUPT_RECORD in referenced
            else frozenset(referenced)
        ),
        substrings,
    )


def _build_expression_tree(nodes: Iterator[dict]) -> dict:
    """Rebuild an expression tree from Spark's pre-order list of nodes."""
    node = next(nodes)
    children = [_build_expression_tree(nodes) for _ in range(node["num-children"])]
    return {**node, "class": node["class"].rpartition(".")[2], "children": children}


def _required_substrings(node: dict, string_columns: set[str]) -> Iterator[str]:
    if node["class"] == "And":
        for child in node["children"]:
            yield from _required_substrings(child, string_columns)
    elif node["class"] in _LITERAL_PREDICATES:
        column, literal = node["children"]
        is_string_column = (
            column["class"] == "AttributeReference"
            and column["name"].lower() in string_columns
        )
        if is_string_column and literal["class"] == "Literal" and literal["value"]:
            yield literal["value"]
