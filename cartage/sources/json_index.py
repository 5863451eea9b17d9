"""A structural index for reading one very large JSON document or line in parallel.

1. Tasks scan byte ranges for candidate commas, and a window selects those outside strings; see
   :mod:`cartage.sources.ranges`. These commas split a *unit* into *pieces* of a few megabytes at
   any nesting depth, so large objects are split just like arrays.
2. Each piece reports which brackets it closes and leaves open. A window per nesting level then
   derives the enclosing brackets and keys of every piece.
3. Wrapping a piece in those gives a standalone JSON text, a *fragment*. Fragments use the same
   parser as small files, so a unit is validated as a whole, by the same rules at any size.

The index has one row per piece, and no text is shuffled or stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    last,
    lead,
    least,
    length,
    lit,
    max_by,
    min_by,
    schema_of_variant,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cartage.functions import json
from cartage.functions.columns import with_cached_column
from cartage.functions.json_text import CORRUPT_RECORD_VARIANT_SCHEMA
from cartage.session import CASE_SENSITIVE_CONF, materialize, settings
from cartage.sources import json_pieces
from cartage.sources.json_records import NOT_AN_OBJECT, WRONG_TYPE
from cartage.sources.lines import sum_preceding
from cartage.sources.ranges import LargeFiles, SourceFile, unit_window


def index_units(
    large_files: LargeFiles,
    units: DataFrame,
    max_bytes: int,
    split_arrays: bool,
    expected_schema: StructType,
) -> DataFrame:
    """Split ``units``, which are spans with a ``layout``, into indexed pieces. Skip blank units.

    ``is_json`` tells whether the whole unit is valid JSON. Each ``part`` covers a corrupt unit,
    some short records, or one record; ``is_long`` marks parts larger than ``max_bytes``.
    ``fault`` is set for corrupt units and for long records with a type mismatch against
    ``expected_schema``. Each piece of a long record has its schema in ``shape``, and
    ``is_carrier`` marks long records that only wrap corrupt text.
    """
    spans = large_files.cut(units, json_pieces.survey_commas)
    brackets = large_files.scan(
        spans, json_pieces.open_brackets, "closed long, opened array<string>"
    )
    pieces = _with_open_brackets(brackets)
    starts_record = (col("start") == col("unit")) | (col("before") == array(lit("[")))
    pieces = _assign_parts(pieces, last_split_offset(starts_record), max_bytes)

    outlines = large_files.scan(pieces, json_pieces.outline, "value binary")
    parsed_df = json.with_parsed_json(outlines, "parsed", col("value").cast("string"))
    records = when(
        json.is_object(col("parsed")) | split_arrays, json.records(col("parsed"))
    )
    record = when(col("is_long"), get("records", 0))
    validated_df = with_cached_column(parsed_df, "records", records).select(
        *pieces.columns,
        (length("value") == 0).alias("is_blank"),
        col("parsed").isNotNull().alias("is_json"),
        col("records").isNotNull().alias("has_records"),
        schema_of_variant(record).alias("shape"),
        json.conforms_to_type(record, expected_schema).alias("fits"),
    )

    full_unit_window = Window.partitionBy("file", "unit")
    flag_columns = ("is_blank", "is_json", "has_records")
    validated_df = validated_df.withColumns(
        {name: bool_and(name).over(full_unit_window) for name in flag_columns}
    )
    is_valid = col("has_records")
    validated_df = _assign_parts(
        validated_df, when(is_valid, col("part")).otherwise(col("unit")), max_bytes
    )

    part_window = Window.partitionBy("file", "unit", "part")
    matches_schema = bool_and("fits").over(part_window)
    part_columns = {
        "fault": when(~is_valid, NOT_AN_OBJECT).when(~matches_schema, WRONG_TYPE),
        "is_carrier": bool_and(col("shape") == CORRUPT_RECORD_VARIANT_SCHEMA).over(
            part_window
        ),
        # An array that exceeds the limit only because of whitespace contains no long record.
        "is_long": expr("is_long AND (shape IS NOT NULL OR NOT has_records)"),
    }
    index = validated_df.filter("NOT is_blank").withColumns(part_columns)
    with settings(units.sparkSession, CASE_SENSITIVE_CONF):
        return materialize(index.drop("is_blank", "has_records", "fits"), "json-index")


def _with_open_brackets(pieces: DataFrame) -> DataFrame:
    """Add the brackets, with their keys, that are open ``before`` and ``after`` each piece.

    At each nesting level, use the bracket most recently opened by a preceding piece.
    """
    depth = col("depth")
    level = col("level")
    depth_delta = F.size("opened") - col("closed")
    max_depth = least(
        greatest(depth, depth + depth_delta, lit(0)), lit(json_pieces.OVERFLOW_DEPTH)
    )
    opened_at_level = get("opened", (level - depth + col("closed")).try_cast("int"))
    preceding_window = unit_window("level").rowsBetween(Window.unboundedPreceding, -1)
    last_opened = last(opened_at_level, ignorenulls=True).over(preceding_window)
    brackets_by_level = sort_array(collect_list(struct("level", "bracket")))
    return (
        pieces.withColumn("depth", sum_preceding(depth_delta, unit_window()))
        .withColumn("level", explode(sequence(lit(0), max_depth)))
        .withColumn("bracket", when(level < depth, last_opened))
        .groupBy("file", "unit", "layout", "start", "end")
        .agg(array_compact(brackets_by_level["bracket"]).alias("before"))
        .withColumn("after", coalesce(lead("before").over(unit_window()), array()))
    )


def _assign_parts(pieces: DataFrame, part_start: Column, max_bytes: int) -> DataFrame:
    size = F.max("end").over(Window.partitionBy("file", "unit", "part")) - col("part")
    return pieces.withColumn("part", part_start).withColumn("is_long", size > max_bytes)


def last_split_offset(is_boundary: Column) -> Column:
    """Return the start offset of the last piece, up to this one, where ``is_boundary`` is true."""
    return F.max(when(is_boundary, col("start"))).over(unit_window())


def merge_pieces(pieces: DataFrame, group_key: str, *extra_aggs: Column) -> DataFrame:
    """Merge consecutive pieces that share ``group_key`` into one span, adding ``extra_aggs``."""
    return pieces.groupBy("file", "unit", "layout", group_key).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        min_by("before", "start").alias("before"),
        max_by("after", "start").alias("after"),
        *extra_aggs,
    )


@dataclass(frozen=True)
class JsonIndex:
    """The ``pieces`` produced by :func:`index_units`, with methods to read them."""

    large: LargeFiles
    pieces: DataFrame

    def fragments(self, spans: DataFrame) -> DataFrame:
        """Add a ``value`` column with the JSON fragment of each piece or merged span."""
        fragments_df = self.large.scan(spans, json_pieces.fragment, "value binary")
        return fragments_df.withColumn("value", col("value").cast("string"))

    def short_texts(self) -> DataFrame:
        """Read the valid parts within the size limit. Arrays are split into smaller arrays."""
        pieces = self.pieces.filter("NOT is_long AND fault IS NULL")
        return self.fragments(merge_pieces(pieces, "part"))

    def long_parts(self) -> DataFrame:
        """Return the spans of long or corrupt parts, with ``fault`` and ``is_carrier`` columns."""
        status_aggs = (F.max(name).alias(name) for name in ("fault", "is_carrier"))
        return merge_pieces(
            self.pieces.filter("is_long OR fault IS NOT NULL"), "part", *status_aggs
        )

    def shapes(self) -> DataFrame:
        """Return the schema (``shape``) of each piece of every valid long record."""
        return self.pieces.filter("is_long AND fault IS NULL").select("shape")

    def whole_texts(self, parts: DataFrame) -> DataFrame:
        """Add the text of :meth:`long_parts` as ``value``. Each must fit in one task's memory."""

        def read_part(file: SourceFile, part: dict) -> Iterator[dict]:
            yield {"value": b"".join(iter_part_blocks(file, part))}

        text_df = self.large.scan(parts, read_part, "value binary")
        return text_df.withColumn("value", col("value").cast("string"))


def iter_part_blocks(file: SourceFile, part: dict) -> Iterator[bytes]:
    """Yield a part's bytes: a corrupt unit unchanged, or a record trimmed to its outer braces."""
    blocks = (block for _, block in file.blocks(part["start"], part["end"]))
    if part["fault"] == NOT_AN_OBJECT:
        yield from blocks
        return
    pending = None
    for block in blocks:
        if pending is None and b"{" not in block:
            continue
        text = block[block.index(b"{") :] if pending is None else pending + block
        trimmed = text.rstrip(b"] \t\r\n")
        pending = text[len(trimmed) :]
        yield trimmed
