"""Split JSON Lines files and JSON documents of any size into parsing units.

A *unit* is a non-blank line of a JSON Lines file, or the entire text of any other JSON file.
Most units are read by Spark's text reader. Units too large for a single string go through
:mod:`cartage.sources.json_index`, which changes the query plan but not the resulting records.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lead,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructType

from cartage.functions import json
from cartage.functions.columns import union_all
from cartage.functions.paths import file_group, in_file_groups
from cartage.functions.text import LINE_BREAK, first_non_blank_line, is_blank, strip_bom
from cartage.session import materialize, materialize_with_counts, prepare_for_json
from cartage.sources import json_pieces
from cartage.sources.json_index import JsonIndex, index_units
from cartage.sources.ranges import FILE_PATH, LargeFiles, SourceFile, unit_window
from cartage.sources.selection import FileSet, exceeds_size_limit, whole_text_limit

LAYOUT = "_layout"
LINES = "lines"
DOCUMENT = "document"


@dataclass(frozen=True)
class JsonUnits:
    """The units of a file set, with regular units in ``texts`` and oversized ones in ``index``.

    ``texts`` contains ``value``, ``LAYOUT``, ``FILE_PATH`` and any partition columns.
    """

    texts: DataFrame
    index: JsonIndex | None = None

    @property
    def file_columns(self) -> list[str]:
        return [name for name in self.texts.columns if name not in ("value", LAYOUT)]


def units_of_texts(texts: DataFrame, multiline: bool | None = None) -> DataFrame:
    """Split the whole-file text in ``value`` into units and add each file's ``LAYOUT``.

    Unless ``multiline`` is specified, a file is JSON Lines if its first non-blank line is valid
    JSON. Only that line is checked, so a later malformed line does not affect other records.
    """
    prepare_for_json(texts.sparkSession)
    text = col("value")
    is_jsonl = (
        _is_valid_json(first_non_blank_line(text))
        if multiline is None
        else lit(not multiline)
    )
    units = when(col(LAYOUT) == LINES, split(text, LINE_BREAK)).otherwise(array(text))
    return (
        texts.withColumn("value", strip_bom(text))
        .withColumn(LAYOUT, when(is_jsonl, LINES).otherwise(DOCUMENT))
        .withColumn("value", explode(units))
        .filter(~is_blank(text))
    )


def _is_valid_json(line: Column) -> Column:
    return json.parse(line).isNotNull()


def _lines_to_units(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(col("value"))).withColumn(LAYOUT, lit(LINES))


def read_json_units(
    files: FileSet,
    multiline: bool | None,
    split_arrays: bool = True,
    expected_schema: StructType | None = None,
) -> JsonUnits:
    """Read a file set as JSON units.

    ``split_arrays`` and ``expected_schema`` are used to validate oversized units.
    """
    prepare_for_json(files.spark)
    limit = whole_text_limit(files.spark)
    scan = files.lines() if multiline is False else files.whole_texts()
    to_units = (
        _lines_to_units
        if multiline is False
        else partial(units_of_texts, multiline=multiline)
    )
    large_files = files.large_files(scan, limit)
    if large_files is None:
        return JsonUnits(to_units(scan))

    def index_spans(spans: DataFrame, layout: str) -> DataFrame:
        units = spans.select("file", "start", "end", lit(layout).alias("layout"))
        return index_units(
            large_files, units, limit, split_arrays, expected_schema or StructType()
        )

    texts = [to_units(scan.filter(~exceeds_size_limit(limit)))]
    if multiline:
        pieces = [index_spans(large_files.whole, DOCUMENT)]
    else:
        spans, pieces = _index_large_files(
            large_files, limit, multiline is None, index_spans
        )
        lines = scan if multiline is False else files.lines()
        texts += map(
            _lines_to_units,
            _read_short_lines(
                lines.filter(exceeds_size_limit(limit)), large_files, spans
            ),
        )
    if not pieces:
        return JsonUnits(union_all(texts))
    index = JsonIndex(large_files, union_all(pieces))
    short_texts = index.short_texts().select(
        "file.*", "value", col("layout").alias(LAYOUT)
    )
    return JsonUnits(union_all([*texts, short_texts]), index)


def _index_large_files(
    large_files: LargeFiles, limit: int, detect_layout: bool, index_spans
) -> tuple[DataFrame, list[DataFrame]]:
    """Return line-aligned spans of large files, and index pieces for long lines and documents.

    ``is_long`` marks a span that is a single line of more than ``limit`` bytes. ``is_lines`` marks
    spans of JSON Lines files, and is null until the first non-blank line has been validated.
    """
    has_line_break = lead("start").over(unit_window()).isNotNull()
    spans = (
        large_files.cut(large_files.whole, partial(json_pieces.survey_lines, limit))
        .withColumn("end", col("end") - has_line_break.cast("int"))
        .withColumn("is_long", col("end") - col("start") > limit)
    )
    if detect_layout:
        probe = partial(json_pieces.first_filled_line, limit)
        probed = large_files.scan(large_files.whole, probe, "first long, value binary")
        line = col("value")
        is_jsonl = when(line.isNotNull(), _is_valid_json(line.cast("string")))
        spans = spans.join(
            probed.select("file", "first", is_jsonl.alias("is_lines")), "file"
        )
    else:
        spans = spans.withColumn("is_lines", lit(True))

    is_long_line = expr("is_long AND is_lines IS NOT FALSE")
    spans, n_long = materialize_with_counts(spans, "line-runs", is_long_line)
    pieces = [index_spans(spans.filter(is_long_line), LINES)] if n_long else []
    if detect_layout and n_long:
        validity = pieces[0].filter("start = unit").select("file", "start", "is_json")
        first_lines = spans.filter("start <= first AND first < end").join(
            validity, ["file", "start"]
        )
        spans = spans.join(first_lines.select("file", "is_json"), "file", "left")
        is_jsonl = coalesce("is_lines", "is_json", lit(True))
        spans = materialize(spans.withColumn("is_lines", is_jsonl), "line-runs")
        pieces = [
            pieces[0].join(spans.filter("is_lines AND start = 0"), "file", "left_semi")
        ]
    documents = spans.filter("NOT is_lines AND start = 0")
    if detect_layout and not documents.isEmpty():
        pieces.append(
            index_spans(
                large_files.whole.join(documents, "file", "left_semi"), DOCUMENT
            )
        )
    return spans, pieces


def _read_short_lines(
    lines: DataFrame, large_files: LargeFiles, spans: DataFrame
) -> Iterator[DataFrame]:
    """Yield DataFrames of the lines that are within the size limit.

    Files with an oversized line are read by byte range, because Spark's reader would load that
    line into memory.
    """
    group = file_group(col("file")[FILE_PATH])
    groups = spans.filter("is_long OR NOT is_lines").agg(collect_set(group)).first()[0]
    yield lines.filter(~in_file_groups(col(FILE_PATH), groups))

    def read_span(file: SourceFile, span: dict) -> Iterator[dict]:
        yield {"value": file.read(span["start"], span["end"])}

    if groups:
        needs_range_read = in_file_groups(col("file")[FILE_PATH], groups)
        short_spans = spans.filter("is_lines AND NOT is_long").filter(needs_range_read)
        texts = large_files.scan(short_spans, read_span, "value binary")
        split_lines = split(col("value").cast("string"), LINE_BREAK)
        yield texts.select("file.*", explode(split_lines).alias("value"))
