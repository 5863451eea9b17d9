"""Pure-Python reference implementations of the jobs, with tables given as lists of dicts."""

import re
from collections import Counter, defaultdict

from tests.support import grammar

EXTENSIONS = {
    "csv": ".csv",
    "json": ".json",
    "parquet": ".parquet",
    "avro": ".avro",
    "orc": ".orc",
    "text": ".txt",
    "custom": "",
}


def deduplicate_feed(feed):
    return list({row["line_id"]: row for row in feed}.values())


def parse_json_objects(feed):
    parsed = ((row, grammar.json_value(row["line"])) for row in feed)
    return [(row, record) for row, record in parsed if isinstance(record, dict)]


def json_schema(files):
    def infer_field(path, values):
        value_types = {type(value) for value in values if value is not None}
        if value_types == {dict}:
            yield path, "struct", True
            yield from infer_struct_fields(
                f"{path}.", [value for value in values if value is not None]
            )
        elif value_types == {list}:
            yield path, "array", True
            yield from infer_field(
                f"{path}[]", [item for value in values for item in value or []]
            )
        elif value_types and value_types <= {int, float}:
            yield path, "bigint" if value_types == {int} else "double", True
        else:
            yield path, "boolean" if value_types == {bool} else "string", True

    def infer_struct_fields(prefix, records):
        for key in {key for record in records for key in record}:
            yield from infer_field(
                prefix + key, [record.get(key) for record in records]
            )

    return infer_struct_fields(
        "", [r for file in files for r in grammar.parse_json_file(file["content"])]
    )


def multiline_losses(files):
    for file in files:
        text = file["content"].removeprefix("\ufeff")
        multiline_count = len(
            grammar.extract_json_records(grammar.parse_first_json_value(text)) or []
        )
        values = map(grammar.json_value, grammar.lines(text))
        jsonl_count = sum(
            len(grammar.extract_json_records(value) or []) for value in values
        )
        best_setting = (
            "either"
            if multiline_count == jsonl_count
            else str(multiline_count > jsonl_count).lower()
        )
        yield file["file_id"], multiline_count, jsonl_count, best_setting, max(
            jsonl_count - multiline_count, 0
        )


def csv_widths(files):
    for file in files:
        records = grammar.parse_csv_records(
            file["content"], file["path"].startswith("sheets/")
        )
        widths = [len(fields) for fields, _ in records]
        first_width = widths[0] if widths else None
        yield (
            file["file_id"],
            len(widths),
            first_width,
            sum(width < first_width for width in widths),
            sum(width > first_width for width in widths),
            sum(max(width - first_width, 0) for width in widths),
            sum(is_multiline for _, is_multiline in records),
        )


def schema_drift(feed):
    type_names = {
        bool: "boolean",
        int: "integer",
        float: "number",
        str: "string",
        list: "array",
    }
    timestamps_by_key = defaultdict(list)
    for row, record in parse_json_objects(deduplicate_feed(feed)):
        for key, value in record.items():
            json_type = (
                "null" if value is None else type_names.get(type(value), "object")
            )
            timestamps_by_key[row["sender"], key, json_type].append(row["sent_at"])
    for key, timestamps in timestamps_by_key.items():
        non_null = [ts for ts in timestamps if ts is not None]
        yield *key, len(timestamps), min(non_null, default=None), max(
            non_null, default=None
        )


def feed_fates(feed):
    for row in deduplicate_feed(feed):
        status, values = grammar.book_of_line(row["line"])
        yield row["line_id"], status, *values


def latest_books(feed):
    """Map each book id to the ten field values, line_id and sent_at of its latest valid line."""
    latest = {}
    oldest_first = sorted(
        feed, key=lambda r: (r["sent_at"] is not None, r["sent_at"], r["line_id"])
    )
    for row in oldest_first:
        status, values = grammar.book_of_line(row["line"])
        if status == "loaded" and values[0] is not None:
            latest[values[0]] = (*values, row["line_id"], row["sent_at"])
    return latest


def hourly_ingest_counts(feed):
    totals = defaultdict(Counter)
    for row in feed:
        if row["sent_at"] is not None:
            hour = row["sent_at"].replace(minute=0, second=0, microsecond=0)
            is_unparsable = grammar.book_of_line(row["line"])[0] == "not_an_object"
            totals[row["sender"], hour].update(
                lines=1, bytes=len(row["line"].encode()), bad=int(is_unparsable)
            )
    return [
        (*key, counts["lines"], counts["bytes"], counts["bad"])
        for key, counts in totals.items()
    ]


def load_stats(lines):
    counts_by_file = defaultdict(Counter)
    for row in lines:
        counts_by_file[row["file_name"]][
            grammar.parse_book_fields(row["line"].split("|"))[0]
        ] += 1
    return [
        (name, counts[None], counts["wrong_width"], counts["bad_value"])
        for name, counts in counts_by_file.items()
    ]


def _format_field(value):
    if isinstance(value, (bool, dict)):
        return grammar.to_compact_json(value)
    if isinstance(value, float):
        return grammar.format_java_double(value)
    if isinstance(value, bytes):
        return value.hex().upper()
    if getattr(value, "microsecond", 0):
        return str(value).rstrip("0")
    return "" if value is None else str(value)


def delimited_line(row):
    """Return the row as a pipe-delimited line, and whether it splits back into the same fields."""
    fields = list(map(_format_field, row.values()))
    return "|".join(fields), not any(re.search("[|\r\n]", field) for field in fields)


def resolve_read_pattern(read_path, extension, paths):
    """Resolve a read path to a glob pattern against ``paths``, or return None if unresolved."""
    stem = read_path.rstrip("/")
    if "*" in stem:
        return stem + extension if stem.endswith("*") else stem
    if any(path.startswith(f"{stem}/") for path in paths):
        return f"{stem}/*{extension}"
    if stem + extension in paths:
        return stem + extension
    return stem if stem in paths and stem.endswith(extension) else None


def select_paths(pattern, extension, paths):
    if pattern is None:
        return []
    prefix = pattern.partition("*")[0]
    matches = re.compile("[^/]*".join(map(re.escape, pattern.split("*")))).fullmatch
    return [
        path
        for path in paths
        if path.startswith(prefix)
        and (matches(path) or (extension == "" and matches(path.rpartition("/")[0])))
        and not grammar.is_hidden(path)
    ]


def transfer_sizes(requests, listing):
    sizes = {row["path"]: row["size_bytes"] for row in listing}
    for request in requests:
        extension = EXTENSIONS.get((request["file_type"] or "").lower())
        if extension is not None and request["read_path"] is not None:
            pattern = resolve_read_pattern(request["read_path"], extension, sizes)
            input_paths = select_paths(pattern, extension, sizes)
            yield request["request_id"], len(input_paths), sum(
                sizes[path] for path in input_paths
            )


def get_base_location(path):
    segments = path.split("/")
    wildcard_indices = [
        index for index, segment in enumerate(segments) if "*" in segment
    ]
    return "/".join(
        segments[: wildcard_indices[0]] if wildcard_indices else segments
    ).rstrip("/")


def _build_lineage_edges(requests):
    with_paths = (
        r
        for r in requests
        if r["read_path"] is not None and r["write_path"] is not None
    )
    edges = {
        r["request_id"]: (
            get_base_location(r["read_path"]),
            get_base_location(r["write_path"]),
        )
        for r in with_paths
    }
    return {
        request_id: edge for request_id, edge in edges.items() if edge[0] != edge[1]
    }


def data_lineage(requests):
    targets = defaultdict(set)
    for source, target in _build_lineage_edges(requests).values():
        targets[source].add(target)
    for origin in set(targets).difference(*targets.values()):
        visited, frontier, hops = {origin}, {origin}, 0
        while (
            frontier := {child for node in frontier for child in targets.get(node, ())}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((origin, node, hops) for node in frontier)


def transfer_waves(requests):
    pending, wave = _build_lineage_edges(requests), 0
    while True:
        pending_targets = {target for _, target in pending.values()}
        ready = [
            request_id
            for request_id, (source, _) in pending.items()
            if source not in pending_targets
        ]
        if not ready:
            break
        wave += 1
        for request_id in ready:
            del pending[request_id]
            yield request_id, wave, False
    yield from ((request_id, None, True) for request_id in pending)
