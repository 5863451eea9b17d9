"""Simulate a queue of transfer requests sequentially against an in-memory file listing."""

import re

from tests.support import expected


def _get_bucket(path):
    return path.split("/")[2] if path.startswith("s3a://") else None


def _is_within(path, folder):
    return path == folder or path.startswith(f"{folder}/")


def _creates_bucket(request):
    flags = request["flags"]
    layout_flags = [flag for flag in flags if (flag or "").lower() in ("true", "false")]
    return flags.count("CreateBucket") == 1 and len(layout_flags) == len(flags) - 1 <= 1


def _get_argument_error(request):
    if None in (request["file_type"], request["read_path"], request["write_path"]):
        return "missing_argument"
    if request["file_type"].lower() not in expected.EXTENSIONS:
        return "unknown_format"
    if len(request["flags"]) > 1 + request["write_path"].startswith("s3a://"):
        return "too_many_arguments"
    if not all(
        request[key].startswith(("/", "s3a://")) for key in ("read_path", "write_path")
    ):
        return "unknown_scheme"
    return None


def _is_bucket_name(name):
    is_disallowed = ".." in name or re.fullmatch(r"([0-9]+\.){3}[0-9]+", name)
    return re.fullmatch("[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]", name) and not is_disallowed


def _evaluate_request(request, files, buckets):
    """Return the request's outcome and, on success, its resolved pattern and input paths."""
    if error := _get_argument_error(request):
        return error, None, []
    extension = expected.EXTENSIONS[request["file_type"].lower()]
    stem = request["read_path"].rstrip("/")
    destination = request["write_path"].rstrip("/")
    pattern = expected.resolve_read_pattern(stem, extension, files)
    input_paths = expected.select_paths(pattern, extension, files)
    is_new_bucket = _get_bucket(request["write_path"]) not in buckets
    segments = destination.split("/")
    rejection_checks = {
        "no_source_bucket": _get_bucket(request["read_path"]) not in buckets,
        "wrong_extension": pattern is None and stem in files,
        "missing_source": pattern is None,
        "no_destination_bucket": is_new_bucket and not _creates_bucket(request),
        "bad_bucket_name": is_new_bucket
        and not _is_bucket_name(_get_bucket(request["write_path"])),
        "destination_is_file": any(
            "/".join(segments[: n + 1]) in files for n in range(len(segments))
        ),
        "destroys_source": any(
            _is_within(path, destination)
            for path in [expected.get_base_location(pattern or ""), *input_paths]
        ),
        "no_input_files": not input_paths,
    }
    for reason, applies in rejection_checks.items():
        if applies:
            return reason, None, []
    return "ok", pattern, input_paths


def run_sequentially(requests, listing, buckets):
    files, outputs = {row["path"]: row["size_bytes"] for row in listing}, set()
    buckets = {None, *(row["bucket"] for row in buckets)}
    for request in sorted(requests, key=lambda r: (r["submitted_at"], r["request_id"])):
        outcome, pattern, input_paths = _evaluate_request(request, files, buckets)
        n_bytes = sum(map(files.get, input_paths))
        n_outputs = len(outputs.intersection(input_paths))
        yield request["request_id"], outcome, pattern, len(
            input_paths
        ), n_bytes, n_outputs
        if outcome == "ok":
            destination = request["write_path"].rstrip("/")
            extension = expected.EXTENSIONS[request["file_type"].lower()] or ".txt"
            files = {
                p: size for p, size in files.items() if not _is_within(p, destination)
            }
            files[f"{destination}/part-00000{extension}"] = n_bytes
            outputs.add(f"{destination}/part-00000{extension}")
            buckets.add(_get_bucket(request["write_path"]))
