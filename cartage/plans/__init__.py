"""Plan a migration from a file listing and a request queue, without accessing any files.

A *listing* has one row per file: ``path``, ``size_bytes``, ``modified_at`` and ``etag``.
Folders exist only as path prefixes. A *request* is one submitted command line:
``request_id``, ``submitted_at``, ``file_type``, ``read_path``, ``write_path`` and ``flags``.
"""
