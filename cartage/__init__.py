"""Cartage transfers, validates and profiles datasets on filesystems and S3-compatible stores."""

from cartage.errors import Refused, WriteFailed
from cartage.formats import CORRUPT_RECORD
from cartage.functions.csv import BACKSLASH, SPREADSHEET
from cartage.operators.inspection import describe_json_files, preview, schema_table
from cartage.operators.migration import migrate_tree
from cartage.operators.mirroring import mirror
from cartage.operators.reconcile import differences, fingerprint
from cartage.operators.transfer import (
    TransferReport,
    export_file,
    rejected_records,
    transfer,
)
from cartage.sinks.backup import back_up
from cartage.sinks.history import history, restore, roll_back
from cartage.sinks.writer import WriteReport, write
from cartage.sources.json_lists import read_list
from cartage.sources.listing import list_files
from cartage.sources.reader import read
from cartage.sources.store import ObjectStore

__all__ = [
    "BACKSLASH",
    "CORRUPT_RECORD",
    "SPREADSHEET",
    "ObjectStore",
    "Refused",
    "TransferReport",
    "WriteFailed",
    "WriteReport",
    "back_up",
    "describe_json_files",
    "differences",
    "export_file",
    "fingerprint",
    "history",
    "list_files",
    "migrate_tree",
    "mirror",
    "preview",
    "read",
    "read_list",
    "rejected_records",
    "restore",
    "roll_back",
    "schema_table",
    "transfer",
    "write",
]
