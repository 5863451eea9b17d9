"""Small tables of edge-case rows that the jobs must handle correctly.

All data is synthetic, including the deliberately malformed JSON and CSV.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "null",
    " padded ",
    "\ttab",
    "a,b",
    'say "hi"',
    '"',
    "\\",
    'a\\"b,',
    "end\\",
    "a|b",
    "two\nlines",
    "cr\rinside",
    "ends in cr\r",
    "crlf\r\nx",
    "#hash",
    "é📘\u2028",
    "\x01\x1f\x7f",
    "x" * 5000,
]
PRICES = [
    None,
    0.0,
    -7.0,
    12.5,
    0.1 + 0.2,
    1e7,
    9.99e-4,
    2e23,
    2.0**-44,
    math.nan,
    math.inf,
]
# The second value falls in the US daylight saving time gap.
TIMES = [
    None,
    datetime(2025, 3, 9, 2, 30, 0, 250000),
    datetime(2025, 2, 15),
    datetime(2025, 2, 14, 23, 59, 59, 999999),
    datetime(2025, 1, 4, 0, 0, 0, 1),
]

JSON_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"id":"a"}]',
    '[{"id":"a"},null]',
    "{",
    "noise",
    '{"id":"a"} trailing',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}]',
    '{"id":"a",}',
    "{'id':'a'}",
    '{"price":NaN}',
    '{"pages_i":01}',
    '{"name":"raw\ttab"}',
    ' {"id" : "a" , "price" : 14} ',
    '{"id":"a","id":"b"}',
    '{"id":7,"id":"c"}',
    '{"id":"c","id":7}',
    '{"ID":"upper","id":"a"}',
    '{"ID":5}',
    '{"\\u0069d":"escaped","name":"\\ud83d\\udcd8\\n"}',
    '{"id":"","name":""}',
    '{"id":null,"extra":null}',
    '{"id":5}',
    '{"id":"a","price":"12.5"}',
    '{"id":"a","price":"NaN"}',
    '{"id":"a","price":1e3,"inStock":false}',
    '{"id":"a","inStock":1}',
    '{"id":"a","pages_i":12.0}',
    '{"id":"a","pages_i":1e2}',
    '{"id":"a","name":["x"]}',
    '{"id":"b","pages_i":9223372036854775807}',
    '{"id":"b","pages_i":9223372036854775808}',
    '{"id":"b","price":9223372036854775808}',
    '{"id":"b","price":0.1234567890123456789}',
    '{"id":"d","a.b":1,"x`y":{"select":[[],[1.5]]},"":true,"value":"v"}',
]

JSON_FILES = [
    "",
    " \r\n\t",
    "\ufeff",
    "[]",
    "{}",
    "7\n{}",
    "null\n",
    '\ufeff{"id":"marked"}\r\n{"id":"b"}',
    '\n\n{"color":"red","code":{"hex":"#f00","rgba":[1,null,3]}}\rbad\r{"other":{"type":null}}',
    'bad\n{"id":"lost"}\n',
    '{\n "users": [null, {"userId": 1}, 7, {"userId": "2"}]\n}\n',
    '{\n "users": [{"userId": 1.5, "firstName": 3}]\n}',
    '[\n {"users": []},\n {"users": null}\n]',
    '[{"id":"a"},{"id":"b","sequence_i":2.5}]\n[{"id":"c","sequence_i":2}]\n[1]\n',
    '{\n "id": "one"\n}\n{\n "id": "two"\n}\n',
    '{\n "id": "cut',
    '{"users":"none","code":5}',
    '{"k":{"a":1},"K":[]}\n{"k":{"A":"x"},"K":[]}',
    '{"nulls":null,"mixed":[1,"a",{"x":1}]}',
    '{"price":3,"inStock":"yes","code":{"rgba":[],"hex":1}}',
]

_VALID_CSV_ROW = "a,b,c,d,e,1,g,true,2.5,3"
_HEADER = "id,cat,name,author,series_t,sequence_i,genre_s,inStock,price,pages_i"
CSV_FILES = [
    "",
    "\n\r\n",
    _VALID_CSV_ROW,
    f"{_HEADER}\n{_VALID_CSV_ROW}\n{_VALID_CSV_ROW},\n \nshort\n",
    f"\ufeff{_VALID_CSV_ROW}\r\n\r\n",
    'a,b,"first\nbreak",d,e,1,g,true,2.5,3\r\n' + _VALID_CSV_ROW + "\r\n",
    ",,,,,,,,,\n" + '"",' * 9 + '""\n',
    'a,b,"q\\"x\\\\",mid"quote,back\\slash, +7 ,g,FALSE,1e3,-0\n',
    'a,b,"x""y",d,e,,g,,.5,\n',
    "a,b,bare\rreturn,d,e,1,g,true,2.5,3\n",
    'a,b,"cr\rlf\r\n",d,e,1,g,true,2.5,"3"\r\n',
    'a,b,"closed"tail,d,e,1,g,true,2.5,3\n',
    f'{_VALID_CSV_ROW}\na,b,c,d,e,1,g,true,2.5,"never closed\nmore\n',
    "a,b,c,d,e,1.0,g,yes,1d,9223372036854775808\na,b,c,d,e, ,g,true,NaN,1\n",
]

TEXT_FILES = [
    "",
    "\ufeff",
    "\n",
    "\r",
    "\r\n\r\n",
    "\n\r",
    "open",
    "\ufeffmarked\r\nlines\r",
    "a\x0cb\u2028c\x85\n",
    "007,ab9\n0,Z\n1,\n 1,a\n1,a \n" + "9" * 18 + ",x\n" + "9" * 19 + ",x\n1,a\u2028\n",
    "a|b,c\t \n\n",
]

FOLDERS = [
    "",
    "",
    "",
    "old/",
    "old/2025-02/",
    "day=2025-02-03/",
    "_temporary/",
    "x.txt/",
    "a [1]/",
]
FILE_NAME_TEMPLATES = [
    "a {}",
    "b+{}",
    "é%41-2025-02-{}",
    "2025-02-{}",
    "_hidden{}",
    ".dot{}",
    "_k=v{}",
    "~{}",
]

PATH_NAMES = [
    "a",
    "ab",
    "a b",
    "a.json",
    "a.JSON",
    "b.csv",
    "c.json.gz",
    "part-0.json",
    "part-1",
    "_SUCCESS",
    "_temporary",
    "k=1",
    ".x.json",
    "[1]",
    "a_%",
]
PATTERN_NAMES = ["*", "*", "a*", "*.json", "*b*", "a*a*n", "**", "part-*", "[*", "a_%*"]
ROOTS = ["/data/one", "/data/two", "/srv", "s3a://one", "s3a://two", "s3a://gone"]
FORMAT_NAMES = [
    "json",
    "json",
    "JSON",
    "csv",
    "custom",
    "Custom",
    "text",
    " csv",
    "txt",
    "",
    None,
]
FLAGS = ["true", "FALSE", "false", "CreateBucket", "CreateBucket", "createbucket", None]

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_FILE_FIELDS = [
    ("file_id", _LONG),
    ("path", _TEXT),
    ("modified_at", _TIME),
    ("content", _TEXT),
]
_USER_FIELDS = [("user_id", _LONG)] + [
    (name, _TEXT)
    for name in ("first_name", "last_name", "phone_number", "email_address")
]
SCHEMAS = {
    "books": [
        *((name, _TEXT) for name in ("id", "cat", "name", "author", "series_t")),
        ("sequence_i", _LONG),
        ("genre_s", _TEXT),
        ("in_stock", pa.bool_()),
        ("price", pa.float64()),
        ("pages_i", _LONG),
        ("cost", pa.decimal128(9, 2)),
        ("published_on", pa.date32()),
        ("updated_at", _TIME),
        ("cover_hash", pa.binary()),
    ],
    "swatches": [
        ("swatch_id", _LONG),
        *((name, _TEXT) for name in ("color", "category", "type")),
        ("code", pa.struct([("hex", _TEXT), ("rgba", pa.list_(_LONG))])),
        ("other", pa.struct([("type", _TEXT)])),
    ],
    "rosters": [
        ("roster_id", _LONG),
        ("exported_at", _TIME),
        ("users", pa.list_(pa.struct(_USER_FIELDS))),
    ],
    "book_lines": [
        ("line_id", _LONG),
        ("file_name", _TEXT),
        ("sender", _TEXT),
        ("sent_at", _TIME),
        ("line", _TEXT),
    ],
    "custom_lines": [("line_id", _LONG), ("file_name", _TEXT), ("line", _TEXT)],
    "json_files": _FILE_FIELDS,
    "roster_files": _FILE_FIELDS,
    "csv_files": _FILE_FIELDS,
    "text_files": _FILE_FIELDS,
    "large_csv": [("piece_id", _LONG), ("content", _TEXT)],
    "large_json": [("piece_id", _LONG), ("file_name", _TEXT), ("content", _TEXT)],
    "file_listing": [
        ("path", _TEXT),
        ("size_bytes", _LONG),
        ("modified_at", _TIME),
        ("etag", _TEXT),
    ],
    "transfer_requests": [
        ("request_id", _LONG),
        ("submitted_at", _TIME),
        *((name, _TEXT) for name in ("file_type", "read_path", "write_path")),
        ("flags", pa.list_(_TEXT)),
    ],
    "store_buckets": [("bucket", _TEXT), ("created_at", _TIME)],
    "documents": [
        ("doc_id", _LONG),
        ("text", _TEXT),
        ("lang", _TEXT),
        ("source", _TEXT),
        ("n_chars", _LONG),
    ],
}


def write_tables(folder, tables):
    """Write each named list of row tuples as a Parquet table and return the folder path."""
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_all_tables(seed=0):
    rng = random.Random(seed)
    listing = random_listing(rng, 250)
    return {
        "books": _make_books(rng),
        "swatches": _make_swatches(rng),
        "rosters": _make_rosters(rng),
        "book_lines": _make_feed(rng),
        "custom_lines": _make_custom_lines(rng),
        "json_files": _files(rng, JSON_FILES, ".json"),
        "roster_files": _files(rng, JSON_FILES, ".json"),
        "csv_files": _files(rng, CSV_FILES, ".csv", extra_folder="sheets/"),
        "text_files": _files(rng, TEXT_FILES, ".txt"),
        "large_csv": _make_chunks(rng),
        "large_json": [
            (100 * start - n, f"a [{n}].json", text[start : start + 7])
            for n, text in enumerate(JSON_FILES)
            for start in range(0, len(text) + 1, 7)
        ],
        "file_listing": listing,
        "transfer_requests": random_requests(rng, listing, 300),
        "store_buckets": [("one", TIMES[2]), ("two", TIMES[2])],
        "documents": [
            (100 - n, text, "x" * n, None, n) for n, text in enumerate(TEXTS)
        ],
    }


def _make_chunks(rng):
    notes = ['"a\r\n\n,b \\" \\\\"', "", '""', 'x"y', '"\r"', "a,b", '"é\ufeff\n"']
    line_endings = ["\n", "\r\n\n"]
    text = "".join(
        f"{n},,b, c,,,,,,,{rng.choice(notes)}{rng.choice(line_endings)}"
        for n in range(60)
    )
    split_offsets = sorted(rng.choices(range(len(text)), k=40))
    chunks = [
        text[start:end]
        for start, end in zip([0, *split_offsets], [*split_offsets, None])
    ]
    chunks.append(',,,,,,,,,,"open\n')
    return [(1000 * n - 5000, chunk) for n, chunk in enumerate(chunks)][::-1]


def _make_books(rng):
    pick = rng.choice
    rows = [
        (
            pick(["a", "b", "", " c ", "a|b", None]),
            pick(TEXTS[:6]),
            name,
            pick(TEXTS[:8]),
            pick(TEXTS[:4]),
            pick([None, -1, 2**63 - 1]),
            pick(["x", "X", "x ", None]),
            pick([True, True, False, None]),
            pick(PRICES),
            pick([None, 300, 301]),
            pick([None, Decimal("0.00"), Decimal("-9999999.90")]),
            pick([None, date(1904, 2, 29), date(2015, 1, 1), date(2024, 12, 31)]),
            pick(TIMES),
            pick([None, b"", b"\x00\xff\n"]),
        )
        for name in TEXTS * 6
    ]
    return rows + rows[:5] + [(None,) * 14] * 2


def _make_swatches(rng):
    codes = [
        None,
        {},
        {"hex": "", "rgba": []},
        {"hex": "a|b", "rgba": [None, -1, 2**40]},
    ]
    others = [None, {"type": None}, {"type": 'q"\n\x1f'}]
    return [
        (
            n % 7,
            color,
            rng.choice(TEXTS[:4]),
            None,
            rng.choice(codes),
            rng.choice(others),
        )
        for n, color in enumerate(TEXTS * 3)
    ]


def _make_rosters(rng):
    field_names = [name for name, _ in _USER_FIELDS]
    users = [
        None,
        {},
        *(dict(zip(field_names, (n, t, "L", "+007", ""))) for n, t in enumerate(TEXTS)),
    ]
    rosters = [None, [], [None], *(rng.choices(users, k=6) for _ in range(12))]
    return [
        (n % 5, rng.choice(TIMES), roster)
        for n, roster in enumerate(rosters + rosters[:5])
    ]


def _make_feed(rng):
    senders = ["one", "007", "a b/c=d%41", "é"]
    rows = [
        (
            n,
            rng.choice(["a b.json", "_b.json"]),
            rng.choice(senders),
            rng.choice(TIMES),
            line,
        )
        for n, line in enumerate(JSON_LINES * 4)
    ]
    return rng.sample(rows + rows[::3], k=len(rows) + len(rows[::3]))


def _make_custom_lines(rng):
    values = ["", " ", "1", " +7 ", "-0", "1.", ".5", "1e3", "1d", "NaN", "TRUE", "t"]
    values += ["9" * 19, "\t1"]
    lines = ["", "|" * 9, "|" * 10, 'short|"q|\\'] + [
        "|".join(
            ["a", " b ", "null", "", "e", *rng.choices(values, [9] + [1] * 13, k=5)]
        )
        for _ in range(120)
    ]
    return [
        (n, rng.choice(["one", "_two"]), line)
        for n, line in enumerate(lines + lines[:4])
    ]


def _files(rng, contents, extension, extra_folder="old/"):
    """Return four file rows per content: at the root, in ``extra_folder`` and at two random paths.

    The root copy is always discoverable by readers.
    """
    paths = [
        f"{folder}{{}}{extension}" for folder in ("", extra_folder) for _ in contents
    ]
    suffixes = [extension] * 3 + ["", extension.upper(), f"{extension}.bak"]
    paths += [
        "".join(map(rng.choice, (FOLDERS, FILE_NAME_TEMPLATES, suffixes)))
        for _ in contents * 2
    ]
    return [
        (n, path.format(n), rng.choice(TIMES[1:]), content)
        for n, (path, content) in enumerate(zip(paths, contents * 4))
    ]


def random_listing(rng, size):
    paths = {
        "/".join([rng.choice(ROOTS[:5]), *rng.choices(PATH_NAMES, k=rng.randint(1, 4))])
        for _ in range(size)
    }
    paths |= {path.replace("/data/", "s3a://") for path in sorted(paths)[::2]} | {
        "/top.json"
    }
    sizes = [0, 1, 5, 2**20 - 1, 2**20, 2**35]
    etags = [None, "x", "X"]
    return [
        (path, *map(rng.choice, (sizes, TIMES[1:], etags))) for path in sorted(paths)
    ]


def random_requests(rng, listing, size):
    def random_path(glob_probability):
        segments = rng.choice(listing)[0].split("/")
        segments = segments[: rng.randint(min(3, len(segments)), len(segments))]
        if rng.random() < glob_probability:
            segments[rng.randrange(max(1, len(segments) - 2), len(segments))] = (
                rng.choice(PATTERN_NAMES)
            )
        path = "/".join(segments)
        edge_case_paths = [
            None,
            "",
            "/",
            "*",
            "s3a://",
            "S3A://one/a",
            f"{rng.choice(ROOTS)}/new",
        ]
        typical_paths = [path, f"{path}//", path.removesuffix(".json"), f"{path}/out"]
        return rng.choice(edge_case_paths if rng.random() < 0.08 else typical_paths)

    return [
        (
            (n * 7919) % size,
            TIMES[2] + timedelta(seconds=rng.randrange(size // 3 + 1) * 1.5),
            rng.choice(FORMAT_NAMES),
            random_path(glob_probability=0.35),
            random_path(glob_probability=0.02),
            rng.choices(FLAGS, k=rng.choice([0, 0, 0, 1, 1, 2, 3])),
        )
        for n in range(size)
    ]
