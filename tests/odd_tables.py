"""A small data folder of awkward rows. All its text is made up, and much is damaged on purpose."""

import random
from datetime import timedelta

from ordersieve.schema import ORDER_FIELDS
from tests.support import HEADER, at, make_folder_tables, line, make_order

DATES = [
    "2026-02-30",
    "0000-01-01",
    "2026-3-1",
    "31/01/2026",
    "2026/01/31",
    "20260131",
    "20261331",
    "2026-01-05 09:30",
    "2026-01-05T09:30",
    "\t2026-01-05",
    "2026-01",
    "+2026-01-05",
    "1500-02-28",
    "9999-12-31",
    "2024-02-29",
    "٢٠٢٦-01-05",
]
NUMBERS = [
    "$1,200.00",
    "1200",
    "12,50",
    "$ 3",
    "-0",
    "0",
    "-1",
    "1e3",
    "1E-2d",
    "2f",
    "5.",
    ".5",
    "+.5",
    "-.5",
    "2.5",
    "nan",
    "-NaN",
    "Infinity",
    "-inf",
    "0x1p3",
    "1_000",
    "10%",
    "7.5%",
    "150%",
    ".5%",
    "\t1\n",
    "1 ",
    "2147483647.9",
    "2147483648",
    "$",
    ".",
    "two",
    "٣",
]
TEXTS = [
    "a, b",
    'say "hi"',
    "back\\slash\\",
    "\ttab\t",
    "two\nlines",
    "é😀",
    "é",
    "unknown",
    "#1",
]
NAMES = [
    "Ada Quill",
    "ADA QUILL",
    "Ada Quil",
    "Ada Quall",
    "Ada Qulil",
    "Ada Quill😀",
    "A",
    "B",
    "Bo",
]
FILE_NAMES = [
    "a.csv",
    "a b.csv",
    "a_b.csv",
    "B.csv",
    "é+50% #😀.v2.csv",
    "no_dot",
    ".csv",
    "007.csv",
]


def _generate_order_row(rng: random.Random, source_file: str, arrived_at) -> dict:
    row = make_order(
        source_file=source_file,
        arrived_at=arrived_at,
        order_id=rng.choice(["SO-1", "so-1", "SO-2", " SO-2 ", "SO-3\t"]),
        order_date=rng.choice(["2026-01-05", "2026-01-06", "2025-11-30", "2026-03-02"]),
        customer_id=rng.choice(["C-1", "C-1", "C-2", "C-3"]),
        customer_name=rng.choice(NAMES),
        product_id=rng.choice(["P-1", "P-1", "P-2"]),
        city=rng.choice(["Eastwick", "Westmouth"]),
        postal_code=rng.choice(["00123", "123"]),
        category=rng.choice(["Garden", "Tools"]),
    )
    for field in rng.sample(ORDER_FIELDS, rng.choice([0, 1, 2, 4])):
        is_amount = field in ("sales", "quantity", "discount", "profit")
        edge_cases = (
            DATES if field.endswith("_date") else NUMBERS if is_amount else TEXTS
        )
        row[field] = rng.choice([None, "", "  ", *edge_cases])
    return row


def _generate_order_tables(rng: random.Random) -> dict:
    arrival_times = [
        at(10),
        at(10),
        at(11, 23),
        at(17),
        at(18),
        at(31, 23),
        at(1, month=2),
        at(2, month=4),
    ]
    order_rows = [
        _generate_order_row(rng, name, arrived_at)
        for name, arrived_at in zip(FILE_NAMES, arrival_times, strict=True)
        for _ in range(70)
    ]
    order_rows += [
        make_order(source_file="dates.csv", order_date=text) for text in DATES
    ]
    for field in ("sales", "quantity", "discount", "profit"):
        order_rows += [
            make_order(source_file=f"{field}.csv", order_id=field, **{field: n})
            for n in NUMBERS
        ]
    order_rows += [
        make_order(source_file="void.csv", **dict.fromkeys(ORDER_FIELDS))
    ] * 2
    order_rows += [
        make_order(source_file="quarter.csv", order_id=order_id)
        for order_id in ("Q", "Q", "R", "")
    ]
    order_rows += [
        make_order(source_file=f"chain{n}.csv", order_id=f"L-{n + offset}")
        for n in range(9)
        for offset in (0, 1)
    ]
    order_rows += [
        make_order(customer_id=f"K-{n}", postal_code=f"9{n + offset}")
        for n in range(9)
        for offset in (0, 1)
    ]
    file_versions = [
        ("a.csv", at(12)),
        ("a.csv", at(20)),
        ("a b.csv", at(10)),
        ("a b.csv", at(13)),
        ("B.csv", at(3)),
        ("a_b.csv", at(11, 23)),
        ("new.csv", at(15)),
    ]
    resends = [
        _generate_order_row(rng, name, arrived_at)
        for name, arrived_at in file_versions
        for _ in range(40)
    ]
    resends += [make_order(source_file="quarter.csv", arrived_at=at(30), order_id="")]
    return {"order_rows": order_rows, "order_resends": resends}


def _build_folder_tables() -> dict:
    body = [
        line(),
        line(sales="21"),
        "",
        line(order_id="SO-2", product_name=r'"Pot, 12\""'),
        line(order_id="SO-3", sales='"$1,200.50"', city='""'),
        " \t",
        line(quantity="0"),
        line(order_id="SO-4\t") + ",extra",
        "SO-5,2026-01-05",
        "," * 19,
        HEADER,
    ]
    tables = make_folder_tables(
        {
            "web_1.csv": [HEADER, *body],
            "web_1 copy.csv": ["", HEADER, "", *body],
            "web_reversed.csv": [HEADER, *reversed(body)],
            "web_compact.csv": [
                "Name,AMOUNT,Id,city",
                " Ada ,5,01,X",
                "Bo,6,01",
                ",7, ",
                "Cy,8,",
            ],
            "é+50% #[1].csv": [HEADER.upper(), line(), line(sales="x")],
            "padded.csv": [HEADER.replace(",", ", "), line()],
            "padded compact.csv": [" id,name,amount", "1,Ada,5"],
            "padded_compact.csv": ["id;name;amount", '1;"Quill; Ada";5,5'],
            "semicolons.csv": [HEADER.replace(",", ";"), line().replace(",", ";")],
            "twice.csv": [
                f"{HEADER},REGION,,a.b,`c`,Source_File",
                f"{line()},Hills,x,1,true,2026-01-05",
            ],
            "two ids.csv": ["order_id,ORDER_ID,id,name,amount", "1,2,3,Ada,4"],
            "both.csv": [f"id,name,amount,{HEADER}", f"1,Bo,2,{line()}"],
            "partial.csv": [HEADER.replace("city", "City"), line()],
            "foreign.csv": [
                "x,y,z,w",
                "1,1.5,TRUE,",
                "1234567890123456789,-2e3,false, ",
            ],
            "header only.csv": [f"{HEADER},unused"],
            "blank.csv": ["", "  "],
            "empty.csv": [],
            "web_loud.CSV": [HEADER, line()],
            ".web_hidden.csv": [HEADER, line()],
            "unlisted.csv": [HEADER, line()],
        }
    )
    tables["input_files"].pop()
    return tables


def _generate_watcher_tables(rng: random.Random) -> dict:
    state_entries = {
        "web_1.csv": '{"mtime": 100, "ctime": 2e2, "size": 13}',
        "web_1 copy.csv": ' {"size": 15, "ctime": 200.0, "mtime": 101.0, "owner": {"size": 1}}\n',
        "web_reversed.csv": "102.0",
        "web_compact.csv": '{"mtime": 103.0, "ctime": 200.0, "size": 5.0}',
        "padded.csv": '{"mtime": "105", "Ctime": 200.0, "size": 99999999999999999999}',
        "twice.csv": '{"mtime": 109.0, "cti',
        "both.csv": '{"mtime": 111.0} trailing',
        "partial.csv": "{}",
        "foreign.csv": "null",
        "blank.csv": None,
        "empty.csv": "[1]",
        "web_loud.CSV": '"1"',
        "a.csv": "1771411922.757",
        "B.csv": "{'mtime': 1}",
        "chain0.csv": "1 2",
        "chain1.csv": "",
    }
    seen_files = [name for name in state_entries if name != "web_1 copy.csv"]
    seen_files += ["web_1.csv", "two ids.csv", "old"]
    polls = [
        {"a": 1, "b": 1},
        {"a": 1, "b": 1},
        {"a": 2, "b": 1, "c": 1},
        {"a": 2, "c": 1},
        {"a": 1, "b": 1},
        {"a": 3, "b": 1},
    ]
    listings = [
        {
            "polled_at": at(day),
            "file_name": name,
            "mtime": 1.5,
            "ctime": version * 1.0,
            "size": version % 2 + 7,
        }
        for day, files in enumerate(polls, 1)
        for name, version in files.items()
    ]
    rng.shuffle(listings)
    return {
        "watch_state": [
            {"file_name": name, "entry_json": text}
            for name, text in state_entries.items()
        ],
        "seen_files": [{"file_name": name} for name in seen_files],
        "folder_polls": listings,
    }


def _build_run_tables() -> dict:
    generated_at = at(2) + timedelta(microseconds=250)
    paths = ["/in/web_1.csv", None, "gone.csv"]
    log_rows = [
        ("20260101_235959", "FAILED", "disk full\nat line 2", paths, generated_at),
        ("20260101_235959", "FAILED", "disk full\nat line 2", paths, generated_at),
        ("20260101_235959", "Success", None, ["/other/web_1.csv"], generated_at),
        (
            "20260101_120000",
            "failed",
            "bad luck",
            ["/in/empty.csv", "/in/empty.csv", "/in/"],
            None,
        ),
        (
            "20260102_000000",
            None,
            "killed",
            ["/in/twice.csv", "/in/web_loud.CSV"],
            None,
        ),
        ("20260103_000000", "failed", None, ["/in/twice.csv"], generated_at),
        ("20260101_000000", "success", None, ["/in/twice.csv"], generated_at),
        ("20260230_000000", "failed", "no such day", None, generated_at),
        ("manual", "odd", None, [], None),
    ]
    requests = [
        (None, None),
        (" /in/web_1.csv:: :x/web_loud.CSV:web_1.csv\n", "*"),
        ("web_1.csv: b.csv", None),
        (" : ", "*.csv"),
        ("", " /in/web_?.csv "),
        (" ", "*"),
        (None, ".*"),
        (None, "[!a-v]*[[]1].csv"),
        (None, "/in/"),
        ("empty.csv:.web_hidden.csv", ""),
        (None, "nothing*"),
        ("", "*.csv"),
    ]
    log_columns = ("run_id", "status", "reason", "input_paths", "generated_at_utc")
    return {
        "run_log": [dict(zip(log_columns, row, strict=True)) for row in log_rows],
        "run_requests": [
            {
                "request_id": n,
                "requested_at": at(31, 2 * n),
                "file_list": file_list,
                "file_glob": glob,
            }
            for n, (file_list, glob) in enumerate(requests)
        ],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    compact_rows = [
        {
            "source_file": rng.choice(["a.csv", "small.csv"]),
            "arrived_at": at(10),
            "id": rng.choice(["1", " 1 ", "01", "", " ", None]),
            "name": rng.choice([" Ada ", "", None]),
            "amount": amount,
        }
        for amount in [None, *NUMBERS]
    ]
    return {
        **_generate_order_tables(rng),
        "compact_rows": compact_rows,
        **_build_folder_tables(),
        **_generate_watcher_tables(rng),
        **_build_run_tables(),
    }
