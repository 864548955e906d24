"""Small random tables sampled from a limited pool of edge-case values, so nulls, ties and duplicates occur together.

All data, including the corrupt files and archives, is synthetic.
"""

import random
import zipfile
from datetime import UTC, date, datetime, timedelta

from feedlake.layout import (
    EXCLUSIVITY,
    RECORD_TYPES,
    PATENTS,
    PRODUCTS,
    RecordType,
    header_name,
)
from tests.support.inputs import START_TIME, make_zip

DATES = (
    [
        "Jan 1, 2026",
        "Dec 31, 2025",
        "jan 02, 2026",
        "FEB  1,\xa02026",
        "Feb 29, 2028",
        "Dec 1, 2045",
        "Mar 3, 2050",
    ]
    + [
        "Jan 5, 2020",
        "Feb 4, 2020",
        "Feb 5, 2020",
        "Jan 4, 2021",
        "Jan 5, 2021",
        "Jul 9, 2011",
        "Oct 10, 1582",
    ]
    + [
        "Feb 30, 2020",
        "2020-01-05",
        "January 5, 2020",
        "Jan 005, 2020",
        "Jan 5,2020",
        "Foo 1, 2020",
        "Jan 0, 2020",
    ]
    + [
        "Approved prior to Jul 1, 1981",
        "APPROVED PRIOR TO JUL 1, 1981",
        "Jan 1, 0000",
        "May 6, 0987",
    ]
)
FLAGS = ["Y", "y", "N", "N", "N", "n", "Yes", "TBD"]
INGREDIENTS = [
    "ZINOL",
    "zinol",
    "ZINOL SODIUM",
    "KAPRA; ZINOL",
    "ZINOL;KAPRA;;\xa0MELU ACETATE",
    "KAPRA;KAPRA",
    ";",
]
NAMES = [
    "ZINEX",
    "ZINAX XR",
    "zinnex",
    "ZINEXA\u3000XR XR",
    "Z\xc9NEX",
    "INEXA",
    "ZINE",
    "ZI\U0001f48aEX",
    "--",
]
VALUES = {
    "appl_no": [
        "1",
        "000001",
        "2",
        "3",
        "15",
        "20",
        "123456",
        "1234567",
        "7A",
        *map(str, range(30, 42)),
    ],
    "product_no": ["1", "001", "001", "2", "7001"],
    "appl_type": ["N", "N", "n", "A", "a", "B"],
    "ingredient": INGREDIENTS,
    "df_route": ["TABLET;ORAL", "tablet;oral", "INJECTABLE;INJECTION"],
    "trade_name": NAMES,
    "applicant": [
        "ACME",
        "acme",
        "ACME  LABS",
        "ACME\xa0LABS",
        "BOLT",
        "\xc9CLAIR",
        "ZED",
        "NOVA",
        "ORB",
        "PAX",
    ],
    "applicant_full_name": [
        "ACME INC",
        "acme\tinc",
        "BOLT",
        *[""] * 40,
        *(f"FIRM {number}" for number in range(900)),
    ],
    "strength": [
        "5MG",
        "5mg",
        "EQ 1,000MG BASE",
        "2.5%;10MG/ML",
        "1MG; ;2MG;3.MG",
        ".5MG;1,MG",
        "5 MG",
        "1,,0.25GM",
    ],
    "te_code": ["AB", "ab", "AB1, AB2", "BX", "AB,AB,", "BX,\xa0ap"],
    "rld": ["Yes", "YES", "No", "no", "Y"],
    "mkt_type": ["RX", "RX", "OTC", "DISCN", "DISCN", "DISCN", "discn", "WITHDRAWN"],
    "patent_no": [
        "900",
        "0900",
        "900*PED",
        "900*ped",
        "900*PED*PED",
        "*PED",
        "RE901",
        "902*PED",
        "903",
        "904",
    ],
    "patent_use_code": ["U-1", "u-1", "U-2", "U-10"],
    "exclusivity_code": ["NCE", "nce", "ODE-12", "ode*", "I-7", "7", "\xc9X"],
    **dict.fromkeys(["drug_substance_flag", "drug_product_flag", "delist_flag"], FLAGS),
    **dict.fromkeys(
        [
            "approval_date",
            "patent_expire_date_text",
            "submission_date",
            "exclusivity_date",
        ],
        DATES,
    ),
}
PADDING = ["", "", "", "", "", "", " ", "\t", "\xa0\u3000", "\u2028", "\x85"]
RELEASES = [date(2025, 9, 1), date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1)]
DELAYS = [
    timedelta(hours=hours, microseconds=extra)
    for hours in (0, 6, 24, 168, 174, 900)
    for extra in (-1, 0, 0, 1)
]
MALFORMED_FILES = [
    b"",
    b"\n \r\n",
    b"\xef\xbb\xbf",
    b"\x80\x81\xff\x00~\xed\xa0\x80\nx~\xf0\x9f",
    b"\x1c\n\x1d",
]
PATHS = {
    PRODUCTS: [
        "products.txt",
        "PRODUCTS.TXT",
        "otc/products.txt",
        "rx.txt",
        "Otc.Txt",
        "discs/disc.txt",
        "rx.txt.bak",
    ],
    PATENTS: ["patent.txt", "old/Patent.txt", "patents.txt"],
    EXCLUSIVITY: ["exclusivity.txt", "a/b/EXCLUSIVITY.TXT"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "landed_files": _random_landed_files(rng),
        "landed_archives": _random_landed_archives(rng),
    }
    for record_type, size in zip(RECORD_TYPES, (200, 400, 100)):
        tables[record_type.raw_table] = _random_rows(rng, record_type, size)
        tables[record_type.past_table] = _random_history_rows(
            rng, record_type, tables[record_type.raw_table]
        )
    return tables


def _random_value(rng: random.Random, field: str, null_share: float) -> str | None:
    if rng.random() < null_share:
        return None
    text = " " if rng.random() < 0.03 else rng.choice(VALUES[field])
    return rng.choice(PADDING) + text + rng.choice(PADDING)


def _random_rows(
    rng: random.Random, record_type: RecordType, size: int, null_share: float = 0.05
) -> list[dict]:
    rows = [
        {field: _random_value(rng, field, null_share) for field in record_type.fields}
        for _ in range(size)
    ]
    return rows + rng.sample(rows, size // 5)


def _random_history_rows(
    rng: random.Random, record_type: RecordType, current_rows: list[dict]
) -> list[dict]:
    rows = []
    for release in RELEASES if record_type is not EXCLUSIVITY else RELEASES[::2]:
        midnight = datetime(release.year, release.month, release.day, tzinfo=UTC)
        for row in rng.sample(current_rows, len(current_rows) // 3) + _random_rows(
            rng, record_type, 15
        ):
            landed_at = midnight + rng.choice(DELAYS)
            rows.append(
                {
                    **row,
                    "line_id": len(rows) + 1,
                    "release_date": release,
                    "landed_at": landed_at,
                }
            )
    rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_csv_field(rng: random.Random, value: str | None) -> str:
    text = value or ""
    return rng.choice(
        [text] * 30
        + [f'"{text}"', f'"{text} ~ ""X"""', f'{text} 2" \\', f'"{text}" X', f'"{text}']
    )


def _random_file_content(rng: random.Random, record_type: RecordType) -> bytes:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_FILES)
    fields = [
        field
        for field in record_type.fields
        if rng.random() > (0.4 if field == "mkt_type" else 0.01)
    ]
    fields = rng.sample(fields, len(fields)) + rng.choice([[], [], ["product_no"]])
    headers = [
        rng.choice([str, str.upper, str.title, " {}\t".format, '"{}"'.format])(
            header_name(f)
        )
        for f in fields
    ]
    lines = rng.choice([[], [], [], ["", "\u3000"]]) + [
        "~".join(headers + rng.choice([[], [], ["", "Remark"]]))
    ]
    for row in _random_rows(
        rng, record_type, rng.choice([0, 3, 6, 12]), null_share=0.004
    ):
        cells = [_random_csv_field(rng, row[field]) for field in fields]
        lines.append(
            "~".join(rng.choice([cells] * 30 + [cells[:-1], [*cells, "x", "y", ""]]))
        )
        lines += rng.choice([[]] * 12 + [[""], [" \xa0"], ["\x1f"]])
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n", "\r"]])
    text = rng.choice(["", "", "\ufeff"]) + "".join(
        line + rng.choice(line_endings) for line in lines
    )
    return rng.choice([text, text.rstrip("\r\n")]).encode().replace(b"BOLT", b"B\xc9LT")


def _random_delivery(rng: random.Random) -> list[tuple[str, bytes]]:
    record_types = rng.choices(
        [PRODUCTS, PRODUCTS, PATENTS, EXCLUSIVITY], k=rng.randint(1, 6)
    )
    return [
        (rng.choice(PATHS[record_type]), _random_file_content(rng, record_type))
        for record_type in record_types
    ]


def _random_landed_files(rng: random.Random) -> list[dict]:
    files, delivery = [], []
    for delivery_id in range(1, 71):
        delivery = delivery if rng.random() < 0.2 else _random_delivery(rng)
        metadata = {
            "delivery_id": delivery_id,
            "feed_id": rng.randint(1, 3),
            "landed_at": _random_timestamp(rng),
        }
        for path, content in delivery:
            content = None if rng.random() < 0.05 else content
            files.append(
                {
                    **metadata,
                    "file_id": len(files) + 1,
                    "file_path": path,
                    "file_bytes": content,
                }
            )
    return rng.sample(files, len(files))


def _random_landed_archives(rng: random.Random) -> list[dict]:
    edge_case_paths = [
        "../products.txt",
        "/patent.txt",
        "a/../../rx.txt",
        "a/../patent.txt",
        "products.txt/",
        "..txt",
        "in.zip",
    ]
    archives = []
    for archive_id in range(1, 81):
        members = _random_delivery(rng) + [
            (path, b"" if path.endswith("/") else b"stray")
            for path in rng.sample(edge_case_paths, 1)
        ]
        valid_zip = make_zip(
            rng.sample(members, len(members)),
            rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED]),
        )
        invalid_zips = [
            None,
            b"<html>busy</html>",
            valid_zip[:-30],
            make_zip([]),
            *[valid_zip.replace(b"stray", b"STRAY")] * 6,
        ]
        zip_bytes = rng.choice(invalid_zips) if rng.random() < 0.3 else valid_zip
        metadata = {
            "archive_id": archive_id,
            "feed_id": rng.randint(1, 16),
            "fetched_at": _random_timestamp(rng),
        }
        archives.append({**metadata, "zip_bytes": zip_bytes})
    return rng.sample(archives, len(archives))


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(days=rng.randint(0, 5))
