"""Slow, pure-Python reference implementation of the loads that processes archives, files and lines sequentially."""

import hashlib
import io
import re
import uuid
import zipfile
from collections import Counter
from datetime import date, datetime
from itertools import accumulate, product

SPACES = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WHITE_SPACE = "".join(
    character for character in SPACES if character not in "\x1c\x1d\x1e\x1f"
)
NAMESPACE = uuid.UUID("bc2ddd3e-90a1-58f5-bdab-29da875f6286")
ROLES = ("products", "patent", "exclusivity")
NULL_PATENT_FIELDS = dict.fromkeys(
    ["patent_number", "patent_expiry_date", "is_drug_substance", "is_drug_product"]
    + ["patent_use_code", "is_delisted", "submission_date"]
)
NULL_EXCLUSIVITY_FIELDS = dict.fromkeys(["exclusivity_code", "exclusivity_end_date"])


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def get_file_name(file: dict) -> str:
    return file["file_path"].split("/")[-1]


def decode_lines(content: bytes | None, keep_mark: bool = False) -> list[str]:
    text = (content or b"").decode(errors="replace")
    return [
        line.removesuffix("\n")
        for line in io.StringIO(
            text if keep_mark else text.removeprefix("\ufeff"), None
        )
    ]


def fields_of(line: str) -> list[str]:
    """Split a line on tildes, rejoining the shortest run of parts that forms a valid quoted field."""
    parts, fields = line.split("~"), []
    while parts:
        field, consumed = parts[0], 1
        for length in range(1, len(parts) + 1) if field.startswith('"') else ():
            candidate = "~".join(parts[:length])
            if (
                len(candidate) > 1
                and candidate.endswith('"')
                and '"' not in candidate[1:-1].replace('""', "")
            ):
                field = candidate[1:-1].replace('""', '"')
                consumed = length
                break
        fields.append(field)
        parts = parts[consumed:]
    return fields


def get_non_blank_lines(content: bytes | None) -> list[tuple[int, str]]:
    return [
        (line_no, line)
        for line_no, line in enumerate(decode_lines(content), start=1)
        if line.strip(WHITE_SPACE)
    ]


def parse_header(header: str) -> list[str]:
    return [name.strip(WHITE_SPACE).lower() for name in fields_of(header)]


def parse_records(lines: list[tuple[int, str]]) -> list[tuple[int, dict]]:
    """Parse lines into (line number, record) pairs, using the first line as the header."""
    names = parse_header(lines[0][1]) if lines else []
    padded = (
        (line_no, fields_of(line) + [""] * len(names)) for line_no, line in lines[1:]
    )
    return [
        (line_no, {name: value or None for name, value in zip(names, values) if name})
        for line_no, values in padded
    ]


def parse_date(text: str | None) -> date | None:
    normalized = re.sub(f"[{WHITE_SPACE}]+", " ", text or "").strip(" ")
    try:
        return (
            datetime.strptime(normalized, "%b %d, %Y").date()
            if normalized.isascii()
            else None
        )
    except ValueError:
        return None


def clean_record(role: str, record: dict, file_name: str) -> dict | None:
    """Convert a raw record to a silver row, or return None if a key field is missing."""
    defaults = {
        "type": {"otc.txt": "OTC", "disc.txt": "DISCN"}.get(file_name.lower(), "RX")
    }
    get = {
        name: value and value.strip(WHITE_SPACE)
        for name, value in (defaults | record).items()
    }.get
    keys = {
        "products": ["product_no", "type"],
        "patent": ["patent_no"],
        "exclusivity": ["exclusivity_code"],
    }[role]
    if None in map(get, ["appl_no", *keys]):
        return None
    product_number = (
        None if get("product_no") is None else get("product_no").rjust(3, "0")
    )
    row = {
        "application_number": get("appl_no").rjust(6, "0"),
        "product_number": product_number,
    }
    if role == "exclusivity":
        return row | dict(
            zip(
                NULL_EXCLUSIVITY_FIELDS,
                [get("exclusivity_code"), parse_date(get("exclusivity_date"))],
            )
        )
    if role == "patent":
        return row | {
            "patent_number": get("patent_no"),
            "patent_expiry_date": parse_date(get("patent_expire_date_text")),
            "is_drug_substance": get("drug_substance_flag") in ("Y", "y"),
            "is_drug_product": get("drug_product_flag") in ("Y", "y"),
            "patent_use_code": get("patent_use_code"),
            "is_delisted": get("delist_flag") in ("Y", "y"),
            "submission_date": parse_date(get("submission_date")),
        }
    source_id = "".join([*row.values(), get("type")])
    return row | {
        **{
            name: get(name)
            for name in ("ingredient", "trade_name", "strength", "te_code")
        },
        "applicant_short": get("applicant"),
        "approval_date": parse_date(get("approval_date")),
        "is_rld": (get("rld") or "").upper() == "YES",
        "marketing_status": get("type"),
        "source_id": source_id,
        "record_id": str(uuid.uuid5(NAMESPACE, source_id)),
    }


def is_invalid(row: dict) -> bool:
    required = (
        "product_number",
        "ingredient",
        "trade_name",
        "applicant_short",
        "strength",
    )
    return any(row.get(name, "") is None for name in required)


class Delivery:
    """Reference model of one delivery or archive, built from its files in extraction order."""

    def __init__(self, files: list[dict]):
        latest = {get_file_name(file).lower(): file for file in files}
        product_files = (
            ["products.txt"]
            if "products.txt" in latest
            else ["rx.txt", "otc.txt", "disc.txt"]
        )
        roles = {
            **dict.fromkeys(product_files, "products"),
            "patent.txt": "patent",
            "exclusivity.txt": "exclusivity",
        }
        is_rejected = not set(product_files) & set(latest)
        self.files = (
            []
            if is_rejected
            else [
                (role, latest[name]) for name, role in roles.items() if name in latest
            ]
        )

    def bronze(self) -> list[dict]:
        return [
            {
                "file_id": file["file_id"],
                "source_file": get_file_name(file),
                "source_hash": digest,
                "role": role,
                "line_number": line_no,
                "data": line.strip(),
            }
            for role, file in self.files
            for digest in [md5(file["file_bytes"] or b"")]
            for line_no, line in enumerate(
                decode_lines(file["file_bytes"], keep_mark=True), start=1
            )
            if line.strip()
        ]

    def silver(self, role: str) -> list[dict]:
        files = (file for file_role, file in self.files if file_role == role)
        records = (
            (record, get_file_name(file))
            for file in files
            for _, record in parse_records(get_non_blank_lines(file["file_bytes"]))
        )
        return [
            row
            for record, file_name in records
            if (row := clean_record(role, record, file_name))
        ]

    def gold(self) -> list[dict]:
        products, patents, exclusivities = map(self.silver, ROLES)
        rows = []
        for product_row in (
            row for row in products if row["marketing_status"] != "DISCN"
        ):
            names = [product_row["trade_name"], product_row["ingredient"]]
            product_row["search_vector_text"] = (
                None if None in names else " ".join(names)
            )
            matches = _filter_by_product(product_row, patents) or [
                NULL_PATENT_FIELDS
            ], _filter_by_product(product_row, exclusivities) or [
                NULL_EXCLUSIVITY_FIELDS
            ]
            rows += [
                product_row | patent | exclusivity
                for patent, exclusivity in product(*matches)
            ]
        return rows


def _filter_by_product(product_row: dict, rows: list[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if all(
            row[key] == product_row[key]
            for key in ("application_number", "product_number")
        )
    ]


def group_deliveries(files: list[dict]) -> dict[int, Delivery]:
    grouped = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        grouped.setdefault(file["delivery_id"], []).append(file)
    return {
        delivery_id: Delivery(delivery_files)
        for delivery_id, delivery_files in grouped.items()
    }


def unpacked(zip_bytes: bytes | None) -> list[dict] | None:
    """Extract an archive's files in order, with entry position as ``file_id``. Return None if it is corrupt."""
    files = {}
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as zip_file:
            for file_id, entry in enumerate(zip_file.infolist(), start=1):
                path = entry.filename
                depths = accumulate(
                    {"..": -1, ".": 0, "": 0}.get(segment, 1)
                    for segment in path.split("/")
                )
                if not path.startswith("/") and min(depths) >= 0 and not entry.is_dir():
                    files[path] = {
                        "file_id": file_id,
                        "file_path": path,
                        "file_bytes": zip_file.read(entry),
                    }
    except zipfile.BadZipFile:
        return None
    return sorted(files.values(), key=lambda file: file["file_id"])


class LoadRun:
    """Expected outcome and row counts of loading one archive."""

    def __init__(self, archive: dict):
        self.origin = {
            "archive_id": archive["archive_id"],
            "feed_id": archive["feed_id"],
        }
        self.files = unpacked(archive["zip_bytes"])
        self.delivery = Delivery(self.files or [])
        silver = [self.delivery.silver(role) for role in ROLES]
        invalid_count = sum(is_invalid(row) for rows in silver for row in rows)
        self.counts = Counter(
            bronze_rows=len(self.delivery.bronze()), invalid_rows=invalid_count
        )
        if self.files is None:
            self.outcome = "broken"
        elif not self.delivery.files:
            self.outcome = "no_products"
        elif self.counts["invalid_rows"]:
            self.outcome = "invalid"
        else:
            self.outcome = "loaded"
            metric_names = (
                "product_rows",
                "patent_rows",
                "exclusivity_rows",
                "gold_rows",
            )
            self.counts.update(
                dict(zip(metric_names, map(len, [*silver, self.delivery.gold()])))
            )


def replay_runs(archives: list[dict]) -> tuple[list[LoadRun], dict[int, LoadRun]]:
    """Return all runs in fetch order and the latest successful run for each feed."""
    runs = [
        LoadRun(archive)
        for archive in sorted(
            archives, key=lambda row: (row["fetched_at"], row["archive_id"])
        )
    ]
    return runs, {run.origin["feed_id"]: run for run in runs if run.outcome == "loaded"}


def expected_served_gold(archives: list[dict]) -> list[dict]:
    return [
        run.origin | row
        for run in replay_runs(archives)[1].values()
        for row in run.delivery.gold()
    ]


def expected_archive_bronze(archives: list[dict]) -> list[dict]:
    lines = (
        run.origin | line
        for run in replay_runs(archives)[0]
        for line in run.delivery.bronze()
    )
    return [
        {name: value for name, value in line.items() if name != "file_id"}
        for line in lines
    ]


def expected_latest_delivery_gold(files: list[dict]) -> list[dict]:
    """Return the gold rows of each feed's latest delivery that has a product file and no invalid rows."""
    last_files = {
        file["delivery_id"]: file
        for file in sorted(files, key=lambda file: file["file_id"])
    }
    deliveries = group_deliveries(files)
    gold_by_feed = {}
    for last_file in sorted(
        last_files.values(), key=lambda file: (file["landed_at"], file["delivery_id"])
    ):
        delivery, origin = deliveries[last_file["delivery_id"]], {
            name: last_file[name] for name in ("feed_id", "delivery_id")
        }
        if delivery.files and not any(
            is_invalid(row) for role in ROLES for row in delivery.silver(role)
        ):
            gold_by_feed[last_file["feed_id"]] = [
                origin | row for row in delivery.gold()
            ]
    return [row for rows in gold_by_feed.values() for row in rows]
