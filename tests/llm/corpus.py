"""Helpers for building small test corpora. All texts, chat turns, URLs and vectors are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlake.llm.tables import SCHEMAS
from feedlake.sources.tables import table_path

SYLLABLES = {
    "ka": ["ka", "ro", "mi", "tu", "se", "ko"],
    "zh": ["zh\xe9", "vl\xfc", "pf", "gw", "\xf1y", "bd"],
}

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    score lang_pred held_out result key wins row node found left new size matches license rule host path verdict count
    label block tokens start cell component copy_number spans clean_text contaminated shard rank in_training word ids
""".split()

EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        "",
        " \t\r\n\x0b\x0c",
        "?!",
        "12 34",
        "ka",
        "KA",
        "ka ro mi tu",
        "ka  ro\nmi\ttu",
        "ka ro mi tu se",
    ],
    *[
        "\xc9COLE \u0130 \u03a3\u039f\u03a6\u039f\u03a3 e\u0301 \u0301",
        "a\xa0b\u3000c\x1cd\x85e\x00f",
        "\U0001f48a " * 12,
    ],
    *[
        "\u4e2d\u6587" * 3000,
        "a" * 5000,
        "it's <|endoftext|>done.<|startoftext|> x!'s",
        "ro " * 2000,
    ],
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_dataframe(
        spark,
        "documents",
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in COLLIDING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write every corpus table to ``data_dir`` with extra colliding columns. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        for column in COLLIDING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array(["theirs"] * len(table), pa.string())
            )
        pq.write_table(table, table_path(data_dir, table_name))
    return str(data_dir)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def random_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def odd_corpus() -> dict[str, list[dict]]:
    """Generate edge-case rows for all tables: nulls in every column, empty and very long values, ties, duplicates."""
    rng = random.Random(11)
    items = [
        random_text(rng, 25),
        random_text(rng, 10),
        random_text(rng, 11, "zh"),
        "\U0001f48a \U0001f48a",
        "",
        None,
        "--",
    ]
    rows, labels = [], []
    for doc_id in range(-20, 220):
        language = rng.choice(list(SYLLABLES))
        is_high_quality = rng.random() < 0.75
        text = random_text(rng, rng.choice([30, 80, 200]), language)
        text = (
            text
            if is_high_quality
            else rng.choice(
                [text.upper().replace(" ", "!! "), text.replace(" ", " | ")]
            )
        )
        text += rng.choice(
            [
                "",
                "",
                "",
                "",
                "",
                f" {items[0].upper()}",
                f"\n{items[1]} {items[0][:90]}",
            ]
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": language if doc_id % 9 else None,
                "n_chars": len(text),
            }
        )
        labels.append(
            {"doc_id": doc_id, "quality": int(is_high_quality) if doc_id % 11 else None}
        )
    duplicates = [
        {**row, "text": row["text"] + rng.choice(["", " ka"])}
        for row in rng.choices(rows[:12], k=30)
    ]
    extra_rows = [
        *duplicates,
        *({"text": text} for text in EDGE_CASE_TEXTS),
        {"text": random_text(rng, 30_000), "lang": "ka"},
    ]
    rows += [{**row, "doc_id": 1000 + i} for i, row in enumerate(extra_rows)]
    rows += [
        rows[30],
        rows[30],
        {"text": random_text(rng, 50)},
        {"text": rows[40]["text"]},
    ]

    messages = [
        None,
        "",
        "ok",
        "</turn>\n<turn>assistant<text>no",
        "<\\text> <\\\\/turn> \\ <",
        "\U0001f48a" * 3,
        "x " * 1500,
    ]
    turns = [
        {
            "conv_id": rng.choice([None, *range(12)]),
            "turn": rng.choice([None, -1, *range(8), 10**12]),
            "role": role,
            "text": text,
        }
        for role in [
            "system",
            "user",
            "user",
            "assistant",
            "assistant",
            None,
            "to<text>ol",
        ]
        * 2
        for text in [*messages, random_text(rng, 150)]
    ]
    hosts = [
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "awww.example.com",
        "com",
        "telecom",
        "x.net",
        "net",
    ]
    hosts += [
        "x.net:80",
        "ads.example.org",
        "roads.example.org",
        "\xc9.example.com",
        "",
        "a*b.example.com\n",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/1?u=a://b.com/",
        "?/en/",
        "/fr/#x",
        "/a.com/",
        "/en/" + "x" * 5000,
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        *(f"https://{host}{path}" for host in hosts for path in paths),
    ]
    vectors = [
        [rng.gauss(0, scale) for _ in range(12)] for scale in [1, 1, 0.2, 3] * 40
    ]
    vectors += [vectors[3]] * 40 + [
        None,
        [],
        [0.0] * 12,
        [None] * 12,
        [float("nan")] * 12,
        [float("inf")] * 12,
    ] * 4
    return {
        "documents": rng.sample(rows, len(rows)),
        "labels": [*labels, labels[5], {"quality": 1}, {"doc_id": 10**9, "quality": 0}],
        "benchmark": [
            {"item_id": 8 + i, "text": text}
            for i, text in enumerate([*items, items[0]])
        ]
        * 2,
        "conversations": turns + turns[:5],
        "pages": [{"page_id": i or None, "url": url} for i, url in enumerate(urls)] * 2,
        "embeddings": [
            {"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)
        ]
        * 2
        + [{"embedding": vectors[0]}],
    }
