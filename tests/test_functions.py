"""Check column expressions against plain Python on all short strings built from edge-case alphabets."""

import random
import uuid
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.functions.bitsets import bitset_word_agg, count_bits, bitset_word_index
from feedlake.functions.dates import listing_date
from feedlake.functions.delimited import (
    decode,
    split_fields,
    split_lines,
    normalize_line_endings,
)
from feedlake.functions.identifiers import application_number, uuid5
from feedlake.functions.text import parse_flag, strip
from tests.support import line_by_line as model


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression with codegen and maps each input value to its result."""

    def evaluate_expr(expr_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)})).repartition(2)
        return {
            row["value"]: row["result"]
            for row in df.withColumn("result", expr_fn(F.col("value"))).collect()
        }

    return evaluate_expr


def _generate_strings(alphabet, max_length):
    empty = alphabet[0][:0]
    return [
        empty.join(parts)
        for length in range(max_length + 1)
        for parts in product(alphabet, repeat=length)
    ]


def test_strip_removes_only_unicode_whitespace(evaluate):
    inputs = _generate_strings("a! \t\xa0\u3000\xe9\x1f\ufeff\x7f", 3) + [
        f"{space}a{space}" for space in model.SPACES
    ]
    assert evaluate(strip, [*inputs, None]) == {None: None} | {
        text: text.strip(model.WHITE_SPACE) for text in inputs
    }


def test_application_number_is_zero_padded_without_truncation(evaluate):
    expected = {
        " 123\xa0": "000123",
        "1234567": "1234567",
        "\t": "000000",
        "-1": "0000-1",
        "\xe9": "00000\xe9",
    }
    assert evaluate(application_number, [*expected, None]) == expected | {None: None}


def test_parse_flag_requires_full_match_ignoring_case_and_padding(evaluate):
    expected = {
        "Yes": True,
        " yEs\u3000": True,
        "Y": False,
        "Yes!": False,
        "": False,
        None: False,
    }
    assert evaluate(lambda col: parse_flag(col, "Yes"), expected) == expected


def test_listing_date_round_trips_every_day_of_leap_cycle(evaluate):
    days = [date(1999, 1, 1) + timedelta(days=offset) for offset in range(1461)]
    expected = {
        text: day
        for day in days
        for text in (f"{day:%b} {day.day}, {day.year}", f"{day:%b %d, %Y}".upper())
    }
    assert evaluate(listing_date, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_listing_date_parses_fuzzed_dates_strictly(evaluate, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)
    inputs = {
        "Feb 29, 1900",
        "Jan 1, 0000",
        "Approved prior to Jan 1, 1982",
        "2020-01-05",
    }
    for _ in range(20_000):
        text = rng.choice(["Jan 5, 2020", "Oct 31, 1999", "Feb 28, 2100"])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"019 T-+,.:a\t\n\x01\x7f\xa0\xe9"])
                + text[pos + rng.randint(0, 1) :]
            )
        inputs.add(text)
    assert evaluate(listing_date, inputs) == {
        text: model.parse_date(text) for text in inputs
    }


def test_record_ids_are_standard_uuids(evaluate):
    names = ["", "\xe9\U0001f48a", *(f"{i:06d}001RX" for i in range(1300))]
    ids = evaluate(uuid5, [*names, None])
    assert ids == {None: None} | {
        name: str(uuid.uuid5(model.NAMESPACE, name)) for name in names
    }
    assert ids["001234001RX"] == "4d87a459-5eab-5703-93ac-b18629faf0d2"


def test_split_fields_handles_all_quote_and_delimiter_combinations(evaluate):
    lines = _generate_strings('a"~', 8) + _generate_strings('"~\\$1 \u2028', 4)
    assert evaluate(split_fields, lines) == {
        line: model.fields_of(line) for line in lines
    }


def test_very_long_quoted_field(evaluate):
    field = 'ab"~' * 100_000
    line = '"' + field.replace('"', '""') + '"~end'
    assert evaluate(split_fields, [line]) == {line: [field, "end"]}


def test_decode_and_split_lines_handle_invalid_utf8(evaluate):
    contents = _generate_strings(
        [bytes([byte]) for byte in b"a\n\r\x80\xa0\xc2\xe0\xed\xf0\xf4\xff"], 4
    )
    expected = {content: model.decode_lines(content) for content in contents}
    assert (
        evaluate(lambda col: split_lines(normalize_line_endings(decode(col))), contents)
        == expected
    )


def test_bitsets_count_distinct_ids_across_int64_range(spark):
    ids = [*range(-70, 200), *range(0, 300, 7), 2**63 - 1, -(2**63), 2**40, None]
    ids_df = spark.createDataFrame(pa.table({"id": ids}))
    words_df = ids_df.groupBy(bitset_word_index(F.col("id"))).agg(
        bitset_word_agg(F.col("id")).alias("bits")
    )
    assert words_df.agg(count_bits("bits")).first()[0] == len(set(ids) - {None})
