"""Licence detection by sentence matching (German, Manabe and Inoue, "A sentence-matching method", 2010).

Text is normalised, and each sentence is mapped to a known licence sentence id or marked as unknown. Rules are then
matched against the id sequence. Only row-level Spark expressions are used, with no shuffles or Python UDFs.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    trim,
    when,
)

from feedlake.llm.columns import text_or_empty
from feedlake.llm.license_rules import (
    CATEGORIES,
    PUBLIC_LICENSES,
    LicenseRule,
    LicenseRuleSet,
)
from feedlake.operators.frames import unused_column_name

# Known sentences are encoded as single characters starting at this code point, and all others as ``_UNKNOWN``.
_FIRST_CODE = 0x100
_UNKNOWN = "_"


def scan_licenses(
    documents: DataFrame, rule_set: LicenseRuleSet = PUBLIC_LICENSES
) -> DataFrame:
    """Detect licences in each row's full ``text`` and add or replace the following columns.

    - ``license_rules`` and ``licenses``: the matching rules and their licences, deduplicated and in rule set order.
      If two rules match starting at the same sentence, the earlier rule takes precedence.
    - ``license``: the first entry of ``licenses``, or null.
    - ``license_category``: the most restrictive matched category, or 'unknown'. 'proprietary' applies only if no other
      category matches, since open licences also often start with "All rights reserved".

    Null or empty texts produce no matches, nor do licences that are only mentioned within another sentence.
    """
    codes = {
        name: chr(_FIRST_CODE + index)
        for index, name in enumerate([*rule_set.notices, *rule_set.sentences])
    }
    has_keyword = text_or_empty().rlike(f"(?i){'|'.join(rule_set.cues)}")
    rule_indices = when(
        has_keyword,
        _match_rules(
            _encode_sentences(text_or_empty(), rule_set, codes), rule_set, codes
        ),
    )
    matches_column = unused_column_name(documents, "matches")

    def get_matched_values(field: str) -> Column:
        values = lit([getattr(rule, field) for rule in rule_set.rules])
        return array_distinct(
            transform(matches_column, lambda index: get(values, index))
        )

    categories = array_intersect(
        lit([*CATEGORIES[1:], CATEGORIES[0]]), get_matched_values("category")
    )
    output_columns = {
        "license": get(get_matched_values("license"), 0),
        "license_category": coalesce(get(categories, 0), lit("unknown")),
        "licenses": get_matched_values("license"),
        "license_rules": get_matched_values("name"),
    }
    return (
        documents.withColumn(matches_column, rule_indices.otherwise(array()))
        .withColumns(output_columns)
        .drop(matches_column)
    )


def normalise_sentences(text: Column) -> Column:
    """Lowercase the text, break lines at sentence and line ends, and collapse other separators to a single space."""
    lines = regexp_replace(
        lower(text), r"[.!?;:](?![\p{L}\p{N}])|[\r\x0B\f\x85\u2028\u2029]", "\n"
    )
    words = regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " ")
    return trim(regexp_replace(words, r" ?\n[ \n]*", "\n"))


def _encode_sentences(
    text: Column, rule_set: LicenseRuleSet, codes: Mapping[str, str]
) -> Column:
    """Encode each sentence as one character. Known sentences may span lines, as with wrapped headers and "v. 2.0"."""
    notice_pattern = f"{rule_set.lead_in} (?:{'|'.join(rule_set.notices.values())})"
    known_pattern = _allow_line_wraps(
        "|".join([notice_pattern, *rule_set.sentences.values()])
    )
    sentences = regexp_extract_all(
        normalise_sentences(text), lit(f"(?m)^(?:({known_pattern})$|.+)"), 1
    )
    patterns = {
        name: f"{rule_set.lead_in} {name_pattern}"
        for name, name_pattern in rule_set.notices.items()
    } | dict(rule_set.sentences)

    def encode_sentence(sentence: Column) -> Column:
        case_expr = when(sentence == "", _UNKNOWN)
        for name, pattern in patterns.items():
            case_expr = case_expr.when(
                sentence.rlike(f"^(?:{_allow_line_wraps(pattern)})$"), codes[name]
            )
        return case_expr

    return array_join(transform(sentences, encode_sentence), "")


def _match_rules(
    sequence: Column, rule_set: LicenseRuleSet, codes: Mapping[str, str]
) -> Column:
    """Return the sorted indices of the matching rules. Matches do not overlap."""

    def build_pattern(rule: LicenseRule) -> str:
        return f"{_UNKNOWN}{{0,{rule.max_gap}}}".join(
            codes[name] for name in rule.sentences
        )

    def find_first_rule_index(match: Column) -> Column:
        return coalesce(
            *(
                when(match.rlike(f"^{build_pattern(rule)}$"), index)
                for index, rule in enumerate(rule_set.rules)
            )
        )

    matches = regexp_extract_all(
        sequence, lit("|".join(map(build_pattern, rule_set.rules))), 0
    )
    return sort_array(transform(array_distinct(matches), find_first_rule_index))


def _allow_line_wraps(pattern: str) -> str:
    return re.sub(" ", r"\\s", pattern)
