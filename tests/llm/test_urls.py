"""The glob automaton gives the same results as sequential rule matching. All URLs are synthetic test data."""

import random
import re

import pyarrow as pa

from feedlake.llm.queries import SITE_RULES, url_verdicts
from feedlake.llm.shift_and import GlobAutomaton
from feedlake.llm.urls import (
    ALLOW,
    BLOCK,
    DEFAULT_GLOBS,
    GlobRule,
    SiteRule,
    apply_url_rules,
)
from tests.llm.corpus import make_dataframe
from tests.support.compare import assert_same_rows, explain_plan, tuples
from tests.support.inputs import read_table_rows


def _matches_glob(glob: str, text: str) -> bool:
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return bool(
        re.fullmatch(
            "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens),
            text,
            re.DOTALL,
        )
    )


def test_automaton_spanning_multiple_machine_words_matches_regex():
    rng = random.Random(9)
    tokens = ["a", "a", "b", "b", "/", "\xe9", "\U0001f48a", "?", "*", "\\*"]
    globs = [
        "ab" * 100 + "**",
        *("".join(rng.choices(tokens, k=rng.randint(4, 9))) for _ in range(300)),
        "",
    ]
    texts = [
        "ab" * 101,
        "ab" * 99,
        *(
            "".join(rng.choices("aabb/\xe9\U0001f48a*", k=rng.randint(0, 8)))
            for _ in range(600)
        ),
    ]
    expected = [
        next(
            (index for index, glob in enumerate(globs) if _matches_glob(glob, text)), -1
        )
        for text in texts
    ]
    assert len(set(expected)) > 30 and -1 in expected
    assert GlobAutomaton(globs).first_matches(pa.array(texts)).tolist() == expected


def test_applies_longest_matching_site_rule_and_falls_back_to_globs(spark, corpus_dir):
    expected = []
    for page in read_table_rows(corpus_dir, "pages"):
        host, slash, rest = re.split("[?#]", (page["url"] or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matches = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.name), default=None)
        glob_verdict = (
            BLOCK
            if any(_matches_glob(glob.pattern, host + path) for glob in DEFAULT_GLOBS)
            else ALLOW
        )
        decision = {
            "rule": rule and rule.name,
            "verdict": rule.verdict if rule else glob_verdict,
        }
        expected.append(
            {"page_id": page["page_id"], "host": host, "path": path, **decision}
        )
    verdicts_df = url_verdicts(spark, corpus_dir)
    assert_same_rows(verdicts_df.drop("pattern"), expected)
    assert "html" not in explain_plan(verdicts_df, "formatted")


def test_rule_ties_literal_asterisks_and_default_verdict(spark):
    urls = [
        "http://a.test/*/1",
        "http://a.test/b/1",
        "http://b.test/",
        "http://c.test/",
    ]
    pages_df = make_dataframe(
        spark,
        "pages",
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
    )
    site_rules = [
        SiteRule("first", "a.test", "/*/"),
        SiteRule("second", "a.test", "/*/"),
    ]
    verdicts_df = apply_url_rules(
        pages_df, site_rules, [GlobRule("glob", "b.**")], default="default"
    )
    assert tuples(verdicts_df, "page_id", "verdict") == list(
        enumerate(["first", "default", "glob", "default"])
    )
    assert tuples(apply_url_rules(pages_df, globs=[]), "verdict") == [(ALLOW,)] * 4
