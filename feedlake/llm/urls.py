"""URL allowlist and blocklist rules, all matched in a single pass by a bit-parallel automaton."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, regexp_extract, translate

from feedlake.llm.batches import add_batch_columns
from feedlake.llm.columns import text_or_empty
from feedlake.llm.shift_and import GlobAutomaton, escape_glob

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """A rule for a ``host`` and its subdomains, limited to the prefix ``path``, which must start with a slash."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobRule(NamedTuple):
    """A rule for URLs whose concatenated host and path match ``pattern``, in ``GlobAutomaton`` syntax."""

    verdict: str
    pattern: str


# Host keywords that indicate gambling, adult content, pill selling, advertising or spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)

# Extensions of files that contain no natural-language text.
BLOCKED_EXTENSIONS = (
    "exe",
    "apk",
    "dmg",
    "iso",
    "zip",
    "jpg",
    "jpeg",
    "png",
    "gif",
    "mp3",
    "mp4",
    "css",
    "js",
)

# Keywords match only at dot and hyphen boundaries, so that "ads" does not block "roads" or "downloads".
DEFAULT_GLOBS = (
    *(
        GlobRule(BLOCK, f"{prefix}{word}{suffix}**")
        for word in BLOCKED_HOST_WORDS
        for prefix in ("", "*.", "*-")
        for suffix in ".-"
    ),
    *(GlobRule(BLOCK, f"*/**.{extension}") for extension in BLOCKED_EXTENSIONS),
    GlobRule(BLOCK, ""),
    GlobRule(BLOCK, "/**"),
)


def apply_url_rules(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = DEFAULT_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` columns, replacing any that already exist.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule in
    ``sites`` takes precedence (the first on ties) and is named in ``rule``. Otherwise the first match in ``globs``
    applies, falling back to ``default``. ``pattern`` is the glob that determined the verdict. The default globs
    block URLs without a host. Long URLs are never truncated.
    """
    if not all(site.path.startswith("/") for site in sites):
        raise ValueError("the path of a site rule starts with a slash")
    ordered_rules = [
        (
            f"{subdomain}{escape_glob(site.host.lower() + site.path)}**",
            site.name,
            site.verdict,
        )
        for site in sorted(sites, key=lambda site: -len(site.name))
        for subdomain in ("", "*.")
    ]
    ordered_rules += [(glob.pattern, None, glob.verdict) for glob in globs]
    automaton = GlobAutomaton([pattern for pattern, _, _ in ordered_rules])
    outcomes = [
        pa.array(column, pa.string())
        for column in zip((None, None, default), *ordered_rules)
    ]

    def match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rule_indices = automaton.first_matches(batch["text"]) + 1
            yield {
                name: column.take(rule_indices)
                for name, column in zip(("pattern", "rule", "verdict"), outcomes)
            }

    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    return add_batch_columns(
        parsed,
        match_rules,
        "rule string, pattern string, verdict string",
        text=concat("host", "path"),
    )
