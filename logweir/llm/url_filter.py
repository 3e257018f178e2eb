"""Allow or block pages by matching their URLs against glob rules."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, regexp_extract, translate

from logweir.llm.batches import WorkerSingleton, sanitize_text, with_struct_fields
from logweir.llm.wildcards import WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a verdict to URLs whose concatenated host and path match any glob.

    See `logweir.llm.wildcards` for the glob syntax. Hosts are lowercased before matching.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) tuples, ordered longest first.

    Each rule also matches subdomains and treats the path as a prefix.
    """
    rules = []
    for verdict, host, path in sites:
        site = escape(host.encode().lower().decode() + path)
        site_globs = (f"{site}**",) if path else (site, f"{site}/**")
        rules.append(
            UrlRule(
                host + path,
                verdict,
                (*site_globs, *(f"*.{glob}" for glob in site_globs)),
            )
        )
    return sorted(rules, key=lambda rule: -len(rule.name))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, the first ``rule`` matching ``url``, and ``verdict``.

    The host extends from the first ``://`` to the next slash, question mark, hash or end of the
    URL, with ASCII letters lowercased. The path extends from there to the next question mark,
    hash or end of the URL. Both are empty if the URL is null or has no ``://``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rows are evaluated independently,
    without a shuffle.
    """
    globs = [glob for rule in rules for glob in rule.globs]
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs]
    outcome_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    matcher = WorkerSingleton(
        pages.sparkSession,
        lambda: (
            WildcardAutomaton(globs),
            pa.array([(None, default), *outcomes], outcome_type),
        ),
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        automaton, outcome_lookup = matcher.get()
        return outcome_lookup.take(automaton.first_matches(canonical_urls) + 1)

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_pages = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(parsed_pages, match_rules(concat("host", "path")))
