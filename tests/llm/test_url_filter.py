"""Tests for URL rules and the wildcard automaton's parity with regexes. All URLs are synthetic."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.queries import SITES
from logweir.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from logweir.llm.wildcards import WildcardAutomaton
from tests.helpers import frame, collect_rows

PAGE_SCHEMA = "page_id bigint, url string"
GLOB_TOKEN_REGEXES = {"**": ".*", "*": "[^/]*", "?": "[^/]", r"\*": r"\*"}


def glob_to_regex(glob):
    tokens = re.findall(r"\\\*|\*\*|.", glob)
    return "".join(
        GLOB_TOKEN_REGEXES.get(token) or re.escape(token) for token in tokens
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*GLOB_TOKEN_REGEXES, *"ab/é"]), max_size=6).map(
            "".join
        ),
        max_size=60,
    ),
    st.lists(st.text("ab/é*🙂", max_size=6), max_size=20),
)
def test_automaton_returns_first_matching_pattern(globs, texts):
    expected = [
        next(
            (
                i
                for i, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            -1,
        )
        for text in texts
    ]
    assert (
        WildcardAutomaton(globs).first_matches(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_automaton_handles_patterns_spanning_multiple_machine_words():
    globs = [*(f"*.site{i}.test/**" for i in range(3_000)), "x" * 200 + "*y"]
    texts = pa.array(
        ["a.site2999.test/", "a.site3000.test/", "x" * 200 + "y", "x" * 199 + "y"]
    )
    assert WildcardAutomaton(globs).first_matches(texts).tolist() == [
        2_999,
        -1,
        3_000,
        -1,
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 20_000
    expected = {
        "http://WWW.Example.com/en/?x#y": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
        "x://É.NET/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = apply_url_rules(
        frame(spark, PAGE_SCHEMA, enumerate(expected)), build_site_rules(SITES)
    )
    assert {row[1]: row[2:] for row in collect_rows(result_df)} == expected


def test_handles_glob_rules_default_verdict_and_edge_case_inputs(spark):
    rules = [
        UrlRule("files", BLOCK, ("**.ex?",)),
        *build_site_rules([(ALLOW, "A.test", "")]),
    ]
    urls = ["s://a.test/b/c.exe", "s://a.test", "s://a.test", "s://a.tester/"]
    pages_df = frame(
        spark, "url string, verdict int, host int", [(url, 1, None) for url in urls]
    )
    assert collect_rows(
        apply_url_rules(pages_df, rules, default=BLOCK), "rule", "verdict"
    ) == [*[(None, BLOCK), ("A.test", ALLOW), ("A.test", ALLOW), ("files", BLOCK)]]
    assert (
        collect_rows(apply_url_rules(pages_df, []), "rule", "verdict")
        == [(None, ALLOW)] * 4
    )
    assert collect_rows(apply_url_rules(frame(spark, PAGE_SCHEMA, []), rules)) == []
