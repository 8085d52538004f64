"""Tests for URL rule matching and block propagation to aliases, with hand-computed results. All URLs are synthetic."""

from collections import Counter
from itertools import product
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from marquee.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_declared_links,
    filter_urls,
    build_rule_table,
)
from marquee.llm.urls import resolve_url
from marquee.schemas import STRING, schema_of
from tests.llm.samples import (
    colliding_columns_preserved,
    records,
    with_colliding_columns,
)
from tests.rows import to_multiset, table

RULES = {
    "bad.test/": BLOCK,
    "bad.test/open/": ALLOW,
    "test/deep/path/x": BLOCK,
    "a.test/bb": BLOCK,
    "b.a.test/": ALLOW,
}


def make_string_df(spark, column_names: str, rows):
    schema = schema_of(**dict.fromkeys(column_names.split(), STRING))
    return table(
        spark, schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
    )


def run_url_filter(spark, urls, links=(), rules=RULES) -> list[dict]:
    urls_df = with_colliding_columns(
        make_string_df(spark, "url host", ((url, "old") for url in urls))
    )
    return records(
        filter_urls(
            urls_df,
            build_rule_table(spark, rules),
            make_string_df(spark, "source target", links),
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Bad.TEST/Page?q=/open/#x": (
            "www.bad.test",
            "/Page",
            "bad.test/",
            BLOCK,
        ),
        "http://bad.test/open/1": ("bad.test", "/open/1", "bad.test/open/", ALLOW),
        "http://bad.test/Open/1": ("bad.test", "/Open/1", "bad.test/", BLOCK),
        "http://notbad.test/": ("notbad.test", "/", None, ALLOW),
        "http://b.a.test/deep/path/xy": (
            "b.a.test",
            "/deep/path/xy",
            "test/deep/path/x",
            BLOCK,
        ),
        "http://b.a.test/bb": ("b.a.test", "/bb", "b.a.test/", ALLOW),
        "http://É.test?to=http://bad.test/": ("É.test", "", None, ALLOW),
        "http://me@bad.test.:80": ("me@bad.test.:80", "", None, BLOCK),
        "x://"
        + "a." * 50_000
        + "bad.test/": ("a." * 50_000 + "bad.test", "/", "bad.test/", BLOCK),
        **dict.fromkeys([None, "", "bad.test/", "://"], ("", "", None, ALLOW)),
    }
    output_rows = run_url_filter(spark, [*expected] * 2)
    assert colliding_columns_preserved(output_rows)
    actual = Counter(
        (row["url"], (row["host"], row["path"], row["rule"], row["verdict"]))
        for row in output_rows
    )
    assert actual == Counter([*expected.items()] * 2)


def test_many_rules_for_one_host_match_brute_force_results(spark, either_plan):
    paths = [
        "/" + "".join(chars)
        for length in range(6)
        for chars in product("a/😀", repeat=length)
    ]
    rules = {
        f"big.test{path}": (ALLOW, BLOCK)[i % 2] for i, path in enumerate(paths[2::5])
    }
    output_rows = run_url_filter(
        spark, [f"http://www.big.test{path}" for path in paths], rules=rules
    )
    matching_rules = {
        path: [rule for rule in rules if f"big.test{path}".startswith(rule)]
        for path in paths
    }
    longest_matches = {
        path: max(matching_rules[path], key=len, default=None) for path in paths
    }
    expected = Counter(
        (path, rule, rules.get(rule, ALLOW)) for path, rule in longest_matches.items()
    )
    assert (
        Counter((row["path"], row["rule"], row["verdict"]) for row in output_rows)
        == expected
    )


def test_block_propagates_to_all_aliases_unless_one_is_explicitly_allowed(
    spark, either_plan
):
    links = [
        (f"http://hop.test/{i}", f"https://hop.test/{i + 1}#top") for i in range(6)
    ]
    links += [
        ("http://hop.test/6", "http://bad.test/never-crawled"),
        ("http://bad.test/moved", "http://new.test/?id=1"),
        ("http://both.test/", "http://bad.test/1"),
        ("http://bad.test/1", "http://bad.test/open/1"),
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
        *(("http://bad.test/2", invalid_url) for invalid_url in (None, "nowhere")),
        *((invalid_url, "http://loop.test/a") for invalid_url in (None, "nowhere")),
    ]
    blocked = [
        "http://hop.test/0",
        "http://HOP.test/3",
        "https://new.test?utm_source=x&id=1",
        "http://bad.test/1",
    ]
    allowed = [
        "http://new.test/?id=2",
        "http://both.test/",
        "http://bad.test/open/1",
        "http://loop.test/b",
        "nowhere",
    ]
    verdicts = {
        row["url"]: row["verdict"]
        for row in run_url_filter(spark, blocked + allowed, links * 2)
    }
    assert verdicts == dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)


def test_empty_rules_allow_all_urls_and_unknown_action_raises(spark):
    assert run_url_filter(spark, ["http://bad.test/"], rules={})[0]["verdict"] == ALLOW
    with pytest.raises(ValueError, match="action"):
        run_url_filter(spark, [], rules={"test/": "deny"})


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.test/b/c/d?q", "http://a.test"]
    references = [
        "g",
        "./g/",
        "/g",
        "//o.test/g",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "ftp://o.test/g",
    ]
    df = make_string_df(
        spark,
        "base reference",
        ((base, reference) for base in bases for reference in references),
    )
    for base, reference, actual in to_multiset(
        df.withColumn("found", resolve_url(col("base"), col("reference")))
    ):
        assert actual == urljoin(base, reference)


def test_extracts_canonical_links_and_meta_refresh_redirects(spark):
    pages = [
        None,
        '<LINK\nhref="/1?a=1&amp;b=2" REL="Canonical"/><link rel=stylesheet href=no.css>',
        "<link rel=canonical href=2><meta content='0; URL=//o.test/3' http-equiv=Refresh>",
        '<!-- <link rel=canonical href=no> --><script>"<link rel=canonical href=no>"</script><a rel=canonical href=no>',
        '<meta http-equiv="refresh" content="30"><link rel="canonical"><link data-rel="canonical" href="no">',
        "<link " * 50_000 + "<!--" * 50_000,
    ]
    links_df = extract_declared_links(
        make_string_df(
            spark, "url html", (("http://p.test/d/e", page) for page in pages)
        )
    )
    assert to_multiset(links_df, "target") == Counter(
        [("http://p.test/1?a=1&b=2",), ("http://p.test/d/2",), ("http://o.test/3",)]
    )
