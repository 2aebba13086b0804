"""Tests for URL rules and host reputation. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from reachweave.llm.queries import URL_RULES
from reachweave.llm.url_filter import UrlRule, beta_lower_bound, filter_urls
from tests.graphs import collect_rows
from tests.llm.corpus import table, with_clashing_columns

OUTCOMES = "url string, bad boolean"
LONG_PATH = "/" + "x" * 100_000

URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("http://A.Example.NET/de/x?q=/en/#f", "a.example.net", "/de/x", "net/", "block"),
    ("http://example.net/en/1", "example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/en/1", "example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?x://y/z", "example.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "x\n://É.example.com/de/\n#",
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    ("https://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    ("https://me@[::1]:80/", "me@[::1]:80", "/", None, "allow"),
    (f"https://a.org{LONG_PATH}", "a.org", LONG_PATH, None, "allow"),
]


def test_longest_matching_rule_takes_precedence(at_both_scales):
    def check(workspace):
        pages = with_clashing_columns(
            table(workspace.spark, [row[:1] for row in URL_CASES], "url string"), "host"
        )
        verdicts = filter_urls(
            workspace, pages, table(workspace.spark, [], OUTCOMES), URL_RULES
        )
        assert collect_rows(
            verdicts, "url", "host", "path", "rule", "verdict"
        ) == Counter(URL_CASES)
        assert verdicts.columns[: len(pages.columns)] == pages.columns

    at_both_scales(check)


def test_host_reputation_is_smoothed_toward_domain_and_suffix(spark, workspace, capsys):
    host_counts = {
        f"h{host}.good{domain}.co.uk": (1, 20)
        for host in range(3)
        for domain in range(8)
    }
    host_counts |= {f"h{host}.spam.co.uk": (9, 10) for host in range(5)}
    host_counts |= {
        "unlucky.good0.co.uk": (1, 1),
        "hacked.good1.co.uk": (70, 80),
        "10.0.0.1": (30, 30),
    }
    outcomes = [
        (f"http://{host}/", page < bad)
        for host, (bad, total) in host_counts.items()
        for page in range(total)
    ]
    expected = {
        "h0.good0.co.uk/": "allow",
        "unlucky.good0.co.uk/": "allow",
        "unknown.co.uk/": "allow",
        "hacked.good1.co.uk/": "block",
        "me@hacked.good1.co.uk.:8080/": "block",
        "new.spam.co.uk/": "block",
        "h0.spam.co.uk/ok/": "allow",
        "h0.spam.co.uk/tie/": "block",
        "10.0.0.1/": "block",
    }
    rules = [
        UrlRule("allow", "spam.co.uk", "/ok/"),
        UrlRule("allow", "uk", "/tie/"),
        UrlRule("block", "uk", "/tie/"),
    ]
    pages = table(spark, [(f"http://{address}",) for address in expected], "url string")
    outcomes += [(None, True), ("http://a/", None)]
    verdicts = filter_urls(workspace, pages, table(spark, outcomes, OUTCOMES), rules)
    assert {
        row.url.removeprefix("http://"): row.verdict for row in verdicts.collect()
    } == expected
    assert not verdicts.where("bad_share_bound > bad_share").count()
    verdicts.explain()
    assert "Python" not in capsys.readouterr().out


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [
        (0.05, 3.0),
        (1.0, 1.0),
        (1.7, 0.3),
        (2.0, 30.0),
        (9.5, 1.5),
        (40.0, 60.0),
        (3e6, 1e6),
    ]
    bounds = table(spark, shapes, "a double, b double").select(
        beta_lower_bound(col("a"), col("b"), 0.95)
    )
    sampled_quantiles = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    for (bound,), quantile, shape in zip(
        bounds.collect(), sampled_quantiles, shapes, strict=True
    ):
        assert bound == pytest.approx(quantile, abs=0.005 if sum(shape) > 2 else 0.015)


def test_empty_input_returns_no_rows(spark, workspace):
    assert not collect_rows(
        filter_urls(
            workspace, table(spark, [], "url string"), table(spark, [], OUTCOMES)
        )
    )
