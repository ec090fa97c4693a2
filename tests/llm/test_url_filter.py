"""Tests for URL filtering, using hand-written cases and a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from bidsift.llm.queries import URL_RULES
from bidsift.llm.url_filter import classify_urls, create_rules_df
from tests.compare import to_multiset
from tests.llm.corpora import with_clashing_columns


def make_pages(spark, urls):
    ids = pa.array([None, *range(len(urls))][: len(urls)], pa.int64())
    return with_clashing_columns(
        spark.createDataFrame(
            pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})
        )
    )


def test_parses_and_classifies_example_urls(spark, capsys):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "x?://example.com/de/://net/": (
            "example.com",
            "/de/://net/",
            "example.com/de/",
            "block",
        ),
        f"://{'a.' * 5_000}net/{'b/' * 5_000}": (
            "a." * 5_000 + "net",
            "/" + "b/" * 5_000,
            "net/",
            "block",
        ),
    }
    pages_df = make_pages(spark, list(cases))
    classified_df = classify_urls(
        pages_df.union(pages_df), create_rules_df(spark, URL_RULES)
    )
    assert to_multiset(classified_df.drop("page_id")) == {
        (url, *expected): 2 for url, expected in cases.items()
    }
    classified_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_hash_prefix_collisions_are_resolved_by_full_digest(either_plan):
    rng = random.Random(1)

    def generate_host_and_path(n_labels, n_chars):
        return ".".join(rng.choices(["a", "b", "ab"], k=n_labels)), "/" + "".join(
            rng.choices("xy/", k=n_chars)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *generate_host_and_path(rng.randint(1, 4), rng.randint(1, 4)),
        )
        for _ in range(400)
    ]
    url_parts = [
        generate_host_and_path(rng.randint(1, 6), rng.randint(0, 6))
        for _ in range(1_500)
    ] + [("a.b", "/xy")] * 800

    def brute_force_classify(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    rules_df = either_plan.createDataFrame(
        [*rules, (None, "a", "/"), ("allow", None, "/")], ["verdict", "host", "path"]
    )
    pages_df = make_pages(
        either_plan, [f"http://{host}{path}" for host, path in url_parts]
    )
    classified_df = classify_urls(pages_df, rules_df, default="block", prefix_bytes=1)
    assert to_multiset(classified_df.drop("page_id", "url")) == Counter(
        brute_force_classify(*parts) for parts in url_parts
    )


def test_handles_empty_inputs_and_rule_with_null_path(spark):
    single_page_df = make_pages(spark, ["http://a.b"])
    assert (
        classify_urls(
            make_pages(spark, []), create_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )
    assert classify_urls(single_page_df, create_rules_df(spark, [])).first()[-2:] == (
        None,
        "allow",
    )
    assert classify_urls(
        single_page_df, create_rules_df(spark, [("block", "B", None)])
    ).first()[-2:] == ("b", "block")


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="unknown verdict deny"):
        classify_urls(
            make_pages(spark, []), create_rules_df(spark, [("deny", "a", "/")])
        )
