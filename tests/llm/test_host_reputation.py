"""Tests for URL rules and host reputation. All URLs and labels are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from chatsieve.llm.host_reputation import UrlRule, classify_urls
from chatsieve.llm.queries import URL_RULES
from tests.llm import brute
from tests.llm.corpus import documents
from tests.support.frames import collect_multiset, collect_rows

SCHEMA = "url string, good boolean"
URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://org/",
        "x://borg/",
        "x://a.com?/de/",
    ],
    *[
        "HTTP://WWW.Example.ORG/es/x?y#z",
        "x://example.org/ES/",
        "x://notexample.org/es/",
        "x://É.example.org/en/12",
    ],
    *[
        "x://a.com/de/#/fr/",
        "x://a.com/fr/y://b.org/",
        "x://a.com:80/de/",
        "x://me@a.com/de/\n",
        "x://a.com\n/de/",
    ],
    *["x://10.0.0.1/", "x://[::1]:80/", f"x://{'a.' * 20_000}com/de/{'b' * 100_000}"],
]


def make_labelled_urls(host, n_good, n_bad):
    return [
        (f"https://{host}/", label)
        for label in [True] * n_good + [False] * n_bad + [None]
    ]


def test_longest_matching_rule_applies_and_unlabelled_hosts_are_allowed(spark):
    classified_df = classify_urls(
        documents(spark, [(url, None) for url in URLS], SCHEMA), col("good"), URL_RULES
    )
    expected = ((url, *brute.parse_and_match_url(url, URL_RULES)) for url in URLS)
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "row"
    ) == Counter((*parts, verdict or "allow", "mine") for *parts, verdict in expected)


def test_reputation_is_smoothed_across_host_domain_and_suffix(spark):
    pages = [
        *(
            page
            for i in range(12)
            for subdomain in "ab"
            for page in make_labelled_urls(f"{subdomain}.fine{i}.test", 19, 1)
        ),
        *(
            page
            for i in range(6)
            for page in make_labelled_urls(f"h{i}.spam.test", 1, 14)
        ),
        *(
            page
            for i in range(8)
            for page in make_labelled_urls(f"shop{i}.invalid", 1, 9)
        ),
        *make_labelled_urls("new.spam.test", 0, 0),
        *make_labelled_urls("lucky.spam.test", 1, 0),
        *make_labelled_urls("honest.spam.test", 300, 5),
        *make_labelled_urls("unlucky.fine0.test", 0, 1),
        *make_labelled_urls("hacked.fine1.test", 5, 100),
        *make_labelled_urls("me@hacked.fine1.test.:8080", 0, 0),
        *make_labelled_urls("new.test", 0, 0),
        *make_labelled_urls("spam.co.zz", 0, 40),
        *make_labelled_urls("www.spam.co.zz", 0, 1),
        *make_labelled_urls("other.co.zz", 40, 0),
        *make_labelled_urls("new.invalid", 0, 0),
        *make_labelled_urls("h0.spam.test/kept", 0, 0),
    ]
    classified = classify_urls(
        documents(spark, pages, SCHEMA),
        col("good"),
        [UrlRule("allow", "spam.test", "/kept")],
    ).toArrow()
    reputations = dict(collect_rows(classified, "host", "reputation"))
    verdicts = {
        url[8:-1]: verdict
        for url, verdict in collect_rows(classified, "url", "verdict")
    }
    assert (
        reputations["h1.spam.test"]
        < reputations["new.spam.test"]
        < reputations["lucky.spam.test"]
        < reputations["honest.spam.test"]
    )
    assert reputations["new.invalid"] < reputations["new.test"]
    assert reputations["www.spam.co.zz"] < reputations["unlucky.fine0.test"]
    assert (
        reputations["hacked.fine1.test"]
        == reputations["me@hacked.fine1.test.:8080"]
        == pytest.approx(5 / 105, abs=0.05)
    )
    assert {
        verdicts[host]
        for host in ("h0.spam.test", "hacked.fine1.test", "www.spam.co.zz")
    } == {"block"}
    allowed_hosts = (
        "honest.spam.test",
        "unlucky.fine0.test",
        "new.test",
        "other.co.zz",
        "h0.spam.test/kept",
    )
    assert {verdicts[host] for host in allowed_hosts} == {"allow"}


def test_pools_hosts_that_differ_only_by_sampling_noise(spark):
    pages = [
        page
        for i in range(40)
        for page in make_labelled_urls(f"h{i}.same.test", 7 + i % 3, 3 - i % 3)
    ]
    reputations = [
        reputation
        for (reputation,) in collect_rows(
            classify_urls(documents(spark, pages, SCHEMA), col("good")), "reputation"
        )
    ]
    assert reputations == pytest.approx([0.8] * len(pages), abs=0.01)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(
            documents(spark, [], SCHEMA), col("good"), [UrlRule("maybe", "test", "/")]
        )
