import random

from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_rows
from tillhouse.llm.urls import UrlRule, compute_host_reputation, classify_urls

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def labelled(host: str, bad_count: int, good_count: int) -> list[tuple]:
    """Generate synthetic review outcomes for the pages of a test host."""
    return [
        (f"https://{host}/{i}", i < bad_count) for i in range(bad_count + good_count)
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/1#top",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        (
            "x://m.example.com/de/a://b/",
            "m.example.com",
            "/de/a://b/",
            "example.com/de/",
            "block",
        ),
        ("://ÄB.org/fr/#", "Äb.org", "/fr/", "org/fr/", "allow"),
        (
            "http://a.org/\n" + "x" * 100_000,
            "a.org",
            "/\n" + "x" * 100_000,
            None,
            "allow",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_df(
        spark, PAGES, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    classified_df = classify_urls(pages_df, create_df(spark, OUTCOMES, []), RULES)
    assert collect_rows(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict"
    ) == [(page_id, *case) for page_id, case in enumerate(cases)]
    assert "Python" not in get_physical_plan(classified_df)


def test_classifies_by_host_reputation_with_domain_and_suffix_fallback(spark):
    outcomes = [
        ("https://unlucky.good0.test/", True),
        ("https://new.good0.test/", None),
        (None, True),
    ]
    outcomes += labelled("hacked.good1.test", 60, 5) + labelled(
        "reformed.spam0.test", 1, 80
    )
    for domain in range(4):
        for host in range(5):
            outcomes += labelled(f"h{host}.good{domain}.test", 1, 19) + labelled(
                f"h{host}.spam{domain}.test", 19, 1
            )
    for domain in range(12):
        outcomes += labelled(f"d{domain}.invalid", 30, 0)
    expected = {
        "unlucky.good0.test": "allow",
        "new.good0.test": "allow",
        "hacked.good1.test": "block",
        "reformed.spam0.test": "allow",
        "h0.spam1.test": "block",
        "new.spam2.test": "block",
        "pardoned.spam3.test": "allow",
        "new.invalid": "block",
        "new.test": "allow",
    }
    pages_df = create_df(spark, PAGES, [(1, f"http://{host}/") for host in expected])
    classified_df = classify_urls(
        pages_df,
        create_df(spark, OUTCOMES, outcomes),
        [UrlRule("allow", "pardoned.spam3.test")],
        0.4,
    )
    assert dict(collect_rows(classified_df, "host", "verdict")) == expected


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(1)
    true_rates = {}
    outcomes = []
    for domain in range(25):
        domain_mean = rng.uniform(0.05, 0.95)
        for host in range(12):
            rate = true_rates[f"h{host}.d{domain}.test"] = rng.betavariate(
                30 * domain_mean, 30 * (1 - domain_mean)
            )
            bad_count = sum(rng.random() < rate for _ in range(5))
            outcomes += labelled(f"h{host}.d{domain}.test", bad_count, 5 - bad_count)
    reputations = compute_host_reputation(
        create_df(spark, OUTCOMES, outcomes)
    ).collect()
    shrinkage_squared_error = sum(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in reputations
    )
    raw_squared_error = sum(
        (row.bad / row.labelled - true_rates[row.host]) ** 2 for row in reputations
    )
    assert shrinkage_squared_error < raw_squared_error / 3
    assert sum(
        row.bad_rate_low <= true_rates[row.host] for row in reputations
    ) > 0.85 * len(reputations)


def test_extracts_registered_domains_and_suffixes(spark):
    expected = [
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me@www.example.org.:8080", "example.org", "org"),
    ]
    outcomes_df = create_df(
        spark, OUTCOMES, [(f"http://{host}/", False) for host, *_ in expected]
    )
    assert (
        collect_rows(compute_host_reputation(outcomes_df), "host", "domain", "suffix")
        == expected
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    pages_df = add_conflicting_columns(
        create_df(spark, PAGES, [(None, "http://a.net/")] * 2),
        "host",
        "verdict",
        "bad_rate",
    )
    outcomes_df = add_conflicting_columns(
        create_df(spark, OUTCOMES, labelled("a.net", 0, 3)), "host"
    )
    classified_df = classify_urls(pages_df, outcomes_df, RULES)
    assert (
        collect_rows(classified_df, "page_id", "host", "verdict")
        == [(None, "a.net", "block")] * 2
    )
    assert_conflicting_columns_preserved(classified_df)
    assert classify_urls(
        pages_df.filter(F.lit(False)), outcomes_df.filter(F.lit(False))
    ).isEmpty()
