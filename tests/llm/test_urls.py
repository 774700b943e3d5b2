"""Test URL rules and character n-gram models against pure Python references. URLs in this file are synthetic."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from tablewright.llm.queries import URL_RULES, url_verdicts
from tablewright.llm.url_model import ALPHABET_SIZE, calibrate, likelihood_ratios
from tablewright.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import (
    URL_RULES_SCHEMA,
    make_corpus_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, get_executed_plan

COUNTS_SCHEMA = "accepted bigint, rejected bigint"


def match_url_rule(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def log_likelihood(url_text, weighted_texts, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            [(padded[i - n : i], padded[i]) for n in range(order + 1)]
            for i in range(order, len(padded))
        ]

    counts_by_context, total = defaultdict(Counter), 0
    for text, weight in weighted_texts:
        for context, symbol in (
            ngram for ngrams in extract_ngrams(text) * weight for ngram in ngrams
        ):
            counts_by_context[context][symbol] += 1
    for ngrams in extract_ngrams(url_text):
        probability = 1 / ALPHABET_SIZE
        for context, symbol in ngrams:
            if counts := counts_by_context[context]:
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url_text) + 1)


def test_likelihood_ratios_match_witten_bell_reference(spark, no_broadcast):
    train_rows = [
        ("news.org/a", 3, 0),
        ("pills.net/b😀y", 0, 2),
        ("news.net", 1, 1),
        ("", 1, 0),
    ]
    url_texts = ["news.org/b", "pills.org", "😀\n?", "", "aaaa"]
    ratios_df = likelihood_ratios(
        make_corpus_df(spark, zip(url_texts), "spelling string"),
        make_corpus_df(spark, train_rows, f"spelling string, {COUNTS_SCHEMA}"),
        3,
    )
    accepted, rejected = (
        [(row[0], row[count_index]) for row in train_rows] for count_index in (1, 2)
    )
    expected = {
        text: log_likelihood(text, accepted, 3) - log_likelihood(text, rejected, 3)
        for text in url_texts
    }
    assert dict(ratios_df.collect()) == pytest.approx(expected, abs=1e-10)


def test_rules_table_and_rules_list_classify_identically(spark):
    rules = [
        *URL_RULES,
        Rule(ALLOW, "net", "/es/"),
        Rule(ALLOW, "a.net", "/f"),
        Rule(BLOCK, "é.org", ""),
    ]
    invalid_rules = [
        ("maybe", "org", "/"),
        (None, "org", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "org", None),
    ]
    hosts = [
        "com",
        ".com",
        "xcom",
        "WWW.example.com",
        "a." * 2000 + "example.com",
        "a.net",
        "ba.net",
        "é.org",
        "",
    ]
    urls = [
        f"https://{host}{path}"
        for host, path in product(hosts, ["", "/", "/en", "/en/😀", "/es/?q", "/fr/x"])
    ]
    pages_df = make_corpus_df(
        spark,
        [(url, 1) for url in [*urls, *urls, None, "org"]],
        "url string, place int",
    )
    classified_df = classify_urls(
        pages_df,
        make_corpus_df(spark, [*rules, *rules, *invalid_rules], URL_RULES_SCHEMA),
    )
    assert_same_rows(classified_df.collect(), classify_urls(pages_df, rules).collect())


def test_handles_many_rules_for_single_host(spark):
    # Checking every URL against every rule would take 200 million comparisons.
    rules = [
        Rule((ALLOW, BLOCK)[n % 2], "site.example", f"/{n}/") for n in range(10_000)
    ]
    pages_df = make_corpus_df(
        spark,
        [(n, f"https://www.site.example/{n}/page") for n in range(20_000)],
        "n int, url string",
    )
    classified_df = (
        classify_urls(pages_df, make_corpus_df(spark, rules, URL_RULES_SCHEMA))
        .where("rule IS NOT NULL")
        .select("n", "rule", "verdict")
    )
    assert sorted(map(tuple, classified_df.collect())) == [
        (n, rule.name, rule.verdict) for n, rule in enumerate(rules)
    ]


def test_empty_rules_table_allows_all_urls(spark):
    classified_df = classify_urls(
        make_corpus_df(spark, [("https://site.example/",)], "url string"),
        make_corpus_df(spark, [], URL_RULES_SCHEMA),
    )
    assert_same_rows(
        classified_df.select("rule", "p_allow", "verdict").collect(),
        [(None, None, ALLOW)],
    )


def test_calibration_recovers_known_sigmoid_parameters(spark):
    accept_rates = {
        step / 10: 1 / (1 + math.exp(-(4 * step / 10 - 1))) for step in range(-10, 11)
    }
    rows = [
        (ratio, round(1e5 * rate), round(1e5 * (1 - rate)))
        for ratio, rate in accept_rates.items()
    ]
    assert calibrate(
        make_corpus_df(spark, rows, f"log_ratio double, {COUNTS_SCHEMA}")
    ) == pytest.approx((4, -1), abs=0.01)


def test_models_classify_hosts_with_no_matching_rule(spark):
    def make_urls(good_host, bad_host, seeds):
        good_urls = [
            f"https://{good_host}/science/article/{generate_text(seed, 1)}"
            for seed in seeds
        ]
        return good_urls + [
            f"http://{bad_host}/buy-cheap-pills?ref={seed}&bonus={generate_text(seed, 1)}"
            for seed in seeds
        ]

    unmatched_urls = make_urls(
        "journal.example.edu", "best-deals.example.biz", range(100, 130)
    )
    pages_df = make_corpus_df(
        spark,
        zip(
            make_urls("news.example.org", "deals.example.net", range(100))
            + unmatched_urls
        ),
        "url string",
    )
    rows = {
        row.url: row
        for row in classify_urls(
            pages_df, [Rule(ALLOW, "org"), Rule(BLOCK, "net")]
        ).collect()
    }
    assert [(rows[url].rule, rows[url].verdict) for url in unmatched_urls] == [
        (None, ALLOW)
    ] * 30 + [(None, BLOCK)] * 30


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "HTTP://WWW.Example.COM/en/É?a=/b",
        "http://example.com",
        "a://com/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.www.example.com/en/",
        "http://example.com:80/en/",
    ]
    urls += ["x://É.net/es/#y"]
    urls += [
        "http://net/fr",
        "http://a.net?u=http://example.com/en/",
        "http://example.com/en/" + "é\n" * 100_000,
    ]
    pages_df = make_corpus_df(
        spark,
        [(url, "mine", 1, 2) for url in urls * 2],
        "url string, row string, host int, spelling int",
    )
    rows = classify_urls(pages_df, URL_RULES).collect()
    actual = [
        (
            row.url,
            row.row,
            row.spelling,
            row.host,
            row.path,
            row.rule,
            row.rule and row.verdict,
        )
        for row in rows
    ]
    assert_same_rows(
        actual, [(url, "mine", 2, *match_url_rule(url)) for url in urls * 2]
    )
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}


def test_allows_unmatched_urls_when_a_training_class_is_missing(spark):
    rows = classify_urls(
        make_corpus_df(spark, [("http://a.org/",)], "url string"), []
    ).collect()
    assert [(row.p_allow, row.verdict) for row in rows] == [(None, ALLOW)]
    assert (
        classify_urls(make_corpus_df(spark, [], "url string"), URL_RULES).collect()
        == []
    )


def test_url_verdicts_applies_rules_without_python_udfs(spark, tables):
    verdicts_df = url_verdicts(spark, tables)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts_df))
    rows = verdicts_df.collect()
    expected = [
        (page_id, *match_url_rule(url))
        for page_id, url in read_stored_rows(tables, "pages", "page_id", "url")
    ]
    assert_same_rows([(*row[:4], row.rule and row.verdict) for row in rows], expected)
    assert all(
        row.verdict == (ALLOW if row.p_allow >= 0.5 else BLOCK)
        for row in rows
        if not row.rule
    )
