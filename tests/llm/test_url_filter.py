import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.functions.columns import alias_columns
from quoteloom.llm import queries, sql
from quoteloom.llm.url_features import entropy, lexical_features, extract_url_parts
from quoteloom.llm.url_filter import TreeSettings, filter_urls, train_url_classifier
from tests.llm.corpora import collect_sorted_rows, run_sql, sort_rows


def make_pages_df(spark, urls):
    rows = [(index or None, url, "x", "x", "x", "x") for index, url in enumerate(urls)]
    conflicting_columns = (
        "host string, blocked string, features string, probability string"
    )
    return spark.createDataFrame(
        rows, f"page_id long, url string, {conflicting_columns}"
    ).coalesce(2)


def generate_url(rng: random.Random, is_spam: bool) -> str:
    if is_spam:
        name = "".join(rng.choices("abcxyz0123456789-", k=rng.randint(9, 20)))
        return f"http://{name}.test/go?" + "&".join(
            f"p{n}=1" for n in range(rng.randint(0, 5))
        )
    name = "".join(rng.choices(["news", "daily", "book", "farm", "24"], k=2))
    return f"https://{name}.test/" + "/".join(
        rng.choices(["about", "2024", "story"], k=2)
    )


def test_applies_longest_matching_rule_with_classifier_fallback(spark):
    cases = {
        "https://A.Example.NET/en/Page?x=/de/": (
            "a.example.net",
            "/en/Page",
            "example.net/en/",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.com/de/1#top": ("example.com", "/de/1", "example.com/de/"),
        "http://Ä.org/fr/http://x.net/": ("Ä.org", "/fr/http://x.net/", "org/fr/"),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://long.com/" + "a" * 50_000: ("long.com", "/" + "a" * 50_000, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = filter_urls(
        make_pages_df(spark, [*cases, *cases]), queries.URL_RULES
    ).collect()
    assert sort_rows(row[1:4] for row in rows) == sort_rows(2 * [*cases.values()])
    blocks_by_rule = {rule.name: rule.blocks for rule in queries.URL_RULES}
    for row in rows:
        assert (row.verdict == "block") == blocks_by_rule.get(
            row.rule, row.block_probability > 0.5
        )


def test_lexical_features_match_known_values(spark):
    parts = extract_url_parts(F.lit("http://a-1.b.test/x/y.html?k=1&l=2#m=3"))
    features = (
        spark.range(1)
        .select(*alias_columns(lexical_features(**parts)))
        .first()
        .asDict()
    )
    expected = {
        "length": 38,
        "host_depth": 3,
        "path_depth": 2,
        "parameters": 2,
        "host_hyphens": 1,
    }
    assert (
        features.items()
        >= (expected | {"digit_ratio": 4 / 38, "extension_length": 4}).items()
    )
    entropies = [entropy(F.lit(text)) for text in ("", "aaaa", "abab", "abca")]
    assert tuple(spark.range(1).select(*entropies).first()) == pytest.approx(
        (0, 0, 1, 1.5)
    )


def test_classifier_generalizes_to_held_out_urls(spark):
    rng = random.Random(0)
    labelled = [
        (generate_url(rng, index % 2 == 1), index % 2 == 1) for index in range(1500)
    ]
    examples = [*labelled[:1000], (None, None)]
    training_df = spark.createDataFrame(examples, "url string, blocked boolean")
    classifier = train_url_classifier(
        training_df, TreeSettings(trees=4, max_training_urls=300)
    )
    predictions_df = filter_urls(
        make_pages_df(spark, [url for url, _ in labelled[1000:]]), [], classifier
    )
    is_correct = [
        (r.verdict == "block") == ((r.page_id or 0) % 2 == 1)
        for r in predictions_df.collect()
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_allows_all_urls_without_training_labels(spark):
    unmatched_df = filter_urls(
        make_pages_df(spark, ["http://a.test/"]), queries.URL_RULES
    )
    assert collect_sorted_rows(unmatched_df, "verdict", "block_probability") == [
        ("allow", None)
    ]
    assert filter_urls(make_pages_df(spark, []), queries.URL_RULES).count() == 0


def test_url_rules_match_sql_on_sample_pages(spark, sample_corpus):
    result_df = queries.url_verdicts(spark, sample_corpus)
    expected = run_sql(
        sql.URL_RULE_MATCHES, pages=pq.read_table(f"{sample_corpus}/pages.parquet")
    )
    assert collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule"
    ) == sort_rows(expected)
