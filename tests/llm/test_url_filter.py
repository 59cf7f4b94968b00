import random
import re

import pytest

from orderloom.llm.queries import read_table
from orderloom.llm.url_filter import UrlRule, classify_urls, train_url_classifier
from tests.llm.corpora import assert_rows_equal, make_df, ascii_lower, read_rows

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield synthetic (url, blocked) pairs. A keyword in the host or path indicates the label."""
    rng = random.Random(seed)

    def generate_noise():
        return "".join(rng.choices("bdfghklmnprstu", k=5))

    for _ in range(count):
        blocked = rng.random() < 0.4
        keyword = rng.choice(
            ["casino", "jackpot", "pills"] if blocked else ["museum", "garden", "news"]
        )
        host, path = rng.choice(
            [
                (f"{generate_noise()}{keyword}", generate_noise()),
                (generate_noise(), f"{keyword}-{generate_noise()}"),
            ]
        )
        yield f"https://{host}.example.org/{path}", blocked


def apply_url_rules(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return page_id, host, path, rule and rule.name, rule.verdict if rule else "allow"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 400),
        (None, True),
        ("https://example.org/", None),
        ("", False),
    ]
    return train_url_classifier(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))


def test_longest_matching_rule_applies_and_untrained_model_allows_unmatched_urls(
    spark, tables
):
    untrained_model = train_url_classifier(
        spark.createDataFrame([], LABELLED_URL_SCHEMA)
    )
    classified_df = classify_urls(
        read_table(spark, tables, "pages"), untrained_model, RULES
    )
    assert_rows_equal(
        classified_df.drop("block_score"),
        [apply_url_rules(*page[:2]) for page in read_rows(tables, "pages")],
    )


def test_model_classifies_unseen_urls(spark, model):
    unseen_urls = list(generate_labelled_urls(2, 300))
    classified_rows = classify_urls(
        make_df(spark, "pages", [(n, url) for n, (url, _) in enumerate(unseen_urls)]),
        model,
    ).collect()
    assert sum(
        (row.verdict == "block") == unseen_urls[row.page_id][1]
        for row in classified_rows
    ) >= 0.97 * len(unseen_urls)


def test_rule_overrides_model_prediction(spark, model):
    urls = [
        "https://casino.example.org/fr/casino",
        "https://casino.example.org/en/casino",
        "https://museum.net/",
    ]
    classified_df = classify_urls(
        make_df(spark, "pages", enumerate(urls)), model, RULES
    )
    assert_rows_equal(
        classified_df.select(
            "page_id", "rule", "verdict", classified_df.block_score > 0.5
        ),
        [
            (0, "org/fr/", "allow", True),
            (1, None, "block", True),
            (2, "net/", "block", False),
        ],
    )
