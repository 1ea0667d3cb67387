"""Test URL rules, and the language models against a pure Python reference. All URLs are synthetic."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from streamlens.llm.queries import URL_RULES
from streamlens.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, rows


def pages(spark, values):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", values)
    )


def log_likelihood_per_character(training_urls, url):
    def extract_ngrams(text):
        padded = f"\x02\x02\x02{text}\x03"
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    next_char_counts = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for start in range(4):
            next_char_counts[ngram[start:3]][ngram[3]] += 1
    total = 0
    for ngram in extract_ngrams(url):
        probability = 1 / 71
        for counts in filter(
            None, (next_char_counts[ngram[start:3]] for start in (3, 2, 1, 0))
        ):
            probability = (counts[ngram[3]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / len(extract_ngrams(url))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/"
        + "é\n" * 20_000: ("net", "/fr/" + "é\n" * 20_000, "net/fr/", BLOCK),
        "https://É.com?u=http://a.com/": ("É.com", "", None, ALLOW),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, ALLOW)),
    }
    values = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    result_df = filter_urls(pages(spark, values), URL_RULES, threshold=1)
    actual = rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(
        (page_id, *expected[url]) for page_id, url in values
    )


def test_unmatched_urls_are_classified_by_likelihood_ratio(spark, without_broadcasts):
    rng = Random(8)
    topics = {
        ALLOW: ["library", "science", "history"],
        BLOCK: ["casino", "jackpot", "bonus"],
    }
    sites = [(ALLOW, "good"), (BLOCK, "bad"), (ALLOW, "org"), (BLOCK, "org")] * 50
    urls = [
        f"http://{'-'.join(rng.choices(topics[label], k=2))}.{tld}/{n}"
        for n, (label, tld) in enumerate(sites)
    ]
    result_df = filter_urls(
        pages(spark, enumerate(urls)), [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")]
    )
    actual = rows(result_df, "page_id", "verdict", "log_ratio")
    assert [verdict for _, verdict, _ in actual] == [label for label, _ in sites]

    allowed, blocked = (
        [url for url in urls[offset::4] if zlib.crc32(url.encode()) % 5]
        for offset in (0, 1)
    )
    for url, (_, _, log_ratio) in zip(urls[:8], actual):
        expected = log_likelihood_per_character(
            blocked, url
        ) - log_likelihood_per_character(allowed, url)
        assert log_ratio == pytest.approx(expected, abs=1e-5)


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert rows(filter_urls(pages(spark, []), [])) == []
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(pages(spark, []), [UrlRule("deny", "com")])
