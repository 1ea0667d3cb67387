"""Rule-based URL filtering that falls back to the likelihood ratio of two character n-gram language models.

One Markov model is trained on the URLs that rules allow, and one on those they block. Witten-Bell interpolation makes
the order variable: each context is weighted by how often it was observed and backs off to the next shorter context.
Only built-in Spark expressions are used. Nothing is grouped by host, and n-gram counts use map-side aggregation.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    left,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    var_pop,
    when,
)

from streamlens.llm.tables import broadcast_if_small, save

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEGIN, _END, _FOREIGN = "\x02", "\x03", "\x1a"
# Printable ASCII minus uppercase letters, plus the end-of-URL marker and one out-of-vocabulary symbol.
_ALPHABET_SIZE = 95 - 26 + 2
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-6


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``p_block`` per (``page_id``, ``url``) row.

    The longest matching rule takes precedence; ties go to the longer host, then to blocking. Unmatched URLs are
    blocked if ``p_block`` exceeds ``threshold``. ``log_ratio`` is the per-character log-likelihood under the block
    model minus that under the allow model, using at most ``order`` characters of context. ``p_block`` is calibrated
    from it on a 20% holdout of the rule-matched URLs. If the holdout does not contain both verdicts, ``p_block`` is
    null and unmatched URLs are allowed.

    Null URLs are treated as empty; without ``://``, host and path are empty. URLs are never truncated for scoring.
    Duplicate rows are preserved in both the output and the training data. ``page_id`` may be null.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    urls = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    log_ratios = save(
        _ngram_log_ratios(
            save(_count_ngrams(_with_matching_rule(urls, rules), order)), order
        )
    )
    url_ngrams = urls.select(
        "*", posexplode(_char_ngrams(order)).alias("position", "gram")
    )
    scores = (
        url_ngrams.join(broadcast_if_small(log_ratios), "gram")
        .groupBy("page_id", "url")
        .agg(
            avg("log_ratio").cast("double").alias("log_ratio"),
            count_if(col("position") == 0).alias("copies"),
        )
    )
    scored = save(_with_matching_rule(scores, rules))
    p_block = _fit_calibration(
        scored.filter(_is_calibration_row() & col("ruling").isNotNull())
    )
    verdict = coalesce("ruling", when(p_block > threshold, BLOCK).otherwise(ALLOW))
    return scored.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        p_block.alias("p_block"),
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = col("host"), col("path")
    rules_by_precedence = sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in rules_by_precedence
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return urls.withColumns(
        {
            "host": _ascii_lower(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract("url", _HOST_AND_PATH_PATTERN, 2),
        }
    ).withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _char_ngrams(order: int) -> Column:
    """Return one n-gram per URL character and one for the end marker, each with ``order`` preceding characters."""
    normalised = _ascii_lower(regexp_replace("url", r"[^\x20-\x7E]", _FOREIGN))
    padded = concat(lit(_BEGIN * order), normalised, lit(_END))
    return regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"), 1)


def _count_ngrams(labelled_urls: DataFrame, order: int) -> DataFrame:
    """Return every n-gram of any URL with its count in each model's training data."""
    training_label = when(~_is_calibration_row(), col("ruling"))
    ngrams = labelled_urls.withColumn("teaches", training_label).select(
        "teaches", explode(_char_ngrams(order)).alias("gram")
    )
    return ngrams.groupBy("gram").agg(
        *(count_if(col("teaches") == label).alias(label) for label in (ALLOW, BLOCK))
    )


def _ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's log-probability under the block model minus that under the allow model.

    The result is a decimal so that sums do not depend on Spark's aggregation order.
    """
    suffixes = array(*(right("gram", lit(length)) for length in range(1, order + 2)))
    suffix_counts = counts.withColumn("ending", explode(suffixes))
    # Each window partition is bounded: a context has at most one row per alphabet symbol.
    context_window = Window.partitionBy(left("ending", F.length("ending") - 1))
    suffix_stats = (
        suffix_counts.groupBy("ending")
        .agg(*(F.sum(label).alias(label) for label in (ALLOW, BLOCK)))
        .withColumns(
            {
                label: struct(
                    col(label).alias("seen"),
                    F.sum(label).over(context_window).alias("total"),
                    count_if(col(label) > 0).over(context_window).alias("kinds"),
                )
                for label in (ALLOW, BLOCK)
            }
        )
    )
    stats_by_length = sort_array(collect_list(struct(F.length("ending"), ALLOW, BLOCK)))
    backoff_levels = (
        suffix_counts.select("gram", "ending")
        .join(suffix_stats, "ending")
        .groupBy("gram")
        .agg(stats_by_length.alias("at"))
    )
    log_ratio = log(_witten_bell(col("at")[BLOCK])) - log(
        _witten_bell(col("at")[ALLOW])
    )
    return backoff_levels.select(
        "gram", log_ratio.cast("decimal(8, 5)").alias("log_ratio")
    )


def _witten_bell(backoff_levels: Column) -> Column:
    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        interpolated = try_divide(
            level["seen"] + level["kinds"] * lower_order_prob,
            level["total"] + level["kinds"],
        )
        return coalesce(interpolated, lower_order_prob)

    return aggregate(backoff_levels, lit(1 / _ALPHABET_SIZE), interpolate)


def _fit_calibration(holdout: DataFrame) -> Column:
    """Fit a logistic mapping from ``log_ratio`` to a probability, assuming two Gaussian classes with equal variance."""
    moments = holdout.groupBy("ruling").agg(
        count("*").alias("n"),
        avg("log_ratio").alias("mean"),
        var_pop("log_ratio").alias("variance"),
    )
    class_stats = {row.ruling: row for row in moments.collect()}
    if len(class_stats) < 2:
        return lit(None).cast("double")
    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    pooled_variance = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    slope = (blocked.mean - allowed.mean) / max(pooled_variance, _MIN_VARIANCE)
    log_odds = (
        col("log_ratio") - (allowed.mean + blocked.mean) / 2
    ) * slope + math.log(blocked.n / allowed.n)
    return F.round(1 / (1 + exp(-log_odds)), 6)


def _is_calibration_row() -> Column:
    return crc32(col("url").cast("binary")) % _CALIBRATION_FOLDS == 0


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
