"""Classify URLs as allowed or blocked using explicit rules, falling back to logistic regression on character n-grams.

Features and scores are built-in SQL expressions, so classifying a table takes one scan with no shuffle or Python UDF.
A large blocklist can be passed as a DataFrame of rules, which is joined instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    min_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from mapweave.llm.columns import ascii_lower, sanitize_text
from mapweave.operators.balance import adaptive_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GRAM_SIZES = (3, 4, 5)

# Log-odds magnitude used when the training data contains only one class.
_CERTAIN_LOG_ODDS = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, with ``path`` matched as a prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Model coefficients. The log-odds of blocking are ``intercept`` plus the weights of a URL's n-gram buckets."""

    intercept: float
    weights: tuple[float, ...] = (0.0,)


def fit_url_model(
    labelled_df: DataFrame, *, buckets: int = 1 << 16, penalty: float = 0.002
) -> UrlModel:
    """Fit a logistic regression with an L2 ``penalty`` on all rows of ``url`` and the boolean label ``blocked``.

    Rows without a label or host are dropped; duplicates are kept. If only one class is present, the model always
    predicts it. With no training rows, it allows every URL.
    """
    host, path = _extract_host_and_path()
    ngrams = _hash_ngrams(host, path, buckets).cast("array<string>").alias("grams")
    valid_df = labelled_df.where(col("blocked").isNotNull() & (host != ""))
    train_df = valid_df.select(ngrams, col("blocked").cast("double").alias("label"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(_CERTAIN_LOG_ODDS if max_label else -_CERTAIN_LOG_ODDS)
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=buckets
    ).fit(train_df)
    model = LogisticRegression(regParam=penalty, standardization=False, tol=1e-4).fit(
        vectorizer.transform(train_df)
    )
    bucket_weights = dict(
        zip(map(int, vectorizer.vocabulary), map(float, model.coefficients.toArray()))
    )
    return UrlModel(
        model.intercept,
        tuple(bucket_weights.get(bucket, 0.0) for bucket in range(buckets)),
    )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. The longest matching rule applies, with ties going to ``block``. If none matches, ``rule``
    is null and the URL is blocked when its score, the predicted probability, exceeds ``threshold``.

    Every rule in a sequence is evaluated for every URL. For more than a few dozen rules, pass a DataFrame of any size
    with the fields of :class:`UrlRule`. In that DataFrame, a null path is treated as empty, and rules with a null host
    or verdict are ignored.

    A URL that is null or lacks ``://`` gets an empty host and path and is scored normally. Long URLs are not
    truncated. All rows are kept, including duplicates, and empty input gives empty output. Other columns pass through
    unless their names collide with an output column.
    """
    parsed = pages.withColumns(dict(zip(("host", "path"), _extract_host_and_path())))
    host, path = col("host"), col("path")
    if isinstance(rules, DataFrame):
        with_rule = adaptive_join(
            parsed.drop("rule"),
            _join_longest_rules(parsed, rules),
            ["host", "path"],
            "left",
        )
    else:
        with_rule = parsed.withColumn("rule", _match_longest_rule(host, path, rules))
    scored = with_rule.withColumn(
        "block_score", _predict_block_probability(host, path, model)
    )
    predicted = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("rule.verdict", predicted)).withColumn(
        "rule", col("rule.rule")
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    url = sanitize_text("url")
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)), regexp_extract(
        url, _HOST_AND_PATH, 2
    )


def _hash_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of all n-grams. The same n-gram hashes differently in the host and the path."""

    def hash_part(part: str, text: Column, size: int) -> Column:
        ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))"))
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), lit(num_buckets))
        )

    parts = {"host": concat(lit("."), host, lit(".")), "path": ascii_lower(path)}
    return array_distinct(
        concat(
            *(hash_part(*part, size) for part in parts.items() for size in _GRAM_SIZES)
        )
    )


def _predict_block_probability(host: Column, path: Column, model: UrlModel) -> Column:
    # Spark constant-folds this into one array; separate literals would cost one JVM call per weight.
    weights = split(
        lit(",".join(f"{weight:.6g}" for weight in model.weights)), ","
    ).cast("array<double>")
    buckets = _hash_ngrams(host, path, len(model.weights))
    log_odds = aggregate(
        buckets, lit(model.intercept), lambda acc, bucket: acc + get(weights, bucket)
    )
    return 1 / (1 + exp(-log_odds))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    return coalesce(
        *map(match_rule, ranked_rules),
        lit(None).cast("struct<rule string, verdict string>"),
    )


def _join_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` for each ``host`` and ``path`` that has a match.

    Each path is looked up once per distinct prefix length in its domain's rules, regardless of the number of rules.
    """
    rules = rules.select(
        col("host").alias("domain"), sanitize_text("path").alias("prefix"), "verdict"
    ).dropna()
    max_labels = rules.agg(F.max(F.size(split("domain", "[.]")))).first()[0] or 1
    domains = expr(
        f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
    )
    url_domains = urls.select(
        "host", "path", explode(array_distinct(domains)).alias("domain")
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    prefixes = adaptive_join(url_domains, prefix_lengths, "domain").where(
        "length <= length(path)"
    )
    prefixes = prefixes.withColumn("prefix", left("path", "length"))
    matches = adaptive_join(prefixes, rules.distinct(), ["domain", "prefix"])
    name = concat("domain", "prefix")
    rank = struct(-length(name), col("verdict") != BLOCK, "domain")
    return matches.groupBy("host", "path").agg(
        min_by(struct(name.alias("rule"), "verdict"), rank).alias("rule")
    )
