"""Statistical randomness tests for short strings, implemented as Spark expressions.

A string is interpreted in the narrowest encoding that contains all its symbols. Five statistics are
computed, each approximately standard normal for random input and larger for words or identifiers:

- ``uniformity``: chi-squared of the symbol counts, with the Wilson-Hilferty transformation;
- ``runs``: how rarely the string crosses between the lower and upper half of the alphabet;
- ``serial``: the correlation between consecutive symbols;
- ``commonness``: the signed square root of chi-squared for a trend towards the letters most common
  in words. Counts are pooled into three bins, so even sixteen symbols are enough for this test;
- ``case_runs``: how rarely the string switches between lowercase, uppercase and other symbols.

Passing is weak evidence for a short string, because short words pass too. For ordinary text,
however, the last two statistics grow with the square root of the length, which gives each string a
p-value: the probability that ordinary text of the same length looks at least as random.
"""

from collections import Counter
from statistics import fmean, pstdev
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    cbrt,
    coalesce,
    exp,
    greatest,
    lit,
    position,
    regexp_count,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from ascentry.llm.columns import let

# Each encoding's alphabet in code point order, from the narrowest encoding to the widest.
ENCODINGS = (
    ("base16", digits + "abcdef"),
    ("base16", digits + "ABCDEF"),
    ("base26", ascii_lowercase),
    ("base26", ascii_uppercase),
    ("base32", "234567" + ascii_uppercase),
    ("base32", "234567" + ascii_lowercase),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", "+/" + digits + ascii_uppercase + ascii_lowercase),
    ("base64", "-" + digits + ascii_uppercase + "_" + ascii_lowercase),
)
# A single z-score further than this from 0 is enough to reject randomness.
REJECTION_THRESHOLD = 4.0
# Trend test weights for the symbols most common in words and identifiers (case-insensitive).
COMMON_SYMBOL_WEIGHTS = {"etaoinsr_/-": 3, "lcdhumpgf": 2}
# For ``commonness`` and ``case_runs`` on ordinary text: a low estimate of the mean per sqrt(length)
# and a high estimate of the standard deviation. Words and identifiers are near 0.7 and 0.8.
TEXT_DRIFT, TEXT_SPREAD = 0.55, 0.85
STATISTICS = ("uniformity", "runs", "serial", "commonness", "case_runs")


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of ``encoding``, the five statistics and ``p_text``.

    ``token`` must have at least two symbols. ``case_runs`` is null for an encoding made up only of
    letters of one case. ``p_text`` is 1 for a string that matches no encoding or fails a test.
    """
    encoding_matches = [
        when(token.rlike(f"\\A[{symbols}]+\\z"), _describe_encoding(name, symbols))
        for name, symbols in ENCODINGS
    ]

    def run_tests(encoding_info: Column) -> Column:
        indices = transform(
            split(token, ""), lambda symbol: position(symbol, encoding_info.symbols)
        )
        text_scores = [
            _commonness_z_score(token, encoding_info),
            _case_runs_z_score(token, encoding_info),
        ]
        statistics = let(
            indices,
            lambda v: array(
                *_sequence_statistics(v, encoding_info.symbols), *text_scores
            ),
        )
        return let(
            statistics,
            lambda z: _build_test_result(z, encoding_info.encoding, F.length(token)),
        )

    return let(coalesce(*encoding_matches), run_tests)


def benjamini_hochberg_threshold(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value significant under Benjamini-Hochberg, or null if there is none."""

    def max_significant(sorted_p: Column) -> Column:
        return array_max(
            F.filter(sorted_p, lambda p, i: p <= fdr * (i + 1) / size(sorted_p))
        )

    return let(sort_array(p_values), max_significant)


def _describe_encoding(encoding: str, symbols: str) -> Column:
    """Build a struct with an encoding's alphabet and its parameters for uniformly random symbols.

    These are the mean and standard deviation of the symbol weight, and the probabilities that two
    or three symbols have the same case.
    """
    weight_by_symbol = {
        symbol: weight
        for group, weight in COMMON_SYMBOL_WEIGHTS.items()
        for symbol in group
    }
    weights = [weight_by_symbol.get(symbol.lower(), 0) for symbol in symbols]
    case_counts = Counter(
        (symbol.islower(), symbol.isupper()) for symbol in symbols
    ).values()
    fields = {
        "encoding": encoding,
        "symbols": symbols,
        "mean_weight": fmean(weights),
        "weight_spread": pstdev(weights),
        "two_alike": sum((count / len(symbols)) ** 2 for count in case_counts),
        "three_alike": sum((count / len(symbols)) ** 3 for count in case_counts),
    }
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _commonness_z_score(token: Column, encoding_info: Column) -> Column:
    counts = {
        group: regexp_count(token, lit(f"(?i)[{group}]"))
        for group in COMMON_SYMBOL_WEIGHTS
    }
    total_weight = sum(
        counts[group] * float(w) for group, w in COMMON_SYMBOL_WEIGHTS.items()
    )
    n = F.length(token)
    return (total_weight - n * encoding_info.mean_weight) / (
        encoding_info.weight_spread * sqrt(n)
    )


def _case_runs_z_score(token: Column, encoding_info: Column) -> Column:
    n = F.length(token)
    p_same = encoding_info.two_alike
    same_case_pairs = n - regexp_count(token, lit("[a-z]+|[A-Z]+|[^A-Za-z]+"))
    # Adjacent pairs share a symbol, so the variance includes a covariance term.
    variance = (n - 1) * (p_same - p_same**2) + (n - 2) * (
        encoding_info.three_alike - p_same**2
    ) * 2
    return try_divide(same_case_pairs - (n - 1) * p_same, sqrt(variance))


def _sequence_statistics(indices: Column, symbols: Column) -> list[Column]:
    """Compute the uniformity, runs and serial correlation z-scores from 1-based symbol indices."""
    n, k = size(indices), F.length(symbols)
    midpoint = (k + 1) / 2

    def scaled_pairwise_sum(term_fn) -> Column:
        terms = zip_with(
            F.slice(indices, 1, n - 1), F.slice(indices, 2, n - 1), term_fn
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x) / sqrt(n - 1)

    chi_squared = k * _sum_of_squared_counts(indices) / n - n
    variance = 2 / (9 * (k - 1))
    uniformity = (cbrt(chi_squared / (k - 1)) - (1 - variance)) / sqrt(variance)
    runs = scaled_pairwise_sum(lambda a, b: signum((a - midpoint) * (b - midpoint)))
    serial = scaled_pairwise_sum(lambda a, b: (a - midpoint) * (b - midpoint)) / (
        (k * k - 1) / 12
    )
    return [uniformity, runs, serial]


def _sum_of_squared_counts(values: Column) -> Column:
    def build_state(last_value: Column, count: Column, total: Column) -> Column:
        return struct(
            last_value.alias("last"), count.alias("seen"), total.alias("total")
        )

    def update(acc: Column, value: Column) -> Column:
        prior_count = when(acc.last == value, acc.seen).otherwise(0)
        return build_state(value, prior_count + 1, acc.total + 2 * prior_count + 1)

    return aggregate(
        sort_array(values), build_state(lit(0), lit(0), lit(0.0)), update
    ).total


def _build_test_result(z: Column, encoding: Column, length: Column) -> Column:
    z_scores = {name: z[i] for i, name in enumerate(STATISTICS)}
    commonness, case_runs = (
        z_scores[name] - TEXT_DRIFT * sqrt(length) for name in STATISTICS[-2:]
    )
    p_text = let(
        coalesce((commonness + case_runs) / 2**0.5, commonness) / TEXT_SPREAD,
        _normal_cdf,
    )
    # The last two tests are one-sided, as typed passwords can be less word-like than random strings.
    passes_all = (
        greatest(array_max(z), -array_min(F.slice(z, 1, 3))) <= REJECTION_THRESHOLD
    )
    return struct(
        encoding.alias("encoding"),
        *[statistic.alias(name) for name, statistic in z_scores.items()],
        when(passes_all, p_text).otherwise(1.0).alias("p_text"),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with a logistic function, accurate to 0.0002."""
    return 1 / (1 + exp(-1.5976 * z - 0.070566 * z * z * z))
