"""Detect and redact secrets row by row, using only built-in Spark functions.

Three regex rules match well-known secret formats. In addition, every token of 16 or more characters
goes through the randomness tests. The tokens of a document form one family of hypothesis tests, and
those that are significant under false discovery rate control are also reported as secrets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ascentry.llm import randomness
from ascentry.llm.columns import let, prefix_scan, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` if it has at least ``min_length`` characters.

    The group must end where the match of ``pattern`` ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
LONG_TOKEN_RULE = SecretRule("random", r"[A-Za-z0-9+/_-]{16,}")
FALSE_DISCOVERY_RATE = 0.05
PAGE_CHARS = 256


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``(kind, start, end, encoding)`` spans in ``text``.

    Offsets are zero-based code point positions, end exclusive. ``kind`` comes from
    ``SECRET_RULES``, or is ``random`` for tokens flagged by the randomness tests; only those have
    an encoding. Spans of different kinds may overlap and are sorted by start, then by kind in that
    order. Null or empty text yields no spans, and long text is not truncated. All rows and other
    columns are preserved, including duplicates and nulls. Empty input returns an empty DataFrame.

    The span of an assignment covers its value. With ``whole_matches`` it starts at the key name.
    """
    secrets = _detect_secret_spans(text_or_empty(), false_discovery_rate, whole_matches)
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping secrets into one.

    Null text, text without secrets and all other columns are unchanged. Long text is redacted in
    full, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    text = col("text")
    secrets = _detect_secret_spans(text_or_empty(), false_discovery_rate)

    def redact(spans: Column) -> Column:
        return when(size(spans) == 0, text).otherwise(
            concat_ws(marker, _gaps(text, spans))
        )

    return docs.withColumn("text", let(secrets, redact))


def _detect_secret_spans(
    text: Column, false_discovery_rate: float, whole_matches: bool = False
) -> Column:
    def apply_rule(rule: SecretRule) -> Column:
        null_encoding = lit(None).cast("string")
        matches = _find_matches(text, rule, whole_matches)
        return transform(matches, lambda match: _build_span(match, rule, null_encoding))

    spans = sort_array(
        concat(
            *map(apply_rule, SECRET_RULES),
            _find_random_token_spans(text, false_discovery_rate),
        )
    )
    fields = ("kind", "start", "end", "encoding")
    return transform(
        spans, lambda span: struct(*[span[name].alias(name) for name in fields])
    )


def _build_span(match: Column, rule: SecretRule, encoding: Column) -> Column:
    return struct(
        match.start.alias("start"),
        lit((*SECRET_RULES, LONG_TOKEN_RULE).index(rule)).alias("order"),
        match.end.alias("end"),
        lit(rule.kind).alias("kind"),
        encoding.alias("encoding"),
    )


def _find_matches(
    text: Column, rule: SecretRule, whole_matches: bool = False
) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each match.

    Offsets are computed from a cumulative sum of the match and gap lengths.
    """
    pattern = lit(rule.pattern)

    def add_offsets(values: Column) -> Column:
        full_matches = regexp_extract_all(text, pattern, 0) if rule.group else values
        gaps = F.slice(split(text, rule.pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, full_matches, lambda gap, match: length(gap) + length(match))
        )
        ends = when(size(values) > 0, ends).otherwise(array())
        span_texts = full_matches if whole_matches else values
        offsets = zip_with(
            span_texts, ends, lambda span, end: array(end - length(span), end)
        )
        return zip_with(values, offsets, build_match)

    def build_match(value: Column, bounds: Column) -> Column:
        return struct(
            value.alias("value"), bounds[0].alias("start"), bounds[1].alias("end")
        )

    matches = let(regexp_extract_all(text, pattern, rule.group), add_offsets)
    return F.filter(matches, lambda match: length(match.value) >= rule.min_length)


def _find_random_token_spans(text: Column, false_discovery_rate: float) -> Column:
    def filter_significant(test_results: Column) -> Column:
        threshold = randomness.benjamini_hochberg_threshold(
            test_results.result.p_text, false_discovery_rate
        )
        return let(
            threshold,
            lambda cutoff: F.filter(test_results, lambda t: t.result.p_text <= cutoff),
        )

    tokens = _find_matches(text, LONG_TOKEN_RULE)
    test_results = transform(
        tokens,
        lambda m: struct(
            m.alias("match"), randomness.run_randomness_tests(m.value).alias("result")
        ),
    )
    significant = let(test_results, filter_significant)
    return transform(
        significant, lambda t: _build_span(t.match, LONG_TOKEN_RULE, t.result.encoding)
    )


def _gaps(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans."""
    starts = concat(array(lit(0)), prefix_scan(spans.end, greatest))
    ends = concat(spans.start, array(length(text)))

    # Seeking to a code point takes linear time, so long text is first split into short pages.
    def extract_substring(pages: Column, start: Column, end: Column) -> Column:
        first_page, last_page = (
            floor(offset / PAGE_CHARS).cast("int") for offset in (start, end)
        )
        page_text = concat_ws(
            "", F.slice(pages, first_page + 1, last_page - first_page + 1)
        )
        return when(
            start <= end, substring(page_text, start % PAGE_CHARS + 1, end - start)
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0),
        lambda pages: zip_with(
            starts, ends, lambda start, end: extract_substring(pages, start, end)
        ),
    )
