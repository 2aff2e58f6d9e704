"""Document quality rules and host-level quality filtering.

A host's observed failure rate is noisy when it has few documents. Each rate is therefore shrunk
towards the mean across hosts, using a beta prior fitted to all hosts by the method of moments. A
host is rejected when the lower credible bound of its rate exceeds both the threshold and the prior
mean. All of its documents are then rejected, even those that pass every rule. Only built-in SQL
functions are used.

Null and empty texts have no words and fail as too short. Metrics cover the full text and take
O(n log n). Duplicate rows are counted individually. A document without a host is evaluated on the
document rules only. A value exactly at a threshold passes. Empty input produces empty output.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    var_samp,
    when,
)

from orderlake.functions.columns import as_column
from orderlake.llm.columns import (
    WORD_PATTERN,
    indexes,
    let,
    find_matches,
    unique_column_name,
    text_or_empty,
)
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Each rule takes the ``text_metrics`` struct and returns true if the document fails it.
Rules = Mapping[str, Callable[[Column], Column]]
BASIC_RULES: Rules = {
    "too_short": lambda m: m.n_words < 10,
    "repetitive": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
}
RULES: Rules = {
    **BASIC_RULES,
    "symbol_heavy": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "duplicate_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "shouting": lambda m: 100 * m.n_capitals > 60 * m.word_chars,
    "stuttering": lambda m: 100 * m.n_echoes > 40 * m.n_words,
}

ANY_RULE = "any"
MAX_HOST_FAILURE_RATE = 0.5

# Lower and upper bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0
# Standard deviations below the posterior mean: a one-sided 95% bound.
_CREDIBLE_Z_SCORE = 1.645


def text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. Words are separated by ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_lines`` counts lines that contain a word.
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by any 5-gram that occurs more than once, including its first occurrence.
    ``n_echoes`` counts words equal to the preceding word.
    """

    def compute_metrics(parts: Column) -> Column:
        text = parts.text
        words = parts.words
        lines = parts.lines
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_text(text: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines")
        return struct(
            text.alias("text"), find_matches(text, WORD_PATTERN).alias("words"), lines
        )

    return let(let(text_or_empty(text), split_text), compute_metrics)


def _words_in_repeated_windows(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before, after = (get(sorted_entries, i + step).window for step in (-1, 1))
            return (entry.window == before) | (entry.window == after)

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_repeated_words(windows: Column) -> Column:
        entries = transform(
            windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            n_repeated
        )

    return let(
        transform(indexes(size(words) - WINDOW_WORDS + 1), window_at),
        count_repeated_words,
    )


def extract_host(source: Column | str) -> Column:
    """Extract a URL's lowercase domain without ``www.``. A bare name is treated as the host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(trim(regexp_extract(lower(source), pattern, 1)), lit(""))


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates. ``strength`` is its effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float | None, variance: float | None, mean_inv_size: float | None
    ):
        """Fit the prior from the mean and variance of host rates and the mean of 1 / host size.

        Sampling noise alone contributes a variance of ``mean * (1 - mean) * mean_inv_size``. The
        smaller the excess variance, the stronger the prior.
        """
        if not variance or mean_inv_size >= 1:
            return cls(mean or 0.0, _STRONGEST_PRIOR)
        overdispersion = (variance / (mean * (1 - mean)) - mean_inv_size) / (
            1 - mean_inv_size
        )
        strength = 1 / overdispersion - 1 if overdispersion > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrunk(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)

    def at_least(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the lower credible bound of a host's failure rate."""
        rate = self.shrunk(n_failures, n_docs)
        return rate - _CREDIBLE_Z_SCORE * sqrt(
            rate * (1 - rate) / (n_docs + self.strength + 1)
        )


def evaluate_hosts(
    failures: DataFrame, rules: Rules = RULES, max_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate per-document ``host`` and ``failed_rules`` into one row per host.

    The result has ``n_docs``, a ``rejected`` flag, and the structs ``failures`` (counts) and
    ``rates`` (posterior means), each with a field per rule and one for ``any`` rule.
    """
    conditions = {name: array_contains("failed_rules", name) for name in rules}
    conditions[ANY_RULE] = size("failed_rules") > 0
    count_aggs = struct(
        *(count_if(failed).alias(name) for name, failed in conditions.items())
    )
    by_host = failures.filter(col("host").isNotNull()).groupBy("host")
    hosts = materialize(
        by_host.agg(F.count("*").alias("n_docs"), count_aggs.alias("failures"))
    )

    n_docs = col("n_docs")
    n_failures = col("failures")
    rates = [n_failures[name] / n_docs for name in conditions]
    moments = hosts.agg(*(struct(avg(r), var_samp(r), avg(1 / n_docs)) for r in rates))
    priors = {
        name: BetaPrior.from_moments(*m) for name, m in zip(conditions, moments.first())
    }

    smoothed = (
        prior.shrunk(n_failures[name], n_docs).alias(name)
        for name, prior in priors.items()
    )
    overall = priors[ANY_RULE]
    rejected = overall.at_least(n_failures[ANY_RULE], n_docs) > max(
        max_rate, overall.mean
    )
    return hosts.withColumns({"rates": struct(*smoothed), "rejected": rejected})


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Rules = RULES,
    max_host_rate: float = MAX_HOST_FAILURE_RATE,
    keep_text: bool = True,
    output: str = "quality",
) -> DataFrame:
    """Add or replace the ``output`` struct with each document's metrics, failed rules and flags.

    Its ``kept`` field is true if the document passes every rule and its host isn't rejected.
    Metrics are computed once, after which the text is dropped unless ``keep_text`` is set. Skewed
    hosts are counted by partial aggregation and joined without shuffling their rows.
    """
    host_key, metrics_col, result_col = (
        unique_column_name(docs, f"{output}_{x}") for x in ("host", "own", "verdict")
    )

    def with_failed_rules(metrics: Column) -> Column:
        names = (when(rule(metrics), name) for name, rule in rules.items())
        return metrics.withField("failed_rules", array_compact(array(*names)))

    metrics_df = docs.withColumns(
        {
            metrics_col: let(text_metrics("text"), with_failed_rules),
            host_key: extract_host(as_column(host)),
        }
    )
    metrics_df = materialize(metrics_df if keep_text else metrics_df.drop("text"))
    failures = metrics_df.select(
        col(host_key).alias("host"), f"{metrics_col}.failed_rules"
    )
    hosts = evaluate_hosts(failures, rules, max_host_rate).select(
        col("host").alias(host_key),
        struct(col("rates")[ANY_RULE].alias("rate"), "rejected").alias(result_col),
    )

    rejected = coalesce(col(result_col).rejected, lit(False))
    quality = struct(
        f"{metrics_col}.*",
        col(host_key).alias("host"),
        col(result_col).rate.alias("host_failure_rate"),
        rejected.alias("host_rejected"),
        ((size(col(metrics_col).failed_rules) == 0) & ~rejected).alias("kept"),
    )
    return (
        join_per_key(metrics_df, hosts, [host_key])
        .withColumn(output, quality)
        .drop(host_key, metrics_col, result_col)
    )
