"""Document quality rules, and host-level filtering based on the share of documents that fail them.

Each host's failure rate is shrunk towards the mean across hosts using a fitted beta prior, so that a
small host is not rejected because of one bad page. Only built-in Spark functions are used. The texts
are scanned once, and only their metrics are materialized and shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ordertide.functions.arrays import let
from ordertide.llm.frames import spread, text
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import lookup_join
from ordertide.workspace import stage

# Each rule is a SQL predicate over the text metrics that is true when a document fails.
QUALITY_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8
# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, with pseudo-counts of ``alpha`` failures and ``beta`` passes."""

    alpha: float
    beta: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> BetaPrior:
        """Fit to ``n_failed / n_docs`` by the method of moments, net of sampling noise, weighting hosts equally."""
        rate = "n_failed / n_docs"
        mean, variance, noise = host_counts.selectExpr(
            f"avg({rate})", f"var_samp({rate})", "avg(1 / n_docs)"
        ).first()
        if variance is None or noise == 1 or mean in (0, 1):
            strength = _WEAKEST_PRIOR
        else:
            correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
            strength = max(
                1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR
            )
        return cls((mean or 0.0) * strength, (1 - (mean or 0.0)) * strength)


def evaluate_documents(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, str] = QUALITY_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the text metrics, ``failed_rules``, host result and ``kept`` flag for each ``(doc_id, text)`` row.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most
    ``max_failure_rate``. A null or blank text has no words and is too short. A row with a null host is
    evaluated on the rules alone and gets a null rate. Duplicate rows all count; other columns are ignored.
    """
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    metrics = stage(compute_text_metrics(docs, host)).selectExpr(
        "*", f"array_compact(array({checks_sql})) AS failed_rules"
    )
    host_results = evaluate_hosts(metrics, max_failure_rate).select(
        "host", "host_failure_rate", "host_failed"
    )
    return lookup_join(metrics, host_results, ["host"]).selectExpr(
        *metrics.columns,
        "host_failure_rate",
        "host_failed IS TRUE AS host_failed",
        "size(failed_rules) = 0 AND host_failed IS NOT TRUE AS kept",
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``(host, failed_rules)`` rows into ``(host, n_docs, n_failed, host_failure_rate, host_failed)``."""
    with_host = doc_results.where("host IS NOT NULL")
    host_counts = stage(
        aggregate(
            with_host,
            ["host"],
            n_docs="count(*)",
            n_failed="count_if(size(failed_rules) > 0)",
        )
    )
    prior = BetaPrior.fit(host_counts)
    rate = (col("n_failed") + prior.alpha) / (col("n_docs") + prior.alpha + prior.beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_failed": rate > max_failure_rate}
    )


def compute_text_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Return ``doc_id``, ``host`` and the metrics used by the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` duplicates
    of an earlier non-blank line, and ``n_repeat_words`` words covered by a repeated 8-gram.
    """
    texts = spread(docs).select("doc_id", host.alias("host"), text().alias("text"))
    tokenized = texts.selectExpr(
        "*",
        f"regexp_extract_all(text, r'{_WORD_PATTERN}', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_PATTERN}') AS lines",
    )
    return tokenized.selectExpr(
        "doc_id",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(if(size(words) > {_WINDOW_WORDS}, {_repeated_word_count_sql()}, 0)) AS n_repeat_words",
    )


def _repeated_word_count_sql() -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    N-grams are compared by 64-bit hashes, computed by doubling the window width at each step. The
    hashes are sorted only for texts that contain a duplicate.
    """
    ngrams, width = "words", 1
    while width < _WINDOW_WORDS:
        halves = f"slice(runs, 1, size(runs) - {width}), slice(runs, {width + 1}, size(runs))"
        ngrams = let(ngrams, "runs", f"zip_with({halves}, (a, b) -> xxhash64(a, b))")
        width = 2 * width

    is_duplicate = (
        "w.hash = get(ranked, place - 1).hash OR w.hash = get(ranked, place + 1).hash"
    )
    duplicate_starts = let(
        "sort_array(transform(windows, (hash, start) -> named_struct('hash', hash, 'start', start)))",
        "ranked",
        f"sort_array(filter(ranked, (w, place) -> {is_duplicate}).start)",
    )
    new_word_counts = f"transform(starts, (start, place) -> least({_WINDOW_WORDS}, start - get(starts, place - 1)))"
    covered_count = let(
        duplicate_starts,
        "starts",
        f"aggregate({new_word_counts}, 0, (total, more) -> total + more)",
    )
    return let(
        ngrams,
        "windows",
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
    )
