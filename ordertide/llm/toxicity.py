"""Scores documents for toxicity by matching clauses with a weighted finite-state grammar.

Labelled documents are used to extend the insult lexicon and to calibrate clause weights into a
probability. Scoring is a single pass without a shuffle, unless the lexicon is too large to send to every
task. In that case, the lower-weight entries are joined to the texts that contain them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, exp, struct
from pyspark.sql.pandas.types import from_arrow_type

from ordertide.llm.batches import per_text, sorted_distinct, chunk_texts
from ordertide.llm.clause_grammar import SEED_INSULTS, ClauseGrammar
from ordertide.llm.frames import (
    join_on_text_key,
    pack_row,
    spread,
    text,
    text_key,
    unpack_row,
)
from ordertide.llm.words import TokenizedTexts, folded, ngram_hashes
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import lookup_join, stage_if_large
from ordertide.workspace import stage

REJECTION_THRESHOLD = 0.3

_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)
_MATCHES_TYPE = pa.struct({"n_words": pa.int64(), "clauses": _CLAUSES_TYPE})
_TOTAL_WEIGHT_SQL = (
    "aggregate(matches.clauses.weight, 0D, (total, weight) -> total + weight)"
)
# Intercept, total clause weight, clause weight per 100 words, and maximum clause weight.
_FEATURES = (
    "1D",
    f"least(log1p({_TOTAL_WEIGHT_SQL}), 4)",
    f"least(log1p(100 * {_TOTAL_WEIGHT_SQL} / greatest(matches.n_words, 100)), 4)",
    "least(coalesce(array_max(matches.clauses.weight), 0), 4)",
)
_FEATURE_GRID_STEP = 0.05
# Priors: the fraction of words that are insults, and the fraction of an insult's occurrences in toxic texts.
_INSULT_PRIOR, _INSULT_PURITY = 0.002, 0.95
_MIN_INSULT_WEIGHT = 0.2
# A stem is learned only if at least _LEAST_FORMS distinct words in toxic texts share it.
_STEM_LENGTHS, _LEAST_FORMS = (4, 5, 6, 7), 3


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon and a logistic model over matched clauses. The default model needs no labels.

    An entry such as ``idiot*`` is a stem of four to seven letters that matches any word with that prefix.
    ``insults`` is sent to every task. ``further`` is a staged ``(word, weight)`` table of any overflow entries.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    coefficients: Sequence[float] = (-4.0, 1.0, 3.0, 1.5)
    further: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, most_insults: int = 50_000
    ) -> ToxicityModel:
        """Fit a model on the ``(doc_id, text)`` rows that have a ``toxic`` value of 1 or 0 in ``labels``.

        Null labels and ids are skipped, and an id with conflicting labels counts as toxic. Returns the default
        model unless both classes are present. The top ``most_insults`` entries by weight are sent to every task
        and the rest are staged as ``further``, so this limit does not affect scores.
        """
        deduped_labels = stage_if_large(
            aggregate(
                labels.where("toxic IS NOT NULL"),
                ["doc_id"],
                toxic="max(int(toxic)) > 0",
            )
        )
        texts = spread(docs).select("doc_id", text().alias("text"))
        examples = stage(
            lookup_join(texts, deduped_labels, ["doc_id"], "inner").drop("doc_id")
        )
        default = cls()
        if examples.select("toxic").distinct().count() < 2:
            return default
        learned, overflow = _learn_insult_weights(examples, most_insults)
        model = cls(learned | default.insults, further=overflow)
        return replace(
            model,
            coefficients=_calibrate(
                _match_documents(examples, model), default.coefficients
            ),
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the matched ``clauses`` (start, end and weight) and a ``toxicity`` score from 0 to 1.

    The score depends only on the text, so duplicate texts get the same score. A null or empty text has
    no clauses and scores the same as any text without matches.
    """
    margin = " + ".join(
        f"{weight!r}D * {feature}"
        for weight, feature in zip(model.coefficients, _FEATURES)
    )
    matched = _match_documents(spread(docs), model)
    scored = matched.selectExpr(
        "row", "matches.clauses", f"1 / (1 + exp(-({margin}))) AS toxicity"
    )
    return unpack_row(scored, "clauses", "toxicity")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    packed = docs.select(struct("*").alias("own"), "text")
    return (
        with_toxicity(packed, model).where(col("toxicity") < threshold).select("own.*")
    )


def _match_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document as a ``row`` struct (see ``pack_row``) with its ``matches`` against the full lexicon."""
    insults = dict(model.insults)
    entries = pa.array(list(insults), pa.string())
    if model.further is None:
        return pack_row(
            docs,
            matches=per_text(
                lambda texts: _match_clauses(texts, insults, entries), _MATCHES_TYPE
            ),
        )

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_with_overflow(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, overflow in batches:
            for chunk in chunk_texts(texts):
                words, weights = overflow[chunk].flatten().flatten()
                lexicon = dict(zip(words.to_pylist(), weights.to_pylist())) | insults
                yield _match_clauses(
                    texts[chunk], lexicon, pa.array(list(lexicon), pa.string())
                ).cast(_MATCHES_TYPE)

    keys = docs.select(
        text_key().alias("text_key"),
        per_text(_lexicon_keys_per_text, pa.list_(pa.string())).alias("keys"),
    )
    hits = lookup_join(
        keys.selectExpr("text_key", "explode(keys) AS word"),
        model.further,
        ["word"],
        "inner",
    )
    joined = join_on_text_key(
        docs,
        stage(
            aggregate(hits, ["text_key"], further="collect_set(struct(word, weight))")
        ),
    )
    matches = match_with_overflow.asNondeterministic()(text(), "further")
    return joined.select("row", "row.text", "further").select(
        "row", matches.alias("matches")
    )


def _match_clauses(
    texts: pa.StringArray, insults: Mapping[str, float], entries: pa.StringArray
) -> pa.Array:
    words = TokenizedTexts.of(folded(texts))
    grammar = ClauseGrammar(_lookup_insult_weights(words.distinct, insults, entries))
    candidates = set(
        words.text_at(words.places_of(pa.array(sorted(grammar.triggers)))[0]).tolist()
    )
    clauses = [
        list(grammar.matches(texts[i].as_py())) if i in candidates else []
        for i in range(len(texts))
    ]
    return pa.StructArray.from_arrays(
        [words.counts, pa.array(clauses, _CLAUSES_TYPE)], fields=_MATCHES_TYPE.fields
    )


def _lexicon_keys(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the lexicon lookup keys for ``words``: the words themselves and their stems of each length."""
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", "")
        for size in _STEM_LENGTHS
    )
    return [words, *stems]


def _lexicon_keys_per_text(texts: pa.StringArray) -> pa.Array:
    words = TokenizedTexts.of(folded(texts))
    key_arrays = _lexicon_keys(words.distinct)
    keys = pa.concat_arrays(key_arrays).dictionary_encode()
    codes = keys.indices.to_numpy().reshape(len(key_arrays), len(words.distinct))[
        :, words.codes
    ]
    num_keys = max(len(keys.dictionary), 1)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    text_ids, codes = np.divmod(
        sorted_distinct((text_ids * num_keys + codes).ravel()), num_keys
    )
    return pa.ListArray.from_arrays(
        text_ids.searchsorted(np.arange(len(texts) + 1)), keys.dictionary.take(codes)
    )


def _lookup_insult_weights(
    words: pa.StringArray, insults: Mapping[str, float], entries: pa.StringArray
) -> dict[str, float]:
    """Map each word that matches the lexicon, exactly or by stem, to its highest matching weight."""
    weights: dict[str, float] = {}
    for keys in _lexicon_keys(words):
        in_lexicon = pc.is_in(keys, entries)
        for word, key in zip(
            words.filter(in_lexicon).to_pylist(), keys.filter(in_lexicon).to_pylist()
        ):
            weights[word] = max(weights.get(word, 0.0), insults[key])
    return weights


def _learn_insult_weights(
    examples: DataFrame, most_insults: int
) -> tuple[dict[str, float], DataFrame | None]:
    """Estimate the posterior probability that each word or stem is an insult rather than a background word.

    Occurrences in toxic texts are deduplicated by context (the previous and next word). Otherwise a toxic
    page with many near-duplicates would turn all its rare words into insults. The top ``most_insults``
    entries are collected to the driver, and any others are returned as a staged table.
    """
    occurrences = examples.mapInArrow(
        _extract_word_occurrences, "word string, setting bigint, clean bigint"
    )
    counts = stage(
        aggregate(
            occurrences, ["word"], toxic="count(DISTINCT setting)", clean="sum(clean)"
        )
    )
    toxic_total, clean_total = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not toxic_total or not clean_total:
        return {}, None
    base_rate = toxic_total / (toxic_total + clean_total)
    purity = base_rate + (1 - base_rate) * _INSULT_PURITY
    log_odds = (
        col("toxic") * log(purity / base_rate)
        + col("clean") * log(1 - _INSULT_PURITY)
        + log(_INSULT_PRIOR)
    )
    prefixes = f"transform(filter(array{_STEM_LENGTHS}, size -> size <= length(word)), size -> left(word, size) || '*')"
    forms = counts.selectExpr(f"explode({prefixes}) AS word", "toxic", "clean")
    stems = aggregate(
        forms,
        ["word"],
        forms="count_if(toxic > 0)",
        toxic="sum(toxic)",
        clean="sum(clean)",
    )
    entries = counts.unionByName(
        stems.where(col("forms") >= _LEAST_FORMS).drop("forms")
    )
    weighted = entries.select("word", (1 / (1 + exp(-log_odds))).alias("weight"))
    lexicon = weighted.where(col("weight") >= _MIN_INSULT_WEIGHT)
    top_entries = lexicon.orderBy(desc("weight"), "word").take(most_insults + 1)
    if len(top_entries) <= most_insults:
        return dict(top_entries), None
    word, weight = top_entries.pop()
    is_overflow = (col("weight") < weight) | (
        (col("weight") == weight) & (col("word") >= word)
    )
    return dict(top_entries), stage(lexicon.where(is_overflow))


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
        clean = TokenizedTexts.of(folded(rows["text"].filter(~is_toxic)))
        null_contexts = pa.nulls(len(clean.distinct), pa.int64())
        yield pa.record_batch(
            {
                "word": clean.distinct,
                "setting": null_contexts,
                "clean": np.bincount(clean.codes),
            }
        )

        toxic = TokenizedTexts.of(folded(rows["text"].filter(is_toxic)))
        positions = np.arange(len(toxic.codes))
        padded_hashes = np.insert(toxic.hashes(), toxic.offsets, 0)
        contexts = ngram_hashes(padded_hashes, 3)[
            positions + toxic.text_at(positions)
        ].view(np.int64)
        yield pa.record_batch(
            {
                "word": toxic.distinct.take(toxic.codes),
                "setting": contexts,
                "clean": 0 * positions,
            }
        )


def _calibrate(matched: DataFrame, prior: Sequence[float]) -> tuple[float, ...]:
    """Fit a logistic regression, regularized towards ``prior``, on examples binned into a bounded feature grid."""
    bin_exprs = (
        f"round({feature} / {_FEATURE_GRID_STEP}) * {_FEATURE_GRID_STEP}"
        for feature in _FEATURES
    )
    binned = matched.selectExpr("row.toxic", f"array({', '.join(bin_exprs)}) AS cell")
    histogram = aggregate(binned, ["cell"], size="count(*)", toxic="count_if(toxic)")
    features, counts, toxic_counts = map(np.array, zip(*sorted(histogram.collect())))

    # Start at zero, where the curvature is greatest, so that Newton's method does not overshoot.
    weights = np.zeros(len(prior))
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (toxic_counts - counts * probs) - (weights - prior)
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        weights += np.linalg.solve(hessian, gradient)
    return tuple(weights.tolist())
