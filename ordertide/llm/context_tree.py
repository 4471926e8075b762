"""A byte-level context-tree weighting (CTW) language model, trained and applied with Spark DataFrames.

See Willems, Shtarkov and Tjalkens, "The context-tree weighting method", 1995. Each byte is decomposed
into eight binary decisions. Each decision, identified by its bit prefix, has a context tree over the
preceding bytes. A node's Krichevsky-Trofimov estimate is weighted against its children's by their
likelihood on the training text. A bottom-up pass computes the weights, and a top-down pass mixes the estimates.

Text is normalized by lowercasing A-Z, joining words with single spaces and appending an end marker.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordertide.llm.batches import sizes_to_offsets
from ordertide.llm.tallies import KeyWeights, count_keys, sum_weights
from ordertide.llm.words import TokenizedTexts, split
from ordertide.operators.keyed import aggregate
from ordertide.workspace import stage

# A context and its next byte are packed into one bigint, with the most recent byte least significant.
MAX_DEPTH = 6
# Never occurs within a word, so it serves as both the end marker and the left padding of a text.
_BOUNDARY = "\n"
_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 5,
    max_broadcast_keys: int = 1_000_000,
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows that are not ``held_out``, and score every row.

    ``score`` is the log10 probability of the text using contexts of up to ``depth`` bytes, and
    ``bits_per_byte`` is its code length divided by ``n_bytes``. ``base_score`` is the log10 probability
    under a unigram baseline with add-one smoothing. ``n_known`` counts how many of the text's
    ``n_tokens`` occur among the ``train_tokens``. Words are identified by 64-bit hashes.

    Null or blank text is scored as just the end marker. A null ``held_out`` is treated as false. Rows are
    not deduplicated. Without training rows, each byte costs eight bits. Other columns are ignored.
    ``max_broadcast_keys`` limits the broadcast size of each model and does not affect the result.
    """
    input_df = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    token_counts_df = count_keys(input_df, _token_hashes, ~col("held_out"))
    train_tokens, vocab_size = token_counts_df.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    unigrams_df = token_counts_df.selectExpr(
        "key",
        "seen",
        "1D AS n_tokens",
        "double(trained > 0) AS n_known",
        f"log10((trained + 1) / {train_tokens + vocab_size + 1}) AS base_score",
    )
    models = [
        KeyWeights(_token_hashes, unigrams_df),
        train(input_df, ~col("held_out"), depth),
    ]
    return sum_weights(
        input_df, ["doc_id", "held_out"], models, max_broadcast_keys
    ).selectExpr(
        "doc_id",
        "held_out",
        "bigint(n_tokens)",
        "bigint(n_known)",
        f"bigint({train_tokens}) AS train_tokens",
        "base_score",
        "-bits * log10(2) AS score",
        "bigint(n_bytes)",
        "bits / n_bytes AS bits_per_byte",
    )


def train(docs: DataFrame, is_training: Column, depth: int) -> KeyWeights:
    """Train the model and return the code length in ``bits`` of every (context, byte) pair in ``docs``."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
    extract_keys = partial(_byte_context_keys, depth)
    # A node key is the context, followed by a sentinel 1 bit and the bit prefix of the current byte.
    decisions_df = count_keys(docs, extract_keys, is_training).selectExpr(
        "*", "explode(sequence(0, 7)) AS place"
    )
    decisions_df = decisions_df.selectExpr(
        "key",
        "seen",
        "trained",
        "(key & -256) | shiftright((key & 255) | 256, place + 1) AS node",
        "getbit(key, place) AS bit",
    )
    leaves_df = aggregate(
        decisions_df,
        ["node"],
        zeros="sum(trained * (1 - bit))",
        ones="sum(trained * bit)",
    )
    probabilities_df = decisions_df.join(
        _mix_probabilities(_compute_node_weights(leaves_df, depth)), "node"
    )
    code_lengths_df = aggregate(
        probabilities_df, ["key", "seen"], bits="-sum(log2(if(bit = 1, p_one, p_zero)))"
    )
    return KeyWeights(
        extract_keys, stage(code_lengths_df).withColumn("n_bytes", lit(1.0))
    )


def _compute_node_weights(leaves_df: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, root first. ``share`` is the posterior probability that a node is a leaf."""
    log_kt_sql = _log_kt("zeros", "ones")
    levels = [
        stage(leaves_df.selectExpr("*", "1D AS share", f"{log_kt_sql} AS log_weighted"))
    ]
    for parent_depth in reversed(range(depth)):
        children_df = levels[0].withColumn("node", _ancestor_key(parent_depth))
        nodes_df = aggregate(
            children_df,
            ["node"],
            zeros="sum(zeros)",
            ones="sum(ones)",
            deeper="sum(log_weighted)",
        )
        weighted_df = nodes_df.selectExpr("*", f"{log_kt_sql} AS own").selectExpr(
            "node",
            "zeros",
            "ones",
            "1 / (1 + exp(deeper - own)) AS share",
            "greatest(own, deeper) + log1p(exp(-abs(own - deeper))) - ln(2) AS log_weighted",
        )
        levels.insert(0, stage(weighted_df))
    return levels


def _mix_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return ``(node, p_zero, p_one)`` for the deepest nodes. Fan-out is at most 256, so no join key is hot."""
    mixed_df = None
    for depth, nodes_df in enumerate(levels):
        if mixed_df is None:
            nodes_df = nodes_df.selectExpr(
                "*", "0D AS p_zero", "0D AS p_one", "1D AS unspent"
            )
        else:
            parents_df = mixed_df.withColumnRenamed("node", "parent")
            nodes_df = nodes_df.withColumn("parent", _ancestor_key(depth - 1)).join(
                parents_df, "parent"
            )
        mixed_df = nodes_df.selectExpr(
            "node",
            "p_zero + unspent * share * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + unspent * share * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "unspent * (1 - share) AS unspent",
        )
    return mixed_df.drop("unspent")


def _ancestor_key(depth: int) -> Column:
    return col("node").bitwiseAND(256 ** (depth + 1) - 1)


def _log_kt(zeros: str, ones: str) -> str:
    """Build SQL for the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_numerator = f"{_log_gamma(f'{zeros} + 0.5D')} + {_log_gamma(f'{ones} + 0.5D')}"
    return f"({log_numerator} - {_log_gamma(f'{zeros} + {ones} + 1D')} - ln(pi()))"


def _log_gamma(x: str) -> str:
    """Build SQL for log-gamma using Stirling's series at x + 8, accurate to ten decimal places for x > 0."""
    z = f"({x} + 8)"
    correction = f"(1D / 12 - (1D / 360 - 1D / 1260 / {z} / {z}) / {z} / {z}) / {z}"
    rising_factorial = " * ".join(f"({x} + {offset})" for offset in range(8))
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {correction} - ln({rising_factorial}))"


def _token_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN
    ), sizes_to_offsets(words.counts + 1)


def _byte_context_keys(
    depth: int, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Read the eight-byte window ending at each byte as an int64, masked to its last ``depth + 1`` bytes."""
    pad_length = 7
    normalized = pc.binary_join(split(pc.ascii_lower(texts)), " ")
    padded = pc.binary_join_element_wise(
        _BOUNDARY * pad_length, normalized, _BOUNDARY, ""
    )
    sizes = pc.binary_length(padded).to_numpy()
    windows = np.ndarray(
        sizes.sum() - pad_length, ">i8", padded.buffers()[2], strides=1
    )
    padding_indices = sizes_to_offsets(sizes)[1:-1, None] - np.arange(1, pad_length + 1)
    return np.delete(
        windows & (256 ** (depth + 1) - 1), padding_indices.ravel()
    ), sizes_to_offsets(sizes - pad_length)
