import os
import random
import struct
from hashlib import sha256
from itertools import product

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ordertide.llm import bpe, plans
from tests.llm.corpus import documents, generate_words, with_edge_case_rows
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.RANK_FILE)
    )


def build_tiktoken_encoder(vocabulary):
    settings = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def assert_matches_tiktoken(spark, vocabulary, rows, shared_words):
    encode = build_tiktoken_encoder(vocabulary)
    docs = documents(spark, rows, ["token_ids", "split", "ranks", "rank_map"])
    encoded_df = bpe.with_token_ids(docs, vocabulary, shared_words)
    actual_df = encoded_df.select(
        "doc_id", "token_ids", bpe.decoded(col("token_ids"), vocabulary), "split"
    )
    assert_rows(
        actual_df,
        [
            (doc_id, encode(text or ""), (text or "").encode(), "mine")
            for doc_id, text in rows
        ],
    )


def test_provided_documents_match_tiktoken_and_round_trip(
    spark, given_tables, given_rows, vocabulary
):
    encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for row in given_rows("documents"):
        token_ids = encode(row["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(plans.token_round_trip(spark, given_tables), expected)


def test_encodes_edge_case_and_long_texts_without_truncation(spark, vocabulary):
    rng = random.Random(0)
    alphabet = " \n\t\r\x0b\x1c\x1f\x85\xa0᠎ ​ 　'sStTre1٣Ⅷ½²é́ß字😀.,-_"
    texts = [
        "It's   what they'll've said <|endoftext|>  \n\n",
        "a" * 255 + " " + "a" * 3_001 + " " * 700 + "😀" * 256,
        " ".join(generate_words(1, 100_000)),
        *("".join(rng.choices(alphabet, k=60)) for _ in range(200)),
    ]
    assert_matches_tiktoken(
        spark, vocabulary, with_edge_case_rows(texts), shared_words=50
    )


def test_merges_match_tiktoken_with_random_ranks_and_ties(spark):
    rng = random.Random(1)
    subwords = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"abc", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(subwords, 60)
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    words = [
        "".join(rng.choices("aabc", k=size))
        for size in [*range(1, 30)] * 10 + [300, 1_000]
    ]
    assert_matches_tiktoken(
        spark, vocabulary, list(enumerate(words + [s.decode() for s in subwords])), 999
    )


@given(st.text("abcdeht", min_size=1, max_size=80))
def test_heap_merge_matches_naive_bpe(vocabulary, word):
    parts = [bytes([byte]) for byte in word.encode()]
    ranks = vocabulary.ranks
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, merge_idx = min(pairs)
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    assert bpe.merge_bytes(word.encode(), ranks) == [ranks[part] for part in parts]


def test_handles_empty_input_unknown_ids_and_incomplete_vocabulary(spark):
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    assert bpe.with_token_ids(documents(spark, []), vocabulary).collect() == []
    assert (
        spark.range(1)
        .select(bpe.decoded(lit([104, 999, -1, 255]), vocabulary))
        .first()[0]
        == b"h\xff"
    )
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
