import zlib
from itertools import product

import pytest

from ordertide.llm import plans
from ordertide.llm.clause_grammar import ClauseGrammar
from ordertide.llm.toxicity import ToxicityModel, drop_toxic, with_toxicity
from ordertide.llm.transducers import Transducer
from tests.llm.corpus import documents, generate_words, table, with_edge_case_rows
from tests.support.compare import assert_rows

# All abusive language in this file is synthetic test data.
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, weights",
    [
        ("You are an idiot.", [1.5]),
        ("What an IDIOT you are", [1.5]),
        ("They are idiots", [1.0]),
        ("a stupid mistake", [0.5]),
        ("you stupid idiot", [3.0]),
        ("You aren't an idiot", [0.075]),
        ("It is not so, you idiot", [1.5]),
        ("The witness said you are an idiot", [0.3]),
        ('"Go away. You idiot!" You idiot!', [0.3, 1.5]),
        ('An open " mark\nYou idiot', [1.5]),
        ("I will kill you", [3.0]),
        ("I will never hurt you", [0.15]),
        ("Go hang yourself", [3.0]),
        ("I will kill the process; thank you", []),
        ("These shoes hurt you", []),
        ("Du bist kein Idiot. Du Idiot!", [0.075, 1.5]),
        ("Ich werde dir die Karte geben", []),
        ("I will tell you later why these shoes hurt", []),
        ("idiotic", []),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, weights):
    grammar = ClauseGrammar(ToxicityModel().insults)
    assert [weight for *_, weight in grammar.matches(text)] == pytest.approx(weights)


def test_transducer_composition_matches_sequential_application():
    delay = Transducer.build(
        "ab", "a", lambda prev, symbol: (symbol, prev, 2.0 if symbol == prev else 1.0)
    )
    parity = Transducer.build(
        "ab",
        0,
        lambda odd, symbol: (odd ^ (symbol == "b"), symbol, 0.5),
        lambda odd: 1.0 - odd,
    )
    for word in map("".join, product("ab", repeat=5)):
        delayed = "a" + word[:-1]
        expected = (
            2 ** sum(a == b for a, b in zip(word, delayed))
            * 0.5**5
            * (delayed.count("b") % 2 == 0)
        )
        assert (
            delay.compose(parity).total_weight([(symbol, 1.0)] for symbol in word)
            == expected
        )


def test_holdout_precision_and_recall_meet_threshold(spark, data_dir):
    scored = plans.toxicity_scores(spark, f"{data_dir}/sf0.1")
    rows = scored.join(
        plans.read_table(spark, f"{data_dir}/sf0.1", "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.toxic is not None]
    true_positives = sum(row.predicted * row.toxic for row in holdout_rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in holdout_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in holdout_rows)


def test_fit_learns_new_insults_but_not_words_of_duplicated_page(spark, as_if_large):
    insults = [["zorblat", "w1", "zorblat", f"snarf{n}"] * (n < 15) for n in range(200)]
    texts = [
        " ".join(generate_words(n, 30, 300) + insults[n] + generate_words(-n, 30, 300))
        for n in range(200)
    ]
    texts += [
        f"rare page about heliotropes and zorblat w2 zorblat copy {n}"
        for n in range(20)
    ]
    docs = documents(spark, with_edge_case_rows(texts), ["toxic"])
    labels = [(n, int(not 15 <= n < 200)) for n in range(220)] + [
        (0, 0),
        (None, 1),
        (220, 0),
        (221, 1),
        (222, None),
    ]
    model = ToxicityModel.fit(docs, table(spark, LABEL_SCHEMA, labels))
    assert model.insults["zorblat"] > 0.99 and "heliotropes" not in model.insults
    assert (
        with_toxicity(documents(spark, [(0, "an unseen snarfling")]), model)
        .first()
        .clauses
    )
    assert {row.doc_id for row in drop_toxic(docs, model).collect()} == {
        *range(15, 200),
        *range(220, 226),
    }


def test_insults_beyond_broadcast_limit_are_still_scored(spark, as_if_large):
    insults = [["zorblat", "w1", f"snarf{n}", "quonk"] * (n < 15) for n in range(200)]
    texts = [
        " ".join(generate_words(n, 30, 300) + insults[n] + generate_words(-n, 30, 300))
        for n in range(200)
    ]
    docs = documents(
        spark,
        with_edge_case_rows([*texts, "You zorblat", "You quonk", "You snarfling"]),
        ["further", "word"],
    )
    labels = table(spark, LABEL_SCHEMA, [(n, int(n < 15)) for n in range(200)])
    full_model = ToxicityModel.fit(docs, labels)
    capped_model = ToxicityModel.fit(docs, labels, most_insults=1)
    scored = with_toxicity(docs, capped_model).collect()
    assert {200, 201, 202} <= {row.doc_id for row in scored if row.clauses}
    assert_rows(with_toxicity(docs, full_model), scored)
    assert len(capped_model.insults) == len(ToxicityModel().insults) + 1
    assert (
        dict(capped_model.further.collect()) | capped_model.insults
        == full_model.insults
    )


def test_edge_case_rows_are_scored_and_kept_without_labels(spark):
    rows = with_edge_case_rows(
        [
            "You idiot",
            " ".join(generate_words(1, 300_000)) + ". I will kill you",
            "You are not an idiot",
        ]
    )
    docs = documents(spark, rows, ["toxicity", "matches", "own"])
    model = ToxicityModel.fit(docs, table(spark, LABEL_SCHEMA, []))
    assert model == ToxicityModel()
    assert_rows(drop_toxic(docs, model), docs.where("doc_id > 1"))
    scored = with_toxicity(docs, model).collect()
    assert len({row.toxicity for row in scored if not row.clauses}) == 1
    assert [tuple(row.clauses[0]) for row in scored if row.doc_id == 0] == [
        (0, 9, 1.5)
    ] * 2
    assert with_toxicity(docs.limit(0), model).collect() == []
