from hashlib import sha256

import pytest

import corpus_pipeline
from ordertide.llm import plans
from tests.llm.corpus import generate_words, table
from tests.support.compare import assert_rows

# The toxic text, benchmark item and email address below are synthetic.
CLEAN_TEXTS = [" ".join(generate_words(seed, 200)) for seed in range(4)]
BENCHMARK_ITEM = " ".join(generate_words(9, 30))
LONG_TEXT = " ".join(generate_words(10, 100_000))
TEXTS = {
    1: f"{CLEAN_TEXTS[0]}. You stupid idiot",
    2: CLEAN_TEXTS[0],
    3: f"{CLEAN_TEXTS[0]} again",
    4: f"{CLEAN_TEXTS[1]} {BENCHMARK_ITEM}",
    5: f"{CLEAN_TEXTS[2]} ann@mail.example",
    6: None,
    7: "",
    8: LONG_TEXT,
    None: CLEAN_TEXTS[3],
}
EXPECTED_TEXTS = {
    2: CLEAN_TEXTS[0],
    5: f"{CLEAN_TEXTS[2]} [EMAIL]",
    6: None,
    7: "",
    8: LONG_TEXT,
    None: CLEAN_TEXTS[3],
}


def write_tables(spark, input_dir, **table_rows):
    for name in ("documents", "labels", "benchmark"):
        table(spark, plans.SCHEMAS[name], table_rows.get(name, [])).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    docs = [(doc_id, text, None, "web", None) for doc_id, text in TEXTS.items()]
    input_dir = write_tables(
        spark, tmp_path, documents=docs + docs[1:2], benchmark=[(1, BENCHMARK_ITEM)]
    )
    out_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("pii", fail)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, input_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fail) for name, _ in stages[:3]] + stages[3:]
    )
    result = corpus_pipeline.run(spark, input_dir, out_dir)

    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EXPECTED_TEXTS.items()
    ]
    assert_rows(result.select("doc_id", "decoded_sha256"), digests)
    redacted = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in EXPECTED_TEXTS.items()
    ]
    assert_rows(spark.read.parquet(f"{out_dir}/part=pii.*"), redacted)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
