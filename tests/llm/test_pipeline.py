"""The toxic text and email address in these tests are synthetic."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm.queries import TOKENIZER_FILE
from starsift.llm.tokenizing import SHORT_ID_TYPE
from tests.llm.made_up import apply_random_edits, random_text, table, random_word

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    rng = Random(0)
    vocabulary = [random_word(rng) for _ in range(300)]
    item = random_text(rng, 20)

    def make_clean_text(n_words=80):
        return " ".join(rng.choices(vocabulary, k=n_words))

    clean = {doc_id: make_clean_text() for doc_id in range(150)} | {150: None, 151: ""}
    clean |= {152: make_clean_text(20_000), None: make_clean_text()}
    toxic = {
        doc_id: " zorx ".join(make_clean_text(20) for _ in range(4))
        for doc_id in range(200, 260)
    }
    pii_prefix = make_clean_text()
    docs_to_drop = [
        (0, clean[0]),
        (301, apply_random_edits(rng, clean[1], 1)),
        (302, f"{make_clean_text()} {item}"),
    ]
    texts = [
        *clean.items(),
        *toxic.items(),
        *docs_to_drop,
        (303, f"{pii_prefix} ann@example.org"),
    ]
    labels = [(doc_id, 0) for doc_id in range(120)] + [
        (doc_id, 1) for doc_id in range(200, 250)
    ]
    write_tables(spark, tmp_path, texts, labels, [(1, item)])

    output_dir = str(tmp_path / "output")
    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), output_dir).orderBy("piece").collect()
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_ids_by_doc = {}
    for row in chunks:
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, SHORT_ID_TYPE).tolist()
        )
    expected = {doc_id: text or "" for doc_id, text in clean.items()} | {
        303: f"{pii_prefix} [EMAIL]"
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected

    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{output_dir}/{name}/*/rows").dtypes == input_dtypes
    fail_on_rerun_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", fail_on_rerun_stages)
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == len(chunks)


def test_empty_input_returns_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
