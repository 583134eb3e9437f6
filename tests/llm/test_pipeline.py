"""The low-quality text and insults in these documents are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.queries import load_tokenizer
from tests.llm.test_quality import make_synthetic_text
from tests.llm.texts import (
    edited,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

ARTICLE = random_words(7_001, 300)
PASSAGE = " ".join(random_words(7_002, 60))
INSULT = " You are a stupid idiot."
SPECIAL_CASE_DOCS = {
    500: " ".join(ARTICLE),
    501: " ".join(ARTICLE),
    502: " ".join(edited(ARTICLE, 3, 1)),
    503: f"{make_synthetic_text(7_003)}\n{PASSAGE}\nThe end.",
    504: f"{PASSAGE} {make_synthetic_text(7_005)}",
    505: PASSAGE,
}
BASELINE_DOCS = {
    doc_id: make_synthetic_text(doc_id) + INSULT * (doc_id % 10 == 1)
    for doc_id in range(200)
}


@pytest.fixture
def input_dir(corpus, frame, tmp_path, tokenizer_dir) -> str:
    documents = corpus(list((BASELINE_DOCS | SPECIAL_CASE_DOCS).items())).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, min(doc_id % 4, 1), int(doc_id % 10 == 1)) for doc_id in BASELINE_DOCS
    ]
    frame("doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_packed_tokens_decode_to_filtered_deduplicated_texts(spark, input_dir):
    decode = load_tokenizer("byte_bpe_50k.json").decode
    without_end_id = F.expr("substring(token_ids, 1, 4 * int(length) - 4)")
    packed = corpus_pipeline.run(spark, input_dir).select(
        "doc_id", decode(without_end_id)
    )
    clean_docs = {
        doc_id: text
        for doc_id, text in BASELINE_DOCS.items()
        if doc_id % 4 and doc_id % 10 != 1
    }
    deduplicated_docs = {
        500: SPECIAL_CASE_DOCS[500],
        503: f"{make_synthetic_text(7_003)}\nThe end.",
        504: make_synthetic_text(7_005),
    }
    assert to_multiset(packed) == to_multiset((clean_docs | deduplicated_docs).items())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, corpus, input_dir, name, stage
):
    docs = with_conflicting_columns(corpus(make_edge_case_rows())).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    has_words = F.col("text").rlike(r"\S")
    result = stage(spark, docs, input_dir)
    expected = to_multiset(docs.where(has_words) if name == "quality" else docs)
    (duplicate_row,) = [row for row, count in expected.items() if count == 2]
    expected[duplicate_row] = {"near_duplicates": 1, "repeated_passages": 0}.get(
        name, 2
    )
    assert result.dtypes == docs.dtypes and to_multiset(result) == +expected
    assert stage(spark, docs.limit(0), input_dir).collect() == []


def test_removing_repeated_passages_updates_character_count(spark, input_dir):
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    result = corpus_pipeline.cut_repeated_passages(spark, docs, input_dir)
    assert all(row.n_chars == len(row.text) for row in result.collect())


def test_packing_handles_edge_cases(spark, corpus, input_dir):
    docs = with_conflicting_columns(corpus(make_edge_case_rows()))
    packed = corpus_pipeline.pack_sequences(spark, docs, input_dir)
    assert to_multiset(packed.where("piece = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
    assert (
        corpus_pipeline.pack_sequences(spark, docs.limit(0), input_dir).collect() == []
    )
