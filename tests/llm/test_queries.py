import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from tablewright.jobs import get_equivalent_sql
from tablewright.llm import queries
from tablewright.llm.__main__ import main
from tests.llm.test_bpe import library_round_trip
from tests.llm.test_licenses import find_license_names
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import collect_and_check_sequences
from tests.support import to_multiset


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_repeats,
        queries.near_duplicate_components,
        queries.best_documents_by_item,
    ],
)
def test_query_matches_equivalent_sql(spark, data_dir, query):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = conn.sql(get_equivalent_sql(query))
    result = query(spark, data_dir)
    assert result.columns == list(expected.columns)
    assert to_multiset(result) == to_multiset(expected.fetchall())


def test_chunks_match_hf_tokenizer_and_pack_near_optimally(
    spark, data_dir, tokenizer_dir, texts
):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "byte_bpe_50k.json")
    )
    ids = {
        doc_id: library_round_trip(hf_tokenizer, text)[0] + bytes(4)
        for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in rows
    )
    n_tokens = sum(row.length for row in rows)
    assert n_tokens == sum(map(len, ids.values())) // 4
    assert len(collect_and_check_sequences(rows, 2048)) <= 1.02 * n_tokens / 2048 + 1


def test_token_round_trips_match_hf_tokenizer(spark, data_dir, tokenizer_dir, texts):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    )
    round_trips = {
        doc_id: library_round_trip(hf_tokenizer, text) for doc_id, text in texts.items()
    }
    assert to_multiset(queries.token_round_trips(spark, data_dir)) == to_multiset(
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, decoded) in round_trips.items()
    )


def test_nearest_embeddings_meet_recall_target(spark, data_dir):
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_license_findings_include_every_name_match(spark, data_dir, texts):
    rows = queries.license_findings(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        n_words, matches = find_license_names(texts[row.doc_id])
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_url_verdicts_agree_with_matched_rule(spark, data_dir):
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES} | {
        None: {"allow", "block"}
    }
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert len(rows) == pq.read_table(f"{data_dir}/pages.parquet").num_rows
    assert all(row.verdict in verdicts_by_rule[row.rule] for row in rows)


@pytest.mark.parametrize(
    "query, label, parts, held_part",
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_root, query, label, parts, held_part
):
    dataset_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(f"{dataset_dir}/labels.parquet").to_pylist()
    }
    rows = query(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == held_part)
        for row in rows
    )
    for true_class in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == true_class
        ]
        assert np.mean([row.predicted == true_class for row in class_rows]) >= 0.93


def test_cli_writes_query_result(spark, data_dir, texts, tmp_path):
    main(["document_fingerprints", data_dir, str(tmp_path / "result")])
    assert len(
        set(pq.read_table(tmp_path / "result")["fingerprint"].to_pylist())
    ) <= len(set(texts.values()))
    assert sorted(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == sorted(
        texts
    )
