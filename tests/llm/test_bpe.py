import json

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.bpe import BpeTokenizer, token_count
from tests.llm.texts import make_edge_case_rows, random_words, with_conflicting_columns
from tests.support import to_multiset

CHARACTERS = "ab e'stdm \n\t\r.,!1²٣é́Σİß 　\u0085\x1c\x00漢\U0001f600"
FRAGMENTS = [*CHARACTERS, "'ll", "'re", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return BpeTokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def library_round_trip(reference, text: str) -> tuple[bytes, str]:
    ids = reference.encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference.decode(
        ids, skip_special_tokens=False
    )


def assert_tokenizers_agree(tokenizer_pair, texts: list[str]):
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode_block([text.encode() for text in texts]).to_pylist()
    assert list(zip(ids, tokenizer.decode_block(ids).to_pylist())) == [
        library_round_trip(reference, text) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    assert_tokenizers_agree(both, texts)


def test_words_near_and_above_rank_array_length_match_reference(both):
    long_word = "".join(random_words(1, 3_000))
    assert_tokenizers_agree(
        both,
        [
            "a" * 255,
            "a" * 256,
            "a" * 257,
            "=" * 100_001,
            " " * 700 + "x",
            long_word[:250],
            long_word,
        ],
    )


def test_handles_edge_case_rows_in_spark(both, corpus):
    tokenizer, reference = both
    encoded = with_conflicting_columns(corpus(make_edge_case_rows())).select(
        "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    )
    result = encoded.select(
        "doc_id", "ids", tokenizer.decode(F.col("ids")), token_count(F.col("ids"))
    )
    expected = [
        (doc_id, *library_round_trip(reference, text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(result) == to_multiset(
        (*row, len(row[1]) // 4) for row in expected
    )
    assert corpus([]).select(tokenizer.encode(F.col("text"))).collect() == []


def test_byte_level_round_trip_preserves_text_and_replaces_invalid_utf8(
    tokenizer_dir, frame
):
    tokenizer = BpeTokenizer(tokenizer_dir / "byte_bpe_50k.json")
    # The second value is deliberately invalid UTF-8.
    texts = frame("raw binary", [("  Grüße,\r\n\tWelt ".encode(),), (b"a\xffb",)])
    result = texts.select(
        tokenizer.decode(tokenizer.encode(F.col("raw").cast("string")))
    )
    assert to_multiset(result) == to_multiset([("  Grüße,\r\n\tWelt ",), ("a\ufffdb",)])


def test_unknown_ids_are_skipped(both):
    tokenizer, reference = both
    ids = [64, 999_999, 300]
    assert tokenizer.decode_block([np.array(ids, "<u4").tobytes()]).to_pylist() == [
        reference.decode(ids)
    ]


def test_rejects_unsupported_settings(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(tmp_path / "changed.json")
