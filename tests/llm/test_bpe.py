"""Test that BPE tree concatenation matches the tokenizers library's ids and decoded text exactly."""

import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe
from tillworks.llm import bpe, queries
from tillworks.llm.kernels import subwords
from tillworks.llm.vocabularies import read_vocabulary

FRAGMENTS = [*" \n a!'s1é日🙂̖́가İΣ", "the", "ing ", "'ll", "<|endoftext|>"]
FRAGMENTS += ["d.", ",", ".\nT", "?/"]
FRAGMENT_RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 7, 70, 150]))
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    tokenizer_json = read_vocabulary(request.param)
    return (
        request.param,
        subwords.Codec(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
    )


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=150)
@given(FRAGMENT_RUNS, st.sampled_from([5, 33, 200]))
def test_token_ids_are_independent_of_chunk_boundaries(pair, fragments, leaf_chars):
    _, codec, tokenizer = pair
    text = "".join(fragment * count for fragment, count in fragments)
    leaves = subwords.halves(leaf_chars, pa.array([text])).values
    encoded = pa.StructArray.from_arrays(
        [leaves, codec.encode(leaves)], ["text", "ids"]
    )
    merged_ids = codec.concatenate(pa.ListArray.from_arrays([0, len(leaves)], encoded))
    assert (merged_ids[0].as_py(), codec.decode(merged_ids)[0].as_py()) == round_trip(
        tokenizer, text
    )
    assert codec.encode(pa.array([text])).to_pylist() == merged_ids.to_pylist()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\r\taZs1.,;:!?'/é\u0301", max_size=40), min_size=1))
def test_encode_matches_reference_for_punctuation_and_newlines(pair, texts):
    _, codec, tokenizer = pair
    expected = [round_trip(tokenizer, text)[0] for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encode_retains_little_memory_for_text_without_spaces(pair):
    _, codec, _ = pair
    texts = pa.array([f"{i}{'日本語' * 300}" for i in range(300)])
    tracemalloc.start()
    try:
        codec.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < texts.nbytes / 10


def test_round_trip_keeps_edge_case_long_and_duplicate_rows(spark, pair):
    vocab_file, _, tokenizer = pair
    long_text = random_text(1, 3000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ab" * 9000, " " * 900]),
        (3, long_text),
        (3, long_text),
        (None, long_text),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "identity", "row", "Token_Ids"
    )
    expected = [(doc_id, *round_trip(tokenizer, text), "mine") for doc_id, text in rows]
    for result_df in (
        bpe.decode(bpe.encode(docs, vocab_file, 200), vocab_file),
        bpe.round_trip(docs, vocab_file, 200),
    ):
        assert_same_rows(
            result_df.select("doc_id", "token_ids", "text", "row"), expected
        )


def test_decoding_skips_null_and_unknown_ids(spark, pair):
    vocab_file, _, tokenizer = pair
    df = make_dataframe(
        spark, "token_ids array<int>", [(None,), ([None, 500, -1, 10**6, 600],)]
    )
    assert_same_rows(
        bpe.decode(df, vocab_file).select("text"),
        [("",), (tokenizer.decode([500, 600]),)],
    )


def test_job_digests_match_reference_tokenizer(spark, small_shop):
    tokenizer = Tokenizer.from_str(read_vocabulary(bpe.TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_table_rows(small_shop, "documents", "doc_id", "text"):
        ids, decoded = round_trip(tokenizer, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_shop), expected)
