"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm import queries
from cartcast.llm.bpe import BytePairCodec
from tests.llm.support import (
    make_documents_df,
    make_df,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "l",
    "T",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "\x85",
    "\x00",
]
TEXT_FRAGMENTS += [
    "a",
    "aa",
    "the",
    "7",
    "½",
    "!",
    "..",
    "é",
    "e\u0301",
    "漢",
    "😀",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def expected_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()
    )
)
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode_array(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert codec.decode_array(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260))))
def test_decode_matches_reference(codec, library, id_lists):
    decoded = codec.decode_array(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_special_tokens_do_not_span_text_boundaries(codec, library):
    texts = ["<|endof", "text|>", "it'", "s", " ", "x"]
    assert codec.encode_array(pa.array(texts)).to_pylist() == expected_ids(
        library, texts
    )


def test_edge_case_texts_round_trip_in_spark(session, codec, library):
    texts = [None, "", "same", "same", "a" * 100_001, " " * 5_000, prose(100_000, 1)]
    docs = with_conflicting_columns(
        make_documents_df(session, enumerate(texts)), "ids", "decoded"
    )
    encoded = docs.withColumn("ids", codec.encode("text", index_bytes=1_000))
    rows = sorted(
        encoded.select("doc_id", "ids", codec.decode("ids").alias("decoded")).collect()
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.ids for row in rows] == expected_ids(
        library, [row.decoded for row in rows]
    )


def test_handles_null_ids_and_empty_tables(session, codec):
    ids_df = make_df(session, [(None,), ([64, None, -1, 65],)], ids="ARRAY<INT>")
    assert collect_sorted_tuples(ids_df.select(codec.decode("ids"))) == [("",), ("ab",)]
    assert (
        collect_sorted_tuples(
            make_documents_df(session, []).select(codec.round_trip("text"))
        )
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference(spark, corpus, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = table(corpus, "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc, ids in zip(
            docs, expected_ids(library, [d["text"] for d in docs]), strict=True
        )
    ]
    assert (
        sorted(map(tuple, queries.token_digests(spark, str(corpus)).collect()))
        == expected
    )
