"""Test byte-level BPE and chunked encoding against the tokenizers library."""

import json
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alsoliked.llm import tokenizing
from alsoliked.llm.bpe import BytePairCodec, MergeTable, load_model
from alsoliked.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from alsoliked.llm.ragged import Ragged
from alsoliked.llm.tokenizing import (
    supports_chunking,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library,
    reference_token_ids,
    random_text,
)
from tests.support import make_df, collect_as_dict, collect_sorted

FRAGMENTS = st.sampled_from(
    [*" \n\u00a0.,;é1İ", "  ", "'s", "the", " word", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=5), max_size=12).map("".join), max_size=6
)


def read_tokenizer_definition(name):
    return Path(resolve_tokenizer_path(name)).read_text()


def encode_texts(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]


def test_merges_apply_by_rank_then_left_to_right():
    table = MergeTable(np.array([(1, 2, 10), (0, 0, 11), (0, 1, 12), (11, 11, 13)]))
    words = Ragged.from_lists([[0, 1, 2], [0, 0, 0, 0, 0], [2], [1], [2, 0, 1]])
    merged = [word.tolist() for word in table.apply(words)]
    assert merged == [[0, 10], [13, 0], [2], [1], [2, 12]]


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(texts):
    model = load_model(read_tokenizer_definition(BYTE_TOKENIZER))
    assert encode_texts(model, texts) == [
        reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=100)
@given(TEXTS)
def test_chunking_preserves_token_ids(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    assert (
        encode_texts(library_encoder(read_tokenizer_definition(name)), texts)
        == expected
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_CHUNKS", 50)
    encoder = library_encoder.__wrapped__(read_tokenizer_definition(WORD_TOKENIZER))
    for texts in [
        *([random_text(seed, 30, vocabulary=90)] for seed in range(9)),
        EDGE_CASE_TEXTS,
    ]:
        assert encode_texts(encoder, texts) == [
            reference_token_ids(WORD_TOKENIZER, text) for text in texts
        ]


def test_encodes_full_text_when_chunking_is_unsupported():
    config = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    assert supports_chunking(config)
    assert supports_chunking(json.loads(read_tokenizer_definition(WORD_TOKENIZER)))
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    expected = Tokenizer.from_str(json.dumps(config)).encode("a b c").ids
    assert encode_texts(library_encoder(json.dumps(config)), ["a b c"]) == [expected]


def test_codec_round_trips_edge_case_and_long_texts(spark):
    long_word = "".join(random.Random(0).choices(string.ascii_letters, k=200_000))
    texts = [*EDGE_CASE_TEXTS, random_text(0, 60_000), long_word]
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", codec.encode("text")
    )
    assert collect_sorted(encoded_df.select("doc_id", "ids", codec.decode("ids"))) == [
        (n, reference_token_ids(BYTE_TOKENIZER, text), text or "")
        for n, text in enumerate(texts)
    ]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    id_lists = [[], [158], [15496, 99_999, 158, 224, 995], [50256, 172, 253]]
    encoded_df = make_df(
        spark, enumerate([*id_lists, None, [None, -1, 64]]), "n int, ids array<int>"
    )
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert collect_as_dict(encoded_df.select("n", codec.decode("ids"))) == dict(
        enumerate([*expected, "", "a"])
    )


def test_codec_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER))
