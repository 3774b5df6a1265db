"""Tests for tokenization and sequence packing against the reference tokenizer."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiremarts.llm.packing import pack, assemble_sequences
from hiremarts.llm.queries import TOKENIZER_FILE, tokenizer_file
from hiremarts.llm.tokenization import Encoder
from tests.llm.corpus import collect_by_id, documents, add_dirty_data, prose

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\u00a0\u2003\u3000\0'sa.é7<日\U0001f600",
    "'re",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = tokenizer_file().with_name(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_deduplicated_chunk_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = tokenizers_of(name)
    encoded = encoder.encode([pa.array(texts[:1]), pa.array(texts).slice(1)])
    actual = [
        ids[start:end].tolist()
        for ids, offsets in encoded
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packing_dirty_data_leaves_no_gaps_and_round_trips(spark):
    texts = {-1: None, 0: "", 1: prose(30_000, 1), 2: "same", 3: "same"}
    texts |= {doc_id: prose(doc_id, doc_id) for doc_id in range(4, 40)}
    segments_df = pack(
        add_dirty_data(documents(spark, texts)), tokenizer_file(), sequence_tokens=128
    )
    tokenizer, _ = tokenizers_of(TOKENIZER_FILE)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    for segment in segments_df.collect():
        ids = np.array(
            expected[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        ).tobytes()
        assert (segment.ids, segment.ids_crc32, segment.doc_tokens) == (
            ids,
            zlib.crc32(ids),
            len(expected[segment.doc_id]),
        )

    sequences = collect_by_id(
        assemble_sequences(segments_df, sequence_tokens=128, pad_id=70_000)
    )
    unpacked = defaultdict(list)
    assert all(
        sequences[sequence_id].n_tokens == 128
        for sequence_id in range(len(sequences) - 1)
    )
    for sequence_id in range(len(sequences)):
        ids = np.frombuffer(sequences[sequence_id].ids, "<u4").tolist()
        offset = 0
        for boundary in sequences[sequence_id].boundaries:
            assert (boundary.offset, boundary.start) == (
                offset,
                len(unpacked[boundary.doc_id]),
            )
            unpacked[boundary.doc_id] += ids[offset : offset + boundary.length]
            offset += boundary.length
        assert ids[offset:] == [70_000] * (128 - offset)
    assert unpacked == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(pack(documents(spark, {}), tokenizer_file())).collect() == []
    )
