import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, read_table_rows
from wardcast.llm.bpe import BpeTokenizer, MergeRules, bpe_round_trip, decode, encode
from wardcast.llm.tables import resolve_tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def assert_matches_reference_tokenizer(name: str, texts: list[str]):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    results = (
        BpeTokenizer(resolve_tokenizer_path(name))
        .round_trip(pa.array(texts))
        .to_pylist()
    )
    encodings = reference.encode_batch(texts, add_special_tokens=False)
    for text, actual, expected in zip(texts, results, encodings, strict=True):
        assert (
            np.frombuffer(actual["token_ids"], "<u4").tolist() == expected.ids
        ), ascii(text[:200])
        assert actual["decoded"] == reference.decode(
            expected.ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_fuzzed_texts_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "'RE",
        "the",
        "aaaa",
        "é",
        "  ",
        "ΟΣ",
        "K",
    ]
    fragments += list("'''stdlmrev  \n\t\x1c\x85\xa0 İßǅ1²٣.!_😀中\x00̸")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4_000)]
    assert_matches_reference_tokenizer(
        name,
        [
            *texts,
            *filter(None, EDGE_CASE_TEXTS),
            "ab" * 3_001,
            "!" * 999,
            generate_text(0, 20_000, "de"),
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_first_two_unicode_planes_match_reference_tokenizer(name):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert_matches_reference_tokenizer(
        name,
        [
            "a".join(characters[start : start + 50])
            for start in range(0, len(characters), 50)
        ],
    )


@pytest.mark.parametrize("texts", [[""], [" "], ["<|endoftext|>"]])
def test_encodes_batches_with_no_token_pairs(texts):
    assert_matches_reference_tokenizer(TOKENIZER_FILES[0], texts)


def test_edge_case_rows_round_trip_with_lossless_vocabulary(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
    )
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    rows = decode(encode(docs, path), path).collect()
    assert [(row.decoded, row.n_tokens * 4) for row in rows] == [
        (text or "", len(row.token_ids)) for text, row in zip(texts, rows)
    ]
    assert len(rows) == len(texts)
    assert encode(documents(spark, []), path).collect() == []


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    df = table(
        spark, [(None,), (np.array([10**6, 64], "<u4").tobytes(),)], "token_ids binary"
    )
    assert [
        row.decoded
        for row in decode(df, resolve_tokenizer_path(TOKENIZER_FILES[1])).collect()
    ] == ["", "a"]


def test_rejects_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules(np.array([[2, 0, 3], [0, 1, 2]]), 4)


def test_job_matches_reference_tokenizer_with_single_udf_call(spark, small_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    result_df = bpe_round_trip(spark, small_dir)
    assert physical_plan(result_df).count("per_block") == 1
    actual = collect_by_doc_id(result_df)
    for doc in read_table_rows(small_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected = [
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
        assert list(actual[doc["doc_id"]].values()) == expected
