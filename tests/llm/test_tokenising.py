"""Test BPE and token ID storage against the tokenizers library. All texts are synthetic."""

import hashlib
import json
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from presslake.llm import queries
from presslake.llm.bpe import decode_documents, encode_documents
from presslake.llm.bpe_codec import BpeCodec, merge_by_heap, merge_by_scanning
from presslake.llm.pieces import PieceCache, is_safe_to_split
from presslake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from presslake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from presslake.llm.tables import tokenizer_path
from presslake.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    read_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = (
    *"aZ9.,!'\"<|>_#é中😀Σİß\n\t\x00\x1c\x85\xa0́ 　​½",
    " ",
    " ",
    "  ",
    "'s",
    "'LL",
    "the",
    " word",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "한",
    "하",
)


def read_tokenizer_definition(name):
    return Path(tokenizer_path(name)).read_text("utf-8")


def encode_with_library(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def generate_adversarial_texts():
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 5000,
        "ab" * 3000,
        random_sentence(1, 500).replace(" ", ""),
        " " * 999,
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_piece_cache_and_codec_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    codec = BpeCodec(read_tokenizer_definition(name))
    assert is_safe_to_split(json.loads(read_tokenizer_definition(name)))
    cache = PieceCache(
        read_tokenizer_definition(name),
        lambda pieces: map(codec.encode, pieces),
        limit=20_000,
    )
    texts = generate_adversarial_texts()
    for batch in (texts[:1500], texts[1000:], [None], []):
        ids = cache.encode(pa.array(batch, pa.string()))
        expected = encode_with_library(tokenizer, batch)
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


def test_texts_are_not_split_unless_tokenizer_is_known_safe():
    config = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not is_safe_to_split(config)
    config_json = json.dumps(config)
    texts = generate_adversarial_texts()[:300]
    codec = BpeCodec(config_json)
    ids = PieceCache(config_json, lambda pieces: map(codec.encode, pieces)).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == encode_with_library(
        Tokenizer.from_str(config_json), texts
    )

    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(json.dumps(config))


@pytest.mark.parametrize("merge", [merge_by_scanning, merge_by_heap])
def test_merges_lowest_rank_first_and_leftmost_on_ties(merge):
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("a", "bc"): 3}
    assert merge("aaabc", list(range(6)), ranks) == [0, 2, 5]
    assert merge("x", [0, 1], ranks) == [0, 1]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_round_trip_matches_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(WORD_TOKENIZER))
    doc_ids, texts = zip(*read_rows(sample, "documents", "doc_id", "text"))
    assert Counter(
        collect_sorted_rows(queries.bpe_round_trip(spark, sample))
    ) == Counter(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(doc_ids, encode_with_library(tokenizer, texts))
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_sentence(1, 50_000)),
        (3, "twice"),
        (3, "twice"),
    ]
    encoded_df = encode_documents(with_clashing_columns(documents(spark, rows)), path)
    decoded_rows = collect_sorted_rows(decode_documents(encoded_df, path))
    assert Counter(decoded_rows) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_sorted_rows(encode_documents(documents(spark, []), path)) == []

    invalid_rows = [(1, None), (2, [-1, 64, None, 10**6, 65])]
    invalid_df = make_df(spark, invalid_rows, "doc_id long, ids array<int>")
    assert collect_sorted_rows(decode_documents(invalid_df, path)) == [
        (1, ""),
        (2, "ab"),
    ]


@pytest.mark.parametrize(
    "count, vocabulary",
    [(0, 5), (1, 1), (255, 2), (513, 50_257), (300_001, 3), (200_000, 1 << 19)],
)
def test_block_round_trip_preserves_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (
        rng.integers(vocabulary, size=count),
        np.minimum(rng.zipf(1.3, count), vocabulary) - 1,
        np.where(rng.random(count) < 0.999, vocabulary - 1, 0),
    ):
        assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_compresses_predictable_sequences_at_each_context_order():
    def measure_bits_per_id(ids):
        block = encode_block(np.array(ids), 1000)
        assert decode_block(block).tolist() == list(ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(1)
    second_order_ids = [0, 1]
    while len(second_order_ids) < 200_000:
        second_order_ids.append((second_order_ids[-1] + second_order_ids[-2]) % 125)
    assert measure_bits_per_id(rng.integers(16, size=200_000)) < 4.4
    assert measure_bits_per_id(np.resize(rng.permutation(1000), 200_000)) < 1
    assert measure_bits_per_id(second_order_ids) < 1


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(300), 300)
    # Simulate corruption by flipping a bit in each byte in turn and by truncating the block.
    corrupt_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*corrupt_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="ids must be"):
        encode_block(np.array([300]), 300)


def test_stored_sample_ids_match_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(*sorted(read_rows(sample, "documents", "doc_id", "text")))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_TOKENIZER))
    encoded = [[*ids, 2] for ids in encode_with_library(tokenizer, texts)]
    assert sorted(collect_sorted_rows(queries.stored_token_ids(spark, sample))) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            doc_ids, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


def test_edge_case_rows_are_stored_in_order_across_blocks_and_shards(
    spark, tmp_path, many_partitions
):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_TOKENIZER))
    path = tokenizer_path(BYTE_TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (-4, random_sentence(1, 30_000)),
    ]
    rows += [
        (3, "twice"),
        (3, "twice"),
        *((200 - n, random_sentence(n, 20)) for n in range(100)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    write_token_files(
        docs_df, str(tmp_path), path, end_id=50_256, block_text_bytes=1000
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() > 1

    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in stored_rows[1:]] == [
        *accumulate(row.n_tokens for row in stored_rows[:-1])
    ]
    assert Counter(
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist(), False))
        for row in stored_rows
    ) == Counter((doc_id, f"{text or ''}<|endoftext|>") for doc_id, text in rows)


def test_empty_input_writes_empty_token_store(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
