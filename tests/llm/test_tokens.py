import math
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from pricegrove.llm import pretokens, queries, token_files
from pricegrove.llm.elias_fano import EliasFano
from pricegrove.llm.pretokens import resolve_tokenizer_path
from pricegrove.llm.token_counts import count_tokens, top_pre_tokens
from pricegrove.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    generate_text,
    table,
    texts_by_id,
)

TOKENIZERS = (queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER)
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x00\xa0\x85\u2003\u3000\u200b"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aBé\u0301\u0338'.,!;<1中Σİ😀",
    "  ",
    "'s",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from(TOKENIZERS),
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
)
def test_encoding_pre_tokens_matches_encoding_full_text(name, text):
    parts = pretokens.decode_pre_tokens(pretokens.cut(pa.array([text]))[0])
    assert "".join(parts) == text
    assert [token for part in parts for token in encode(name, part)] == encode(
        name, text
    )


@pytest.mark.parametrize(
    ("name", "head_size"), [(TOKENIZERS[0], 50), (TOKENIZERS[1], 0)]
)
def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, name, head_size):
    counts_df = count_tokens(
        table(spark, EDGE_CASE_ROWS), resolve_tokenizer_path(name), head_size=head_size
    )
    expected = {
        doc_id: (len(text.encode()), len(encode(name, text)))
        for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items()
    }
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_top_pre_tokens_selects_most_frequent_and_breaks_ties_within_limit(spark):
    pre_tokens_df = spark.range(5000).selectExpr(
        "binary(string(id)) AS pre_token", "if(id < 100, 100 + id, 1) AS occurrences"
    )
    selected = {
        int(row.pre_token) for row in top_pre_tokens(pre_tokens_df, 1000).collect()
    }
    assert set(range(100)) < selected and 750 < len(selected) <= 1000


def test_counts_sample_corpus_without_truncation(spark, small_dir, sample_texts):
    expected_counts = {
        doc_id: len(encode(TOKENIZERS[0], text))
        for doc_id, text in sample_texts.items()
    }
    actual = collect_by_id(
        queries.document_token_counts(spark, small_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (n_tokens, n_tokens > 2048)
        for doc_id, n_tokens in expected_counts.items()
    }


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    tokenizer_path = str(tmp_path / "merging.json")
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(tokenizer_path)
    with pytest.raises(ValueError, match="independently"):
        pretokens.broadcast_tokenizer(spark, tokenizer_path)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1, max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_elias_fano_decodes_arbitrary_ranges(values, repeats, data):
    values = sorted(values * repeats)
    serialized = b"pad" + EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    sequence, end_offset = EliasFano.from_bytes(serialized, 3)
    first = data.draw(st.integers(0, len(values) - 1))
    last = data.draw(st.integers(first, len(values) - 1))
    assert (end_offset, sequence[last]) == (len(serialized), values[last])
    assert sequence.between(first, last + 1).tolist() == values[first : last + 1]


def test_elias_fano_has_near_optimal_size_and_requires_sorted_input():
    offsets = np.random.default_rng(1).integers(1, 2000, 50_000).cumsum()
    bits_per_value = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_value <= math.log2(offsets[-1] / len(offsets)) + 2.2
    with pytest.raises(ValueError, match="non-decreasing"):
        EliasFano.encode(np.array([2, 1]))


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
def test_token_files_round_trip_edge_case_rows(
    spark, tmp_path, monkeypatch, end_id, width
):
    monkeypatch.setattr(pretokens, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(token_files, "_REMEMBERED_BYTES", 4000)
    rows = EDGE_CASE_ROWS + [(1000 - i, generate_text(i, i % 9)) for i in range(900)]
    output_dir = str(tmp_path / "to kens")
    manifest = write_token_files(
        table(spark, rows), output_dir, resolve_tokenizer_path(TOKENIZERS[1]), end_id
    ).collect()
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    expected = sorted(
        (doc_id, encode(TOKENIZERS[1], text) + [end_id])
        for doc_id, text in rows
        if doc_id is not None
    )
    assert sorted((row.doc_id, row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows[:-1]]
    ).tolist()
    assert all(
        os.path.getsize(f"{output_dir}/shards/{row.shard}.ids") == width * row.n_tokens
        for row in manifest
    )
    for lookup_id in (10, 500, 50, 2**63 - 1):
        actual = [
            ids.tolist()
            for row in manifest
            for ids in ShardReader(output_dir, row.shard).find(lookup_id)
        ]
        assert actual == [ids for doc_id, ids in expected if doc_id == lookup_id]


def test_sample_corpus_is_stored_in_id_order(spark, small_dir, sample_texts):
    expected, start = {}, 0
    for doc_id in sorted(sample_texts):
        ids = np.array(encode(TOKENIZERS[1], sample_texts[doc_id]) + [0], "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert (
        collect_by_id(
            queries.stored_token_ids(spark, small_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_handles_empty_table_and_rejects_existing_output_dir(spark, tmp_path):
    empty_df = table(spark, [])
    tokenizer_path = resolve_tokenizer_path(TOKENIZERS[1])
    output_dir = str(tmp_path / "tokens")
    assert count_tokens(empty_df, tokenizer_path).collect() == []
    assert (
        write_token_files(empty_df, output_dir, tokenizer_path, 0).collect()
        == read_token_files(spark, output_dir).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, output_dir, tokenizer_path, 0)


def test_limits_arrow_batch_size_for_encoder(spark, tmp_path, monkeypatch):
    original_write = token_files._write_partition
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def write_with_size_check(output_dir, tokenizer_broadcast, end_id, batches):
        batches = list(batches)
        assert all(batch.nbytes < 30_000 for batch in batches)
        return original_write(output_dir, tokenizer_broadcast, end_id, iter(batches))

    monkeypatch.setattr(token_files, "_BATCH_BYTES", 20_000)
    monkeypatch.setattr(token_files, "_write_partition", write_with_size_check)
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('word ', 400) AS text"
    )
    original_value = spark.conf.get(conf_key)
    manifest = write_token_files(
        docs_df, str(tmp_path / "tokens"), resolve_tokenizer_path(TOKENIZERS[1]), 0
    ).collect()
    assert (
        sum(row.n_docs for row in manifest) == 1000
        and spark.conf.get(conf_key) == original_value
    )
