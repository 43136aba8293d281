"""Test token files against the reference tokenizer's encoding of each full text."""

import random
import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from careledger.llm import queries, token_files
from careledger.llm.token_files import (
    TokenShard,
    read_documents,
    read_index,
    read_sequences,
    write_token_files,
)
from careledger.llm.vocabularies import TextEncoder, WordEncoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.tables import values

SPACED_VOCABULARY = "byte_bpe_50k.json"


def expected_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(resolve_tokenizer_path(queries.WORD_VOCABULARY))


@pytest.mark.parametrize(
    ("kind", "name"),
    [(WordEncoder, queries.WORD_VOCABULARY), (TextEncoder, SPACED_VOCABULARY)],
)
def test_edge_case_documents_round_trip_in_order(
    cluster_like, tmp_path, monkeypatch, kind, name
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 640)
    # The last text's encoding contains the end-of-document ID as a regular token.
    rows = [*make_edge_case_rows(), (99, "#$#%#&")]
    docs = documents(cluster_like, rows)
    write_token_files(
        docs,
        str(tmp_path),
        kind(resolve_tokenizer_path(name)),
        end_id=2,
        sequence_length=64,
    )
    doc_ids, offsets, token_ids = zip(
        *values(read_documents(cluster_like, str(tmp_path)).orderBy("start"))
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, expected_token_ids(name, (text for _, text in rows))),
    )
    assert Counter(zip(doc_ids, map(tuple, token_ids))) == Counter(expected)
    assert list(doc_ids) == [None, *sorted(doc_ids[1:])]
    assert list(offsets) == [0, *accumulate(map(len, token_ids[:-1]))]
    assert read_index(cluster_like, str(tmp_path)).count() > 1


def test_sequences_are_fixed_length_and_reads_are_zero_copy(spark, tmp_path, encoder):
    texts = [generate_text(random.Random(n), 40) for n in range(30)]
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, enumerate(texts)),
        str(output_dir),
        encoder,
        end_id=2,
        pad_id=7,
        sequence_length=97,
    )
    sequence_ids, token_ids, masks = zip(
        *values(read_sequences(spark, str(output_dir)).orderBy("sequence"))
    )
    token_ids = np.array(token_ids)
    masks = np.array(masks)
    assert sequence_ids == tuple(range(len(token_ids)))
    assert token_ids[masks].tolist() == list(
        chain(*expected_token_ids(queries.WORD_VOCABULARY, texts))
    )
    assert set(token_ids[~masks]) == {7}

    (path,) = output_dir.glob("*.arrows")
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(str(path))
    last_ids, last_mask = shard[len(shard) - 1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert shard.table.schema.types[:2] == [
        pa.list_(pa.uint16(), 97),
        pa.list_(pa.bool_(), 97),
    ]
    assert (last_ids.tolist(), last_mask.to_pylist()) == (
        token_ids[-1].tolist(),
        masks[-1].tolist(),
    )


def test_word_cache_overflow_does_not_change_token_ids():
    word_encoder = WordEncoder(
        resolve_tokenizer_path(queries.WORD_VOCABULARY), cached_words=5
    )
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(random.Random(0), 900)] * 2
    actual = [
        [*np.frombuffer(word_encoder.encode([text])[0], word_encoder.dtype), 2]
        for text in texts
    ]
    assert actual == expected_token_ids(queries.WORD_VOCABULARY, texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(resolve_tokenizer_path(SPACED_VOCABULARY))


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, tmp_path, encoder
):
    write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=2)


def test_sample_dataset_checksums_match_reference(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    token_ids = expected_token_ids(queries.WORD_VOCABULARY, texts)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert sorted(values(queries.stored_token_checksums(spark, small_dir))) == list(
        expected
    )
