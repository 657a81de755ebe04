"""Tests for token stores against the tokenizers library, using both raw file reads and index lookups."""

import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtflow.llm.corpus import resolve_tokenizer_path
from courtflow.llm.kernels.key_index import LOCATION_DTYPE, KeyIndex
from courtflow.llm.kernels.perfect_hash import PerfectHash
from courtflow.llm.kernels.token_ids import Encoder
from courtflow.llm.queries import BYTE_LEVEL_TOKENIZER, token_store_digests
from courtflow.llm.token_store import TokenStore, write_token_store
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_rows, to_sorted_tuples
from tests.support.tables import read_rows

TEXT_FRAGMENTS = [
    *"ast  \n\n\t\r'.,1é \u0085 　\x1c漢",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@cache
def library(name=BYTE_LEVEL_TOKENIZER):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


def reference_token_ids(text, name=BYTE_LEVEL_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=5
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    batches = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [
        ids[start:end].tolist()
        for ids, offsets in batches
        for start, end in pairwise(offsets)
    ]
    assert actual == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("count", [0, 1, 2, 100_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.arange(count) * 7 - 1000
    perfect_hash = PerfectHash.of(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(count))
    assert 8 * perfect_hash.bits.words.nbytes <= 3.5 * count + 256


def test_fingerprints_reject_unknown_keys():
    locations = np.zeros(1000, LOCATION_DTYPE)
    locations["offset"] = np.arange(1000)
    index = KeyIndex.from_bytes(KeyIndex.of(2 * np.arange(1000), locations).to_bytes())
    matched_indices, matched_locations = index.find(np.arange(5000))
    assert (
        matched_indices.tolist()
        == (2 * matched_locations["offset"]).tolist()
        == list(range(0, 2000, 2))
    )


@pytest.mark.usefixtures("side_by_side")
def test_edge_cases_round_trip_across_multiple_shards(wide_spark, tmp_path):
    rows = [
        *make_edge_case_rows(100),
        *((doc_id, generate_text(30, doc_id)) for doc_id in range(-20, 40)),
    ]
    docs = with_conflicting_columns(documents(wide_spark, rows))
    store_dir = tmp_path / "store"
    write_token_store(
        docs, str(store_dir), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2
    )
    store = TokenStore(wide_spark, str(store_dir))

    actual = sorted(to_rows(store.read(store.keys())), key=lambda row: row["start"])
    stored_rows = [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in actual]
    assert_same_rows(
        stored_rows,
        [
            {"doc_id": doc_id, "ids": [*reference_token_ids(text), 2]}
            for doc_id, text in rows
        ],
    )
    assert [(row["doc_id"],) for row in actual] == to_sorted_tuples(docs, "doc_id")
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    shards = [
        np.fromfile(path, "<u2") for path in sorted(store_dir.glob("tokens-*.bin"))
    ]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == [
        token for row in actual for token in row["ids"]
    ]

    assert store.get(-7).tolist() == [*reference_token_ids(generate_text(30, -7)), 2]
    assert store.get(None).tolist() == actual[0]["ids"] and store.get(41) is None
    subset_df = store.read(documents(wide_spark, [(1,), (3,), (3,), (4,), (41,)]))
    assert to_sorted_tuples(subset_df, "doc_id", "ids") == [
        (doc_id, [*reference_token_ids(generate_text(30, doc_id)), 2])
        for doc_id in (1, 3, 4)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            docs, str(store_dir), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2
        )


@pytest.mark.usefixtures("side_by_side")
def test_hot_keys_use_one_index_entry_per_shard_without_losing_documents(
    wide_spark, tmp_path
):
    rows = [((None, 7, 1000 + i)[i % 3], generate_text(3, i)) for i in range(900)]
    store_dir = tmp_path / "store"
    store = write_token_store(
        documents(wide_spark, rows),
        str(store_dir),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        2,
    )
    num_entries = sum(
        len(KeyIndex.from_bytes(path.read_bytes()).places)
        for path in store_dir.glob("index-*.npz")
    )
    assert 302 <= num_entries < 302 + len(list(store_dir.glob("tokens-*.bin")))
    for lookup_keys in ((None, 1002), (7,)):
        actual_df = store.read(
            documents(wide_spark, [(doc_id,) for doc_id in lookup_keys])
        ).select("doc_id", "ids")
        expected = [
            {"doc_id": doc_id, "ids": [*reference_token_ids(text), 2]}
            for doc_id, text in rows
            if doc_id in lookup_keys
        ]
        assert_same_rows(actual_df, expected)


@pytest.mark.usefixtures("side_by_side")
def test_large_ids_use_four_bytes_and_truncated_shard_raises(spark, tmp_path):
    store_dir = tmp_path / "store"
    store = write_token_store(
        documents(spark, [(1, "a")]),
        str(store_dir),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        70_000,
    )
    assert store.get(1).tolist() == [*reference_token_ids("a"), 70_000]
    # Deliberately corrupt the shard to simulate a truncated file.
    next(store_dir.glob("tokens-*.bin")).write_bytes(b"\0\0")
    with pytest.raises(OSError, match="shorter"):
        store.get(1)


@pytest.mark.usefixtures("side_by_side")
def test_query_matches_reference_on_full_table(spark, season_dir):
    start, expected = 0, []
    for doc_id, text in to_sorted_tuples(
        read_rows(season_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(token_store_digests(spark, season_dir)) == expected
