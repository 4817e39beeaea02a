"""Test that chunks preserve token IDs and pack about as efficiently as sequential best fit."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_rows, table, with_reserved_columns
from tests.support.compare import assert_rows_equal
from tierhouse.errors import ConfigurationError
from tierhouse.llm import jobs, stages
from tierhouse.llm.packing import build_sequences, chunk_documents, pack_chunks
from tierhouse.llm.tokenizing import Tokenizer, serialize_ids


@pytest.fixture(scope="module")
def plain_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], stages.TOKENIZER_FILE)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark, stages.TOKENIZER_FILE)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(placements, capacity):
    """Return the sequence count, asserting no gaps or overflow and consecutive IDs from 0."""
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


def expected_chunks(rows, encode):
    for doc_id, text in rows:
        token_ids = [*encode(text), 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                serialize_ids(chunk)
            )


EDGE_CASE_FRAGMENTS = [
    *"aJÉß×İΣ'.,!)1 \n\x1c\x85\xa0̌́😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
def test_cached_encoding_matches_reference_tokenizer(tokenizer, plain_ids, text):
    assert tokenizer.encode(text) == serialize_ids(plain_ids(text))


def test_packs_sample_documents_completely_and_efficiently(
    spark, corpus_dir, plain_ids
):
    placements = jobs.packing_plan(spark, corpus_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in table(corpus_dir, "documents")]
    assert_rows_equal([row[:5] for row in placements], expected_chunks(rows, plain_ids))
    baseline_count = sequential_best_fit([row.length for row in placements], 4096)
    assert validate_and_count_sequences(placements, 4096) <= baseline_count + 1


LENGTH_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.randint(1, 100),
    "mostly_tiny": lambda rng: rng.choice([1, 1, 1, 51]),
    "full": lambda rng: 100,
}


@pytest.mark.parametrize("spread", LENGTH_DISTRIBUTIONS)
def test_packing_across_partitions_is_within_one_percent_of_sequential(
    spark, configure, spread
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    lengths = [LENGTH_DISTRIBUTIONS[spread](rng) for _ in range(3000)]
    placements = pack_chunks(
        spark.createDataFrame(enumerate(lengths), "n long, length int"), 100
    ).collect()
    assert_rows_equal([row[:2] for row in placements], enumerate(lengths))
    assert validate_and_count_sequences(placements, 100) <= 1.01 * sequential_best_fit(
        lengths, 100
    )


def test_assigns_chunks_by_best_fit_decreasing(spark):
    chunks_df = spark.createDataFrame(
        [(n,) for n in (90, 70, 55, 30, 29, 10)], "length int"
    )
    sequences = defaultdict(set)
    for row in pack_chunks(with_reserved_columns(chunks_df), 100).collect():
        sequences[row.sequence_id].add(row.length)
    assert sorted(sequences.values(), key=max) == [{55, 29}, {70, 30}, {90, 10}]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ConfigurationError):
        pack_chunks(spark.createDataFrame([(5,), (length,)], "length int"), 100)


def test_packs_all_edge_case_rows(spark, odd_documents, no_documents, plain_ids):
    placements = stages.pack_sequences(spark, odd_documents, "").collect()
    assert_rows_equal(
        [row[:5] for row in placements], expected_chunks(edge_case_rows(), plain_ids)
    )
    assert validate_and_count_sequences(placements, 4096) == sequential_best_fit(
        [row.length for row in placements], 4096
    )
    assert stages.pack_sequences(spark, no_documents, "").isEmpty()


def test_chunks_round_trip_through_packed_sequences(odd_documents, tokenizer):
    chunks_df = chunk_documents(odd_documents, tokenizer, 256, end_id=1)
    recovered = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in build_sequences(chunks_df, 256).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 256])
    ]
    assert_rows_equal(recovered, chunks_df.select("doc_id", "ids"))
