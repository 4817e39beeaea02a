"""Token totals built from signed deltas match a full recount, even when batches are replayed."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit, raise_error, substring_index

from tests.llm.support import edge_case_rows, table
from tests.support.compare import assert_rows_equal
from tierhouse.errors import ConfigurationError
from tierhouse.llm import jobs
from tierhouse.llm.token_totals import (
    TokenTotals,
    NegativeTotalsError,
    count_tokens,
    build_deletion_deltas,
    inserted,
    build_update_deltas,
)
from tierhouse.llm.tokenizing import Tokenizer, serialize_ids
from tierhouse.sources.stored import StoredTable

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, text string"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_totals(rows, name="word_bpe_49k"):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(f"{name}.json"))
    doc_counts = Counter()
    token_counts = Counter()
    byte_counts = Counter()
    for _, source, lang, text in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )
        byte_counts[source, lang] += len((text or "").encode())
    return [
        (*key, name, doc_counts[key], token_counts[key], byte_counts[key])
        for key in doc_counts
    ]


def strip_tokenizer_version(totals_df):
    return totals_df.withColumn("tokenizer", substring_index("tokenizer", "@", 1))


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(StoredTable(spark, str(tmp_path)))


@pytest.fixture(scope="module")
def word_tokenizer(spark):
    return Tokenizer.load(spark, "word_bpe_49k.json")


@pytest.fixture
def counted(spark, word_tokenizer):
    return lambda *rows: count_tokens(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), [word_tokenizer]
    )


def test_sample_totals_match_reference_for_each_tokenizer(spark, corpus_dir):
    records = table(corpus_dir, "documents")
    rows = [(row["doc_id"], row["source"], row["lang"], row["text"]) for row in records]
    expected = reference_token_totals(rows) + reference_token_totals(
        rows, "byte_bpe_50k"
    )
    assert_rows_equal(
        strip_tokenizer_version(jobs.update_token_totals(spark, corpus_dir)), expected
    )


def test_insert_delete_and_update_commits_are_idempotent(totals, counted):
    unchanged = (1, "a", "en", "one two")
    deleted = (2, "b", None, "three")
    original = (3, "a", "en", "four")
    updated = (3, None, "de", "vier und fünf")
    batches = [
        inserted(counted(unchanged, deleted, original)),
        build_deletion_deltas(counted(deleted)),
        build_update_deltas(counted(original), counted(updated)),
        inserted(counted()),
    ]
    for batch_id, deltas_df in enumerate(batches):
        assert totals.commit(deltas_df, batch_id) and not totals.commit(
            deltas_df, batch_id
        )
    assert not TokenTotals(totals.table).commit(batches[1], 1)
    assert_rows_equal(
        strip_tokenizer_version(totals.read()),
        reference_token_totals([unchanged, updated]),
    )


def test_failed_or_rejected_batch_leaves_state_unchanged(totals, counted):
    first = (1, "a", "en", "one")
    second = (2, "a", "en", "two words")
    totals.commit(inserted(counted(first)), 0)
    with pytest.raises(Exception, match="lost"):
        totals.commit(inserted(counted(second)).filter(raise_error("lost").isNull()), 1)
    with pytest.raises(NegativeTotalsError):
        totals.commit(build_deletion_deltas(counted(second)), 1)
    with pytest.raises(ConfigurationError, match="batch 1"):
        totals.commit(inserted(counted(second)), 2)
    assert totals.commit(inserted(counted(second)), 1)
    assert_rows_equal(
        strip_tokenizer_version(totals.read()), reference_token_totals([first, second])
    )


def test_counts_all_edge_case_rows(totals, word_tokenizer, odd_documents):
    null_string = lit(None).cast("string")
    df = odd_documents.withColumns(
        {"source": null_string, "lang": null_string, "n_tokens": lit(-1)}
    )
    totals.commit(inserted(count_tokens(df.limit(0), [word_tokenizer])), 0)
    assert totals.read().isEmpty()
    totals.commit(inserted(count_tokens(df, [word_tokenizer])), 1)
    assert_rows_equal(
        strip_tokenizer_version(totals.read()),
        reference_token_totals((n, None, None, text) for n, text in edge_case_rows()),
    )


def test_loads_sentencepiece_model_and_rejects_unsupported_files(spark):
    ids = sentencepiece.SentencePieceProcessor(
        tokenizer_path("piece_bpe_32k.model")
    ).encode("Hi é")
    assert Tokenizer.load(spark, "piece_bpe_32k.model").encode("Hi é") == serialize_ids(
        ids
    )
    with pytest.raises(ConfigurationError):
        Tokenizer.load(spark, "README.md")


def test_tiktoken_matches_huggingface_on_whitespace_runs_of_any_length(spark):
    tiktoken_bpe, hf_bpe = (
        Tokenizer.load(spark, f"byte_bpe_50k.{e}") for e in ("tiktoken", "json")
    )
    for length in (1, 2, 3, *range(2047, 2052), 4097, 4098, 1_100_000):
        for text in ("a" + "\n" * length + "b", "\n" * length):
            assert tiktoken_bpe.encode(text) == hf_bpe.encode(text)
