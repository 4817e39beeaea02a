"""Test that verbatim and paraphrased leaks are flagged, but not clean text. Items are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, table
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import sample_dir
from tierhouse.llm import jobs
from tierhouse.llm.decontamination import (
    LeakSearch,
    anchors,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tierhouse.llm.decontamination.alignment import LcsMatcher
from tierhouse.llm.decontamination.latent import LatentSpace
from tierhouse.llm.decontamination.passages import Vocabulary

ITEMS_SCHEMA = "item_id long, text string"


def plain(text):
    return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])


def perturb_text(text, fraction, seed):
    """Replace, delete or insert a token after a random fraction of the words."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), int(fraction * len(words))):
        words[pos] = rng.choice(["qq", "", f"{words[pos]} qq"])
    return " ".join(words)


def reference_lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row = row[:]
        for n, word_b in enumerate(b, 1):
            row[n] = (
                prev_row[n - 1] + 1
                if word_a == word_b
                else max(prev_row[n], row[n - 1])
            )
    return row[-1]


@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=12), st.lists(st.integers(0, 6))
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, words):
    matcher = LcsMatcher(item)
    windows = (words[start : start + matcher.reach] for start in range(len(words) + 1))
    assert matcher.common_words(words) == max(
        reference_lcs_length(item, w) for w in windows
    )


def test_word_ids_ignore_case_position_and_punctuation():
    vocabulary = Vocabulary.of(["été x2"])
    (accented_id, x2_id), *others = vocabulary.words(["été x2", "", "😀“ÉTÉ”,new_X2"])
    assert others == [[], [accented_id, 0, x2_id]]


@pytest.mark.parametrize(("rank", "error"), [(48, 1e-5), (16, 0.1)])
def test_randomized_svd_approximates_exact_singular_values_from_below(
    spark, rank, error
):
    rng = random.Random(0)
    topics = [random_text(12, topic).split() for topic in range(4)]
    texts = [" ".join(rng.choices(topics[n % 7 % 4], k=32)) for n in range(200)]
    vocabulary = Vocabulary.of(texts)
    word_ids = vocabulary.passages(texts).words
    space = LatentSpace.fit(
        documents(spark, enumerate(texts)), vocabulary, word_ids[:8], rank
    )

    counts = np.array([np.bincount(row, minlength=len(vocabulary)) for row in word_ids])
    assert space.idf[1:] == pytest.approx(
        np.log(201 / (1 + (counts > 0).sum(axis=0)[1:])) + 1
    )
    matrix = np.vstack([counts * np.sqrt(8 / 200), counts[:8]]) * space.idf
    exact = np.linalg.svd(matrix, compute_uv=False)
    assert space.singular_values[:4] == pytest.approx(exact[:4], rel=error)
    assert (space.singular_values <= exact[:rank] + 1e-4).all()


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_contamination_flags_match_substring_search(spark, sample):
    input_dir = sample_dir(sample)
    items = {
        item["item_id"]: plain(item["text"]) for item in table(input_dir, "benchmark")
    }
    texts = {row["doc_id"]: plain(row["text"]) for row in table(input_dir, "documents")}
    matches = {
        n: sorted(i for i, item in items.items() if item in text)
        for n, text in texts.items()
    }
    flags_df = jobs.benchmark_contamination(spark, input_dir).drop("overlap")
    assert_rows_equal(
        flags_df, [(n, bool(item_ids), item_ids) for n, item_ids in matches.items()]
    )


def test_detects_paraphrased_items_with_high_recall(spark):
    input_dir = sample_dir("sf0.1")
    items = [(item["item_id"], item["text"]) for item in table(input_dir, "benchmark")]
    texts = [row["text"] for row in table(input_dir, "documents")][:1500]
    for n, (_, text) in enumerate(items):
        texts[n] = f"{texts[n]} {perturb_text(text, 0.3, n)} {texts[-n - 1]}"
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    detected = set(map(tuple, leaks_df.select("key.doc_id", "item_id").collect()))
    assert (
        np.mean([(n, item_id) in detected for n, (item_id, _) in enumerate(items)])
        >= 0.95
    )


@pytest.mark.parametrize("hits_at_a_time", [7, 10_000])
def test_anchor_index_finds_every_window_matching_a_proximity_filter(
    monkeypatch, hits_at_a_time
):
    monkeypatch.setattr(anchors, "_HITS_AT_A_TIME", hits_at_a_time)
    rng = random.Random(0)
    for _ in range(100):
        phrases = [rng.choices(range(1, 12), k=rng.randint(1, 20)) for _ in range(4)]
        filters = [
            anchors.ProximityFilter(p, rng.randint(1, len(p)), len(p) * 3 // 2)
            for p in phrases
        ]
        words = rng.choices(range(14), k=rng.randint(0, 80))
        index = anchors.AnchorIndex.of(filters, np.arange(14))
        hits = set(index.found_in(np.array(words, np.intp)))
        for n, proximity_filter in enumerate(filters):
            for start in range(len(words)):
                end = start + proximity_filter.reach
                if (
                    Counter(words[start:end]) & Counter(proximity_filter.words)
                ).total() >= proximity_filter.needed:
                    assert any((n, pos) in hits for pos in range(start, end))


@pytest.mark.parametrize(
    ("length", "kept", "answer_words"),
    [(6, 6, 0), (20, 12, 0), (30, 12, 1), (30, 12, 5)],
)
def test_detects_leaks_at_overlap_threshold_in_repetitive_text(
    spark, length, kept, answer_words
):
    def make_unique_text(prefix, count):
        return " ".join(f"{prefix}x{pos}" for pos in range(count))

    items = [
        (
            n,
            make_unique_text(f"q{n}", length),
            make_unique_text(f"a{n}", answer_words or 5),
        )
        for n in range(300)
    ]

    def make_document(n, count):
        words = items[n][1].split()
        filler = items[n - 1][1].split()[:2]
        answer = items[n][2].split()[:answer_words]
        return " ".join(
            [*filler * (40 + n), *words[:count], "qq", *answer, *filler * 40]
        )

    rows = [(n, make_document(n, kept if n < 100 else kept - 1)) for n in range(120)]
    benchmark_df = spark.createDataFrame(items, f"{ITEMS_SCHEMA}, answer string")
    leaks_df = find_leaks(documents(spark, rows), benchmark_df)
    assert_rows_equal(
        leaks_df.select("key.doc_id", "item_id"), [(n, n) for n in range(100)]
    )


def test_filters_candidates_by_word_order_and_answer(spark):
    question = random_text(30, "question")
    partial_match = " ".join(
        word if n % 2 else "qq" for n, word in enumerate(question.split())
    )
    texts = [
        f"{partial_match} so 42 zebras",
        f"{partial_match} so 41 zebras",
        " ".join(question.split()[::-1]),
    ]
    benchmark_df = spark.createDataFrame(
        [(1, question, "42 zebras")], f"{ITEMS_SCHEMA}, answer string"
    )
    docs_df = documents(
        spark, enumerate([*texts, *(random_text(99, n) for n in range(50))])
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert_rows_equal(
        leaks_df.select("key.doc_id", "overlap", "has_answer"), [(0, 0.5, True)]
    )


def test_detects_excerpts_of_long_items_across_benchmark_blocks(spark):
    items = [(n, random_text(400, n)) for n in range(6)]
    docs_df = documents(
        spark, [(n, " ".join(text.split()[150:270])) for n, text in items]
    )
    leaks_df = find_leaks(
        docs_df,
        spark.createDataFrame(items, ITEMS_SCHEMA),
        LeakSearch(block_bytes=10_000),
    )
    assert_rows_equal(
        leaks_df.select("key.doc_id", "item_id"), [(n, n) for n in range(6)]
    )


def test_handles_edge_case_documents_and_items(spark, odd_documents, no_documents):
    suffix = " ".join(random_text(120_000, "long").split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "ß"),
        (None, suffix),
        *[(4, random_text(40, "one"))] * 2,
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    clean_rows = [
        r
        for r in odd_documents.collect()
        if r.doc_id != 4 and r.text != random_text(40, "one")
    ]
    assert_rows_equal(drop_contaminated(odd_documents, benchmark_df), clean_rows)
    assert_rows_equal(
        drop_contaminated(odd_documents, benchmark_df.limit(0)), odd_documents
    )
    assert flag_contaminated(no_documents, benchmark_df).isEmpty()


def test_detects_items_in_unsegmented_cjk_text(spark):
    def make_cjk_text(count, seed):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5000), k=count))
        )

    item = f"{make_cjk_text(20, 'question')}x2{make_cjk_text(20, 'answer')}"
    perturbed = "".join("の" if n % 5 == 4 else char for n, char in enumerate(item))
    texts = [
        make_cjk_text(300, n) + leak + make_cjk_text(99, n + 99)
        for n, leak in enumerate([item, perturbed])
    ]
    docs_df = documents(
        spark, enumerate([*texts, *(make_cjk_text(400, n) for n in range(2, 50))])
    )
    leaks_df = find_leaks(docs_df, spark.createDataFrame([(7, item)], ITEMS_SCHEMA))
    assert_rows_equal(leaks_df.select("key.doc_id", "item_id"), [(0, 7), (1, 7)])
