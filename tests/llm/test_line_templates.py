"""Test that boilerplate lines are removed and prose is kept. Notices and names are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents, random_text, table
from tests.support.compare import assert_rows_equal, get_physical_plan
from tierhouse.llm import jobs
from tierhouse.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    strip_template_lines,
)
from tierhouse.operators.joins import BROADCAST_LIMIT_SETTING

NAMES = "Ann Bo Cy Di Ed".split()


def reference_strip_templates(texts):
    """Apply a pure-Python version of the default template tree to ``{doc_id: text}``."""

    def get_token_keys(line):
        raw_tokens = re.findall(r"\S+", line, re.ASCII)
        tokens = [
            "<*>" if re.search("[0-9@]|^https?://", token) else token
            for token in raw_tokens
        ]
        count = len(tokens)
        leaf = (count, *tokens[:2], line if 2 * tokens.count("<*>") > count else None)
        return tuple((leaf, n, token) for n, token in enumerate(tokens))

    def is_frequent(key):
        return support[key] >= (2 if key[0][0] > 50 else 3)

    def extract_template(keys):
        min_tokens = max(math.ceil(0.7 * len(keys)), min(len(keys), 4))
        ranked = sorted(filter(is_frequent, keys), key=lambda k: -support[k])
        return frozenset(ranked[:min_tokens]) if len(ranked) >= min_tokens else None

    keys_by_text = {
        text: [get_token_keys(line) for line in text.split("\n")]
        for text in texts.values()
        if text
    }
    support = defaultdict(int)
    texts_by_template = defaultdict(dict)
    for key in (
        key for lines in keys_by_text.values() for keys in set(lines) for key in keys
    ):
        support[key] += 1
    for _, text in sorted(texts.items()):
        for template in filter(None, map(extract_template, keys_by_text.get(text, ()))):
            texts_by_template[template][text] = None
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        line_matches = [
            list(texts_by_template.get(extract_template(keys), ()))
            for keys in keys_by_text.get(text, ())
        ]
        dropped = {n for n, matches in enumerate(line_matches) if len(matches) >= 3}
        first_occurrences = {n for n in dropped if line_matches[n][0] == text}
        if 2 * sum(len(lines[n].encode()) for n in first_occurrences) > len(
            (text or "").encode()
        ):
            dropped -= first_occurrences
        second_occurrences = (
            n for n, matches in enumerate(line_matches) if matches[1:] == [text]
        )
        quoted = {n for n in second_occurrences if len(lines[n].encode().split()) > 50}
        if 2 * sum(len(lines[n].encode()) for n in quoted) <= len(
            (text or "").encode()
        ):
            dropped |= quoted
        yield doc_id, text and "\n".join(
            x for n, x in enumerate(lines) if n not in dropped
        ), len(dropped)


def test_sample_output_matches_reference_without_python_udfs(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in table(corpus_dir, "documents")}
    result_df = jobs.texts_without_boilerplate(spark, corpus_dir)
    assert_rows_equal(result_df.drop("n_lines"), reference_strip_templates(texts))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_removes_templates_with_variable_fields_and_keeps_other_lines(spark):
    def make_content(n):
        return f"Posted by {random_text(7, n)}\n\nThe of {random_text(1, n)}\n{n} {n + 1} {n + 2}"

    def make_boilerplate(n):
        return f"Posted by {NAMES[n]} in the travel section on 2024-0{n}\n{n} people like this\r"

    rare_line = "\nOnly two documents hold this line"
    rows = [
        (n, f"{make_boilerplate(n)}\n{make_content(n)}{rare_line * (n < 2)}")
        for n in range(5)
    ]
    config = TemplateTreeConfig(spare_originals=False)
    assert_rows_equal(
        drop_template_lines(documents(spark, rows), config),
        [(n, f"{make_content(n)}{rare_line * (n < 2)}") for n in range(5)],
    )


@pytest.mark.parametrize(
    ("length", "variables", "dropped"),
    [(60, 5, 1), (60, 18, 1), (60, 19, 0), (1000, 100, 1)],
)
def test_compares_long_lines_token_by_token(spark, length, variables, dropped):
    positions = {2 + (length - 2) * n // variables for n in range(variables)}
    words = random_text(length, "notice").split()
    notices = [
        " ".join(name if n in positions else w for n, w in enumerate(words))
        for name in NAMES
    ]
    rows = [
        (n, f"{random_text(2 * length, n)}\n{notice}")
        for n, notice in enumerate(notices)
    ]
    stripped_df = strip_template_lines(documents(spark, rows))
    assert_rows_equal(
        stripped_df.select("row.doc_id", "n_dropped"), [(n, dropped) for n in range(5)]
    )


def test_duplicate_documents_and_intra_document_repeats_are_not_boilerplate(spark):
    docs_df = documents(spark, [(n, "the same line\n" * 5) for n in range(9)])
    assert_rows_equal(
        drop_template_lines(docs_df, TemplateTreeConfig(spare_originals=False)), docs_df
    )


def test_preserves_first_document_in_near_duplicate_group(spark):
    shared = "\n".join(random_text(60, n) for n in range(3))
    near_duplicates = [
        (n, f"{shared}\n{suffix}")
        for n, suffix in enumerate(["one", "two", "", "one"], start=1)
    ]
    docs_df = documents(spark, near_duplicates).withColumn("n_chars", lit(-1))
    assert_rows_equal(
        drop_template_lines(docs_df),
        [(*near_duplicates[0], -1), (2, "two", 3), (*near_duplicates[3], -1)],
    )


def test_drops_second_occurrence_of_long_passage_but_preserves_near_duplicate_pair(
    spark,
):
    passage = random_text(51, "passage")
    short_passage = random_text(50, "shorter")
    article = random_text(200, "article")
    rows = [(n, f"{random_text(99, n)}\n{passage}\n{short_passage}") for n in (1, 2)]
    near_duplicates = [(3, f"{article}\none"), (4, f"{article}\ntwo")]
    assert_rows_equal(
        drop_template_lines(documents(spark, rows + near_duplicates)),
        [rows[0], (2, f"{random_text(99, 2)}\n{short_passage}"), *near_duplicates],
    )


def test_removes_frequent_line_from_very_long_document(spark):
    rows = [(n, f"{random_text(20, n)}\nAll rights reserved") for n in range(500)]
    rows += [(500, "All rights reserved\n" * 50_000 + "end")] * 2
    stripped_df = strip_template_lines(documents(spark, rows))
    assert_rows_equal(
        stripped_df.select("row.doc_id", "text", "n_lines", "n_dropped"),
        [
            *((n, random_text(20, n), 2, 1) for n in range(500)),
            *[(500, "end", 50_001, 50_000)] * 2,
        ],
    )


@pytest.mark.parametrize("count", [300, 2500])
def test_small_and_large_leaves_match_reference(spark, count):
    rng = random.Random(count)
    notices = [random_text(10, name).split() for name in NAMES[:3]]

    def make_variant():
        words = list(rng.choice(notices))
        for pos in rng.sample(range(10), rng.randrange(7)):
            words[pos] = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 4)))
        return rng.choice(["Please note ", " Please\tnote  "]) + " ".join(words)

    texts = {n: f"{random_text(30, n)}\n{make_variant()}" for n in range(count)}
    expected = list(reference_strip_templates(texts))
    assert {dropped for _, _, dropped in expected} == {0, 1}
    stripped_df = strip_template_lines(documents(spark, list(texts.items())))
    assert_rows_equal(stripped_df.select("row.doc_id", "text", "n_dropped"), expected)


def test_unrelated_lines_in_same_leaf_are_not_shuffled_per_token(spark, configure):
    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (n, f"{random_text(2, n % 50)} {random_text(400, f'line {n}')}")
        for n in range(1000)
    ]
    bytes_before = get_shuffle_write_bytes()
    assert_rows_equal(drop_template_lines(documents(spark, rows)), rows)
    assert (
        0
        < get_shuffle_write_bytes() - bytes_before
        < 3 * sum(len(text) for _, text in rows)
    )


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    result_df = drop_template_lines(odd_documents)
    assert result_df.dtypes == odd_documents.dtypes
    assert_rows_equal(result_df, odd_documents)
    assert drop_template_lines(no_documents).isEmpty()
