"""Predefined jobs over a directory of corpus tables: documents, labels, benchmark and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    struct,
    transform,
)

from tierhouse.llm import stages, warc
from tierhouse.llm.corpus import read_table, read_texts
from tierhouse.llm.decontamination import flag_contaminated
from tierhouse.llm.exact_dedup import ascii_lower, group_exact_duplicates
from tierhouse.llm.html_text import extract_main_text
from tierhouse.llm.line_templates import strip_template_lines
from tierhouse.llm.personal_data import find_personal_data
from tierhouse.llm.simhash import group_near_duplicates
from tierhouse.llm.token_totals import (
    TokenTotals,
    count_tokens,
    inserted,
    build_update_deltas,
)
from tierhouse.llm.tokenizing import Tokenizer
from tierhouse.llm.toxicity.scoring import THRESHOLD
from tierhouse.sources.scratch import new_scratch_folder
from tierhouse.sources.stored import StoredTable

BASE_PII_KINDS = ("email", "ip", "card", "phone")
COUNTED_TOKENIZERS = (stages.TOKENIZER_FILE, "byte_bpe_50k.tiktoken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, without exposing the matched values.

    Email addresses, IP addresses, card numbers and phone numbers are also counted, and their spans
    are hashed for comparison between runs.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    documents = read_texts(spark, data_dir, "documents")
    return find_personal_data(documents, output="found").select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    documents = read_texts(spark, data_dir, "documents")
    model = stages.train_toxicity_model(spark, documents, data_dir)
    scored = documents.select(
        "doc_id", stages.is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains verbatim or paraphrased."""
    documents = read_texts(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, deduplicating payloads, and list the archived records."""
    archive_dir = output_dir or new_scratch_folder(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    payload_summary = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    pages = warc.read_pages(spark, archive_dir, content=payload_summary)
    return pages.select("page_id", "content.*", "record_type", "refers_to")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into as few training sequences as possible."""
    return stages.pack_sequences(
        spark, read_texts(spark, data_dir, "documents"), data_dir
    )


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: int = 0,
    withdrawn_dir: str | None = None,
    tokenizer_files: Sequence[str] = COUNTED_TOKENIZERS,
) -> DataFrame:
    """Add a batch of documents to the token totals by source, language and tokenizer.

    Documents in ``withdrawn_dir`` (deleted documents and previous versions of updated ones) are
    subtracted in the same batch. Replaying an already committed batch is a no-op.
    """
    tokenizers = [Tokenizer.load(spark, name) for name in tokenizer_files]

    def count_document_tokens(input_dir: str) -> DataFrame:
        return count_tokens(read_texts(spark, input_dir, "documents"), tokenizers)

    added_counts = count_document_tokens(data_dir)
    totals = TokenTotals(
        StoredTable(spark, output_dir or new_scratch_folder(spark, "token-totals"))
    )
    deltas = (
        build_update_deltas(count_document_tokens(withdrawn_dir), added_counts)
        if withdrawn_dir
        else inserted(added_counts)
    )
    totals.commit(deltas, batch_id)
    return totals.read()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    documents = read_texts(spark, data_dir, "documents")
    groups = group_exact_duplicates(documents, normalise=ascii_lower, keep="largest")
    return groups.select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_texts(spark, data_dir, "documents"))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("key.doc_id", fingerprint, "component_id")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    stripped = strip_template_lines(read_texts(spark, data_dir, "documents"))
    return stripped.select("row.doc_id", "text", "n_lines", "n_dropped")
