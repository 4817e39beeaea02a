"""Pipeline stages that turn a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All but the last preserve the input columns, regardless of their names. Null text is treated as
empty, text is never truncated, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tierhouse.llm.corpus import read_table
from tierhouse.llm.decontamination import drop_contaminated
from tierhouse.llm.line_templates import drop_template_lines
from tierhouse.llm.packing import chunk_documents, pack_chunks
from tierhouse.llm.simhash import drop_near_duplicates
from tierhouse.llm.tokenizing import Tokenizer
from tierhouse.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
LABEL_FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate that is true when ``doc_id`` is in the held-out test fold."""
    return (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity model on the documents, using only labels outside the held-out fold."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, based only on their text."""
    return train_toxicity_model(spark, docs, data_dir).drop_toxic(docs)


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop boilerplate lines and boilerplate-only documents. Duplicate rows get the same result."""
    return drop_template_lines(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, based only on their text."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates; return each chunk's position and token ID checksum."""
    tokenizer = Tokenizer.load(spark, TOKENIZER_FILE)
    chunks_df = chunk_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
