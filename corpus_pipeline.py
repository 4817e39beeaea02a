"""Five-stage pipeline that cleans a raw corpus and packs it into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage's output is written to Parquet and read back as the input to the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm import stages
from tierhouse.llm.corpus import read_texts
from tierhouse.session import build_session
from tierhouse.sources.scratch import pinned
from tierhouse.sources.stored import StoredTable

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("line_dedup", stages.remove_boilerplate),
    ("simhash_near_dedup", stages.remove_near_copies),
    ("decontamination", stages.remove_benchmark_leaks),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the packing plan.

    If ``output_dir`` is set, each stage's output is saved there and an interrupted run resumes
    after the last completed stage. Otherwise, outputs last only until the application exits.
    """
    docs_df = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output_dir is None:
            docs_df = pinned(stage(spark, docs_df, sf_dir))
            continue
        stage_table = StoredTable(spark, f"{output_dir}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs_df, sf_dir))
        docs_df = stage_table.read()
    return docs_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus_dir", help="holds the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="gets a table for each stage")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir, options.output_dir).show()
