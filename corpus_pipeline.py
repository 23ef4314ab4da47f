"""Convert raw documents into a tokenized training mix in five stages.

Each stage consumes the full output of the previous one. All but the last preserve the schema of
`documents`, including any extra columns. The first stage drops null and empty texts, and the third
deduplicates rows with the same id and text. Null ids and sources are passed through. An empty
input produces an empty result.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tierflow.llm.bpe import Tokenizer, encode_documents
from tierflow.llm.line_dedup import without_repeated_lines
from tierflow.llm.mixing import plan_mix, rising_weights
from tierflow.llm.near_dedup import without_near_duplicates
from tierflow.llm.quality import keep_good_documents
from tierflow.llm.stages import run_stages
from tierflow.runtime.scratch import Workspace
from tierflow.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document containing it and recompute `n_chars`."""
    deduped_df = without_repeated_lines(docs)
    column_updates = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return deduped_df.withColumns(column_updates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights 1, 2, 3, 1, ..., then shuffle them."""
    return plan_mix(docs, rising_weights).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix, returning `doc_id`, `n_tokens` and `ids`."""
    return encode_documents(docs, Tokenizer.load())


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, checkpointing each stage's output as Parquet.

    Outputs are written to `target` if given, otherwise to scratch space that lasts for the session.
    Rerunning with the same target skips the completed stages.
    """
    return run_stages(
        spark, PIPELINE_STAGES, sf_dir, target or Workspace(spark).folder("corpus")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line: `spark-submit corpus_pipeline.py SOURCE TARGET`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument(
        "target", help="a new folder, or that of a stopped run to go on with"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierflow").setLevel(logging.INFO)
    run(build_session("tierflow corpus"), args.source, args.target)


if __name__ == "__main__":
    main()
