"""Pipeline that converts raw documents into token shards for language model training.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Null and empty texts are treated as duplicates
of each other and contribute no tokens to source mixing. Rows with a null or duplicate id are
dropped during deduplication.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.mixing import mix_documents
from shelfcast.llm.queries import fit_toxicity, write_and_list_tokens
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tokenizer import TokenizerFile
from shelfcast.runtime.scratch import stored
from shelfcast.runtime.session import build_session
from shelfcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop all documents predicted to be toxic."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mix_documents(docs, TokenizerFile.read())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to the shared directory and return a listing of their contents."""
    return write_and_list_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards to the given output directory."""
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token shards")
    options = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or build_session("corpus-pipeline").getOrCreate()
    )
    manifest = write_and_list_tokens(
        _apply_stages(spark, options.tables, STAGES[:-1]), options.output
    )
    manifest.write.parquet(f"{options.output}/documents")


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main()
