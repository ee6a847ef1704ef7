"""From raw documents to token ids: filter, deduplicate twice, mix and encode.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most part of one stage. All stages except the last filter rows without changing their columns.
See the corresponding operators in :mod:`waymark.llm` for how edge cases are handled.

    spark-submit --py-files waymark.zip corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waymark.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from waymark.llm.tables import DOCUMENTS
from waymark.session import get_session
from waymark.sources import files
from waymark.sources.scratch import create_scratch_folder
from waymark.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical of its language."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash (Hamming distance <= 2) and keep the lowest id of each."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the recipe's token shares by source, language and topic; null is its own group."""
    n_tokens = bpe.load_tokenizer().count(col("text"))
    return mixing.mix_documents(docs, n_tokens, queries.training_recipe())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (empty for null text), with digests of the ids and decoded text."""
    return queries.encoded_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are written to ``out_dir``, which defaults to the shared scratch directory. If
    ``out_dir`` already contains completed stages, the run resumes after them.
    """
    out_dir = out_dir or create_scratch_folder(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        path = table_path(out_dir, name)
        files.write_once(
            spark, path, lambda dest: stage(spark, docs, sf_dir).write.parquet(dest)
        )
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="where the stages are stored; finished ones are reused"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    run(spark, args.data_dir, args.out_dir)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(table_path(args.out_dir, name)).count():,} rows"
        )


if __name__ == "__main__":
    main()
