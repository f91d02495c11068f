"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including extra columns. Empty input produces empty
output, texts are never truncated, and null ids sort last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gapfit.llm import bpe, jaccard_join, language_id, mixing, substring_dedup
from gapfit.llm.queries import SOURCE_WEIGHTS, load, multilingual_tokenizer
from gapfit.session import session_builder
from gapfit.sources.workspace import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents it cannot confidently classify.

    Texts that are null, empty or contain no letters are always dropped. If no row has a ``lang``
    label, only those are dropped. Duplicate rows are either all kept or all dropped.
    """
    return language_id.fit_language_model(docs).drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Texts with no words never match."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that also occur in a document with a smaller id.

    Documents that lose all their words are dropped. Null and empty texts are kept, and rows with
    the same id are not deduplicated against each other.
    """
    return substring_dedup.remove_duplicate_spans(docs, report=False)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving the corpus size.

    Upsampled documents keep their id. Null is treated as its own source, and texts with no words
    are dropped.
    """
    return mixing.mix_sources(docs, mixing.round_robin_weights(*SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and a checksum of the decoded text per row.

    Null text is encoded as an empty string.
    """
    return bpe.encode(docs, multilingual_tokenizer(), with_decoded=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    session = session_builder("corpus pipeline").getOrCreate()
    run(session, arguments.folder).write.parquet(arguments.output)
