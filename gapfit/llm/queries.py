"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfit.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    language_id,
    mixing,
    quality,
    substring_dedup,
    toxicity,
)
from gapfit.llm.training import in_fold

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the BPE tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join.near_duplicate_groups(load(spark, data_dir)).drop("row_key")


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds from training."""
    docs = load(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, load(spark, data_dir, "labels").where(~held_out)
    )
    return model.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of three folds from training."""
    docs = load(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = language_id.fit_language_model(docs.where(~held_out)).transform(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out the labels of one of five folds.

    Pages are matched to documents by the id that follows the language code in the URL.
    """
    docs = load(spark, data_dir)
    held_out = in_fold(0, 5)
    url_doc_id = F.regexp_extract("url", r"//[^/]+/[a-z]{2}/(\d+)", 1).try_cast("long")
    pages = load(spark, data_dir, "pages").withColumn("doc_id", url_doc_id)
    labels = load(spark, data_dir, "labels").where(~held_out)
    scored = quality.score_quality(docs, quality.page_metadata(docs, pages), labels)
    return scored.withColumn("held_out", held_out)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's edges (cosine similarity >= 0.95) and its connected component."""
    return embedding_dedup.near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and report what was removed."""
    return substring_dedup.remove_duplicate_spans(
        load(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a mix the size of the corpus."""
    mix_plan = mixing.plan_mix(
        load(spark, data_dir), mixing.round_robin_weights(*SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    encoded = bpe.encode(
        load(spark, data_dir), multilingual_tokenizer(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
