"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_path
from courtflow.llm.decontamination import flag_contaminated
from courtflow.llm.exact_dedup import find_exact_duplicates
from courtflow.llm.jaccard_join import cluster_near_duplicates
from courtflow.llm.language_id import read_pieces, train_language_model
from courtflow.llm.licenses import scan_licenses
from courtflow.llm.lm_scoring import train_maxent
from courtflow.llm.quality import score_quality, train_quality_classifier
from courtflow.llm.sentence_pieces import encode_pieces
from courtflow.llm.sharding import assign_shards, shard_for_key
from courtflow.llm.token_store import write_token_store
from courtflow.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
# Prior odds that a document is not in any of the labelled languages.
FOREIGN_ODDS = 0.001
END_ID = 2
SHARDS = 16

# DuckDB equivalent of :func:`exact_dedup`.
EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and whether the document is kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(_to_comma_separated(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (``held_out``) from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_language_model(
        docs.filter(~held_out), read_pieces(resolve_tokenizer_path(MULTILINGUAL_PIECES))
    )
    predictions = docs.select(
        "doc_id", model.predict(F.col("text"), FOREIGN_ODDS).alias("predicted")
    )
    return predictions.select("doc_id", held_out.alias("held_out"), "predicted.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out the labels of one of five folds.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    classifier = train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(
        docs, classifier, host=F.col("source"), path=F.col("lang")
    ).withColumn("held_out", held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resharding to 17."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back by key, and return their offsets, lengths and checksums."""
    path = new_scratch_path(spark, "token-store")
    store = write_token_store(
        _read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        END_ID,
    )
    return store.read(store.keys(), raw=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maxent models, holding out one of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_maxent(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _to_comma_separated(numbers: Column) -> Column:
    """Join numbers with commas. ``to_json`` writes to one buffer, whereas a cast allocates a string per element."""
    return F.btrim(F.to_json(numbers), F.lit("[]"))
