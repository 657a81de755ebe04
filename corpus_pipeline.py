"""From raw documents to token ids: language filter, exact and near deduplication, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. All but the last filter rows
without modifying them. See the docstring of each stage's operator for edge case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.corpus import read_corpus_table, resolve_tokenizer_path
from courtflow.llm.decontamination import drop_contaminated
from courtflow.llm.exact_dedup import drop_exact_duplicates
from courtflow.llm.jaccard_join import drop_near_duplicates
from courtflow.llm.language_id import (
    filter_by_language_score,
    read_pieces,
    train_language_model,
)
from courtflow.llm.queries import FOREIGN_ODDS, MULTILINGUAL_PIECES, PIECE_MODEL
from courtflow.llm.sentence_pieces import encode_pieces
from courtflow.session import build_session
from courtflow.sources.scratch import IterationCheckpoint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts that are null, have no letters or score too low.

    A null ``lang`` does not exclude a row. If every label is null, no language is learned and all rows are dropped.
    """
    model = train_language_model(
        docs, read_pieces(resolve_tokenizer_path(MULTILINGUAL_PIECES))
    )
    return filter_by_language_score(docs, model, foreign_odds=FOREIGN_ODDS)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard, 5-word shingles). Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` for each row. Null or empty text yields no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_overlaps),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each output as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs, _ = checkpoint.advance(stage(spark, docs, sf_dir), rows=F.count("*"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new Parquet folder for the token ids"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with that many cores"
    )
    options = parser.parse_args()
    run(build_session(options.local_cores), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
