"""Filter raw documents by quality and toxicity, then deduplicate, decontaminate and tokenize them.

Each stage takes a session, the previous stage's output and the corpus directory. The directory provides the benchmark
and the labelled documents used to train the two classifiers. Every stage except the last returns a subset of its input
rows unchanged, including any extra columns.

Null text is scored and encoded as an empty string, and each row is evaluated on its own text regardless of its ID.
Duplicate rows pass the filters together and are collapsed during near-deduplication. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import byte_bpe
from careledger.llm.decontamination import drop_contaminated
from careledger.llm.quality import train_quality_model
from careledger.llm.queries import BYTE_VOCABULARY, GOOD_QUALITY_THRESHOLD
from careledger.llm.simhash import drop_near_duplicates
from careledger.llm.tables import read_corpus_table, read_training_labels
from careledger.llm.toxicity import calibrate, drop_toxic, train_dictionaries
from careledger.llm.vocabularies import RankedBytes, resolve_tokenizer_path
from careledger.session import build_session
from careledger.sources.scratch import staged


def keep_good_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that are more likely to be rated poor than good."""
    model = train_quality_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return model.select(docs_df, GOOD_QUALITY_THRESHOLD)


def keep_harmless(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with a toxicity score of 0.7 or more."""
    examples_df = read_corpus_table(spark, sf_dir, "documents")
    labels_df = read_training_labels(spark, sf_dir)
    dictionaries = train_dictionaries(examples_df, labels_df)
    return drop_toxic(
        docs_df, dictionaries, calibrate(dictionaries.measure(examples_df), labels_df)
    )


def keep_distinct(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster, linking three-word shingle SimHashes within Hamming distance 2."""
    return drop_near_duplicates(docs_df, radius=2, shingle_words=3)


def keep_uncontaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs_df, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, plus the SHA-256 of the decoded text for validation."""
    vocabulary = RankedBytes.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.encode(docs_df, vocabulary).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "decoded_sha256": F.sha2(
                byte_bpe.decode("token_ids", vocabulary, spark), 256
            ),
        }
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_harmless),
    ("simhash_near_dedup", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result goes through Parquet under ``spark.checkpoint.dir``."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = staged(stage(spark, docs_df, sf_dir))
    return docs_df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
