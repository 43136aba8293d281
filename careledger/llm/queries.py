"""Ready-made queries on a corpus folder. Any files they write go to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.llm import byte_bpe
from careledger.llm.decontamination import flag_contamination
from careledger.llm.examples import held_out
from careledger.llm.quality import train_quality_model
from careledger.llm.simhash import find_near_duplicates
from careledger.llm.tables import read_corpus_table, read_training_labels
from careledger.llm.token_counts import count_section_tokens
from careledger.llm.token_files import read_documents, write_token_files
from careledger.llm.toxicity import calibrate, train_dictionaries
from careledger.llm.vocabularies import RankedBytes, WordEncoder, resolve_tokenizer_path
from careledger.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from careledger.sources.scratch import new_scratch_path, staged

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
GOOD_QUALITY_THRESHOLD = 1


def stored_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = WordEncoder(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        encoder,
        end_id=EOS_TOKEN_ID,
    )
    stored_docs = read_documents(spark, output_dir, as_bytes=True)
    return stored_docs.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document line. A token that spans a line break is assigned to the line it overlaps most."""
    vocabulary = RankedBytes.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return count_section_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), radius=2, shingle_words=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of meeting the quality threshold, and keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_training_labels(spark, data_dir))
    return model.score(docs, GOOD_QUALITY_THRESHOLD).withColumn("held_out", held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and best-matching item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with SHA-256 digests of the token ids and decoded bytes."""
    vocabulary = RankedBytes.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    token_id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces()))
    ]
    return byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.concat_pieces("token_ids", token_id_bytes, spark), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("token_ids", vocabulary, spark), 256).alias(
            "decoded_sha256"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    features = staged(train_dictionaries(docs, labels).measure(docs))
    scored = calibrate(features, labels).score(features)
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=held_out(), score="score", predicted=F.col("toxic").cast("int")
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read the records back and resolve each revisit to its original response."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    page_id = F.try_element_at("headers", F.lit(PAGE_ID_FIELD.lower())).cast("long")
    page_cols = alias_columns(
        page_id=page_id, payload_bytes=F.length("payload").cast("long")
    )
    records = read_warc(spark, output_dir).select(
        "record_id", "record_type", "refers_to", "payload_digest", *page_cols
    )
    return resolve_revisits(staged(records), "page_id", "payload_bytes").selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


# DuckDB SQL equivalent of ``archived_pages``. Every five hex digits of the digest map to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + i // 4 * 5, 5))::INTEGER >> (15 - i % 4 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id < response, 'revisit', 'response') AS record_type,
    if(page_id < response, response, NULL) AS refers_to
FROM captures
"""
