"""Queries that run each operator with production settings on the full tables of a corpus folder.

Large outputs such as token ids and rewritten texts are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.llm.bpe import BytePairCodec
from alsoliked.llm.class_lm import ClassModel
from alsoliked.llm.digests import ids_crc32, ids_sha256
from alsoliked.llm.documents import normalize_whitespace, select_id_and_text
from alsoliked.llm.exact_dedup import find_exact_duplicates
from alsoliked.llm.near_dedup import find_near_duplicates
from alsoliked.llm.packing import split_documents, pack_sequences
from alsoliked.llm.substring_dedup import find_repeated_passages
from alsoliked.llm.tables import read_documents, read_embeddings, read_labels
from alsoliked.llm.token_files import read_token_files, write_token_files
from alsoliked.llm.tokenizing import resolve_tokenizer_path
from alsoliked.llm.toxicity import ToxicityModel
from alsoliked.llm.vector_search import find_nearest_vectors
from alsoliked.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024

# Document ids are hashed into five folds, and each model holds one out from training.
_N_FOLDS = 5
_TOXICITY_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, and decode it again."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded = select_id_and_text(read_documents(spark, sf_dir)).withColumn(
        "ids", codec.encode("text")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    pieces = split_documents(
        read_documents(spark, sf_dir), tokenizer, SEQUENCE_LENGTH, END_ID
    )
    return pack_sequences(pieces.drop("token_ids"), SEQUENCE_LENGTH)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as ORC token files, read them back and return the rows with checksums."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, sf_dir),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    token_rows = read_token_files(spark, path)
    return token_rows.withColumn("ids_crc32", ids_crc32("token_ids")).drop("token_ids")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.8 on 4-word shingles) and flag the document to keep."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), shingle_size=4, threshold=0.8
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier in the corpus and summarize the remaining text."""
    return find_repeated_passages(read_documents(spark, sf_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalize_whitespace(F.col("text"))), 256).alias("kept_sha256"),
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each embedding whose id is divisible by 100."""
    vectors = read_embeddings(spark, sf_dir)
    return find_nearest_vectors(
        vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model trained on four of the five folds."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(_LANGUAGE_MODEL_TEST_FOLD)
    model = ClassModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, with the terms and examples that explain it."""
    return (
        toxicity_model(spark, sf_dir)
        .score(read_documents(spark, sf_dir))
        .select(
            "doc_id",
            _in_fold(_TOXICITY_TEST_FOLD).alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            "terms",
            "neighbors",
        )
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on four folds of the corpus labels, holding one out for testing."""
    labels = read_labels(spark, sf_dir).where(~_in_fold(_TOXICITY_TEST_FOLD))
    return ToxicityModel.fit(read_documents(spark, sf_dir), labels)


def _in_fold(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS).eqNullSafe(fold)
