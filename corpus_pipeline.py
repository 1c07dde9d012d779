"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one, and all but the last preserve the schema.
Null and empty texts are equivalent, and are never flagged as toxic or as near duplicates. Identical
texts and duplicate rows are deduplicated to one row. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.llm.exact_dedup import drop_exact_duplicates
from alsoliked.llm.near_dedup import drop_near_duplicates
from alsoliked.llm.packing import assemble_sequences, split_documents, pack_sequences
from alsoliked.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_LENGTH,
    toxicity_model,
)
from alsoliked.llm.substring_dedup import drop_repeated_passages
from alsoliked.llm.tables import read_documents
from alsoliked.llm.tokenizing import resolve_tokenizer_path
from alsoliked.session import build_session
from alsoliked.sources.scratch import RollingTable


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model fit on corpus labels."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.5)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of texts linked by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 20-word spans, keeping all rows and recomputing ``n_chars``."""
    deduped_df = drop_repeated_passages(docs, window=20)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a training sequence."""
    chunks_df = split_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return pack_sequences(chunks_df, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    stage_results = RollingTable()
    for _, stage in STAGES:
        docs = stage_results.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence to a new folder."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), args.corpus)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
