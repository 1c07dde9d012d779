"""Read and write a tokenized corpus as ORC files sorted by document id.

The token ids in each stripe form one run-length encoded integer stream. Stripes can be read in
parallel, and a lookup by ``doc_id`` skips files, stripes and row groups using min/max statistics
and Bloom filters. The directory contains ``tokens``, with one file per document id range, and
``shards``, which stores each file's global token offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.llm.batches import Columns, map_partitions
from alsoliked.llm.documents import select_id_and_text
from alsoliked.llm.tokenizing import make_text_encoder
from alsoliked.sources import files

_DOCUMENT_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
_TOKENS_SCHEMA = f"{_DOCUMENT_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings for stripe size, data skipping and compression."""

    stripe_bytes: int = 16 << 20
    documents_per_index_entry: int = 1000
    bloom_false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer. Format 0.12 enables RLE v2."""
        return {
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1000,
            "orc.create.index": True,
            "orc.row.index.stride": self.documents_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positive_rate,
            "compression": self.compression,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    layout: OrcLayout | None = None,
) -> None:
    """Atomically write each document's token ids, followed by ``end_id``, to a new directory.

    Rows with the same document id are stored consecutively, ordered by text hash.
    """
    spark = docs.sparkSession
    encode = make_text_encoder(spark, tokenizer, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n_written = 0
        for batch in batches:
            ids = encode(batch["text"])
            yield batch["doc_id"], n_written + ids.offsets[
                :-1
            ], ids.lengths, ids.to_arrow()
            n_written += len(ids.values)

    # Sort before encoding, or the range partitioner's sampling pass would encode the texts twice.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    texts = (
        select_id_and_text(docs)
        .withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = map_partitions(texts, encode_shard, _DOCUMENT_SCHEMA)
    tokens = encoded.withColumn("shard", F.spark_partition_id())
    with files.appearing_at_once(spark, path) as staging:
        tokens.write.options(**(layout or OrcLayout()).options()).orc(
            f"{staging}/tokens"
        )
        sizes = (
            _read_tokens(spark, staging)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        sizes.select("shard", start.alias("start")).write.orc(f"{staging}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    return (
        _read_tokens(spark, path)
        .join(with_join_hint(shards, shards.count()), "shard")
        .selectExpr("doc_id", "start + offset AS start", "n_tokens", "token_ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
