"""Aggregation over the co-ratings of a large matrix, without shuffling the co-ratings.

Spark hash-partitions the items into *groups* and processes each pair of groups in its own task. A
rating is shuffled once per group, in a compressed payload, instead of once per other item its user
rated. Long histories and popular items are spread over many tasks. No task sees all pairs of an
item, so operators that rank them use ``blocks`` instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alsoliked.operators.blocks import Cells, iter_cell_batches, coalesce_batches
from alsoliked.operators.groups import lookup_join
from alsoliked.workers import ship_package

# A task holds the ratings of two groups in memory and generates their co-ratings in batches.
RATINGS_PER_GROUP = 2_500_000
TERMS_PER_GROUP_PAIR = 50_000_000

# Above this many groups, it is cheaper to look up which ones a user has items in and skip the rest.
MAX_UNFILTERED_GROUPS = 16

_GROUP_PAIRS_PER_CORE = 3


class RatingGroup:
    """A group's ratings, with its sorted distinct item ``ids`` and each rating's index in them."""

    def __init__(self, ratings: pa.Table):
        self.users = ratings["user_id"]
        self.ids = pc.unique(ratings["item"]).sort()
        self.items = pc.index_in(ratings["item"], self.ids).to_numpy()
        values = ratings.drop_columns(["user_id", "item"])
        self.values = {name: values[name].to_numpy() for name in values.column_names}


def reduce_group_pairs(
    ratings: DataFrame,
    n_terms: float,
    reducer: Callable[[RatingGroup, RatingGroup], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``reducer`` to every pair of groups, including self-pairs, and return its rows.

    ``ratings`` has ``user_id``, ``item``, ``rating`` and any other numeric columns, with no nulls.
    """
    spark = ratings.sparkSession
    schema = schema.toNullable()
    ship_package(spark)
    arrow_schema = to_arrow_schema(schema)
    n_cores = spark.sparkContext.defaultParallelism
    n_group_pairs = max(
        n_terms / 2 / TERMS_PER_GROUP_PAIR, _GROUP_PAIRS_PER_CORE * n_cores
    )
    n_groups = max(
        int(math.sqrt(2 * n_group_pairs)),
        math.ceil(ratings.count() / RATINGS_PER_GROUP),
    )

    def replicate_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in filter(len, coalesce_batches(batches)):
            group = table["_group"][0].as_py()
            group_bitmasks = table["_met"].to_numpy()
            group_ratings = table.drop_columns(["_group", "_met", "_meets_own"])
            for other_group in range(n_groups):
                may_match = (
                    table["_meets_own"]
                    if other_group == group
                    else (group_bitmasks >> other_group % 64) & 1 == 1
                )
                selected = group_ratings.filter(may_match)
                low, high = sorted((group, other_group))
                routing_keys = np.int32(
                    [[high * (high + 1) // 2 + low], [np.sign(group - other_group)]]
                )
                if len(selected):
                    yield pa.record_batch(
                        [*routing_keys, [_serialize_ratings(selected)]],
                        ["meeting", "side", "parcel"],
                    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _deserialize_groups(batches)
        a, b = (sides.get(side, sides.get(0)) for side in (-1, 1))
        for columns in reducer(a, b) if a and b else ():
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    grouped = ratings.withColumn(
        "_group", F.expr(f"int(pmod(xxhash64(item), {n_groups}))")
    )
    bitmask_sql, self_pair_sql = "-1L", "true"
    if n_groups > MAX_UNFILTERED_GROUPS:
        bitmask_sql = "bit_or(shiftleft(1L, _group % 64)) OVER (PARTITION BY user_id)"
        self_pair_sql = "count(*) OVER (PARTITION BY user_id, _group) > 1"
    grouped = grouped.withColumn("_met", F.expr(bitmask_sql)).withColumn(
        "_meets_own", F.expr(self_pair_sql)
    )
    # Sort so that repeated item ids, item totals and ratings compress well.
    sorted_ratings = grouped.repartitionById(n_groups, "_group").sortWithinPartitions(
        "item", "rating"
    )
    serialized = sorted_ratings.mapInArrow(
        replicate_ratings, "meeting int, side int, parcel binary"
    )
    return serialized.repartitionById(math.comb(n_groups + 1, 2), "meeting").mapInArrow(
        reduce_partition, schema
    )


def co_rating_cells(
    a: RatingGroup,
    b: RatingGroup,
    mask_a: np.ndarray | bool = True,
    mask_b: np.ndarray | bool = True,
) -> Iterator[Cells]:
    """Join the ratings selected by the masks on user, with a's items as rows and b's as columns."""
    users = pc.unique(b.users)
    user_codes_a, user_codes_b = (
        pc.index_in(side.users, users).fill_null(-1).to_numpy() for side in (a, b)
    )
    indices_b = np.flatnonzero(np.broadcast_to(mask_b, len(user_codes_b)))
    indices_b = indices_b[np.argsort(user_codes_b[indices_b])]
    # Users missing from b have code -1, which selects the extra empty run at the end.
    sizes = np.bincount(user_codes_b[indices_b], minlength=len(users) + 1)
    starts = np.cumsum(sizes) - sizes
    indices_a = np.flatnonzero((sizes[user_codes_a] > 0) & mask_a)
    indices_a = indices_a[np.argsort(a.items[indices_a], kind="stable")]
    left = {f"{name}_a": values for name, values in a.values.items()}
    right = {f"{name}_b": values[indices_b] for name, values in b.values.items()}
    match_ranges = starts[user_codes_a[indices_a]], sizes[user_codes_a[indices_a]]
    return iter_cell_batches(
        a.items[indices_a], indices_a, *match_ranges, b.items[indices_b], left, right
    )


def _serialize_ratings(ratings: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    integer_columns = [
        field.name for field in ratings.schema if pa.types.is_integer(field.type)
    ]
    pq.write_table(
        ratings,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=integer_columns,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_groups(batches: Iterator[pa.RecordBatch]) -> dict[int, RatingGroup]:
    sides = {}
    for batch in batches:
        for side, payload in zip(
            batch["side"].to_pylist(), batch["parcel"], strict=True
        ):
            file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            sides.setdefault(side, []).append(file.read(use_threads=False))
    return {
        side: RatingGroup(pa.concat_tables(sides.pop(side)).combine_chunks())
        for side in list(sides)
    }
