"""Sparse matrix multiplication, the most expensive step of both training and scoring.

Training multiplies (item, user) by (user, item) and scoring multiplies (user, item) by (item,
neighbor). A naive join and aggregation would shuffle every term of the product as a separate row,
then shuffle the sums again to rank them. This module shuffles terms as *stripes* instead: one left
row with a bounded block of matching right rows packed into arrays (Lin and Dyer, "Data-Intensive
Text Processing with MapReduce", 2010). Stripes are partitioned by output row, so one task can
explode, sum and rank them with no further shuffle.

Skew is handled on both axes. A skewed join key is split into tiles that are distributed across
tasks, and a *heavy* output row, one with very many stripes, is aggregated map-side and then
shuffled by cell.

Stripes duplicate a block for every left row, so they are far larger in total than their tiles. A
large product therefore materializes its tiles and builds stripes for one *slice* of output rows at
a time. Stripes are not needed if the aggregation and ranking also have an array implementation: see
``blocks``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from alsoliked.joins import MAX_BROADCAST_ROWS, with_join_hint
from alsoliked.operators.blocks import BlockReducer, reduce_blocks
from alsoliked.operators.groups import group_sizes, lookup_join, union_all
from alsoliked.sources.scratch import materialize, materialize_parts

# Expected number of rows on each side of a tile, which is also the length of a stripe.
TILE_SIZE = 1024

# Stripe count above which an output row is treated as heavy (skewed).
HEAVY_ROW_SIZE = 5_000

# Skip heavy row detection below this term count; such products finish in seconds even if skewed.
MIN_TERMS_TO_ROUTE = 4_000_000

# Maximum number of heavy row keys to inline in an IN filter. Larger sets use a join.
MAX_NAMED_HEAVY_ROWS = 1_000

# Groups below this size are cheap to self-join even if they account for most of the terms.
MIN_DOMINANT_SIZE = 4_000

# Maximum number of large groups to handle separately. All others are self-joined in tiles.
_MAX_LARGE_GROUPS = 8

# Below this match rate (e.g. when few users are scored), drop unmatched rows before the shuffle.
_MAX_MATCHED_SHARE_TO_FILTER = 0.5

# Terms per task: the minimum that justifies a task, and the limits for in-memory sums and packing.
MIN_TERMS_PER_TASK = 100_000
SUMMED_TERMS_PER_TASK = 2_000_000
PACKED_TERMS_PER_TASK = 10_000_000

# Input rows per sort-merge join task, regardless of how many of them match.
JOINED_ROWS_PER_TASK = 2_000_000

# Number of terms held in shuffle files at the same time, at 5 to 15 bytes each.
TERMS_PER_SLICE = 300_000_000

# Term count above which block reduction justifies the cost of starting Python workers.
MIN_TERMS_FOR_BLOCKS = 5_000_000

# Maximum right-side entries a block holds in memory. It holds fewer when its rows share tiles.
TERMS_PER_BLOCK = 12_000_000

# Number of stripe slices that one block slice replaces for the same disk usage.
_BLOCK_SAVING = 4

# Maximum number of heavy rows that block reduction can skip. Above this, fall back to stripes.
_MAX_SKIPPED_ROWS = 100_000

# Every slice scans all tiles, so cap the slice count and let the slices grow instead.
_MAX_SLICES = 50

# Above this task count, scheduling overhead outweighs the cost of spilling in larger tasks.
_MAX_TASKS = 500_000

_LEFT_ROWS = "left_rows"

Reducer = Callable[[DataFrame], DataFrame]


def spread_tiles(tiles: DataFrame) -> DataFrame:
    """Explode join ``tiles`` into one stripe per left row. Stripes are returned unchanged."""
    if _LEFT_ROWS not in tiles.columns:
        return tiles
    return tiles.select(F.inline(_LEFT_ROWS), *tiles.drop(_LEFT_ROWS).columns)


@dataclass(frozen=True)
class Stripes:
    """Rows with index-aligned array columns, and an estimate of their total term count.

    ``tiles`` is a compact form that stores each block once, and ``spread`` expands it into
    ``rows``. The rows also include the ``loose`` stripes, which are not derived from a tile.
    """

    rows: DataFrame
    n_terms: float
    tiles: DataFrame | None = None
    spread: Reducer = spread_tiles
    loose: tuple[DataFrame, ...] = ()

    @property
    def n_slices(self) -> int:
        """The number of slices to use when the stripes can be shuffled in sequential batches."""
        return min(math.ceil(self.n_terms / TERMS_PER_SLICE), _MAX_SLICES)

    def rereadable(self) -> DataFrame:
        """Return the rows, rebuilt from materialized tiles if tiles are available."""
        return self.rows if self.tiles is None else self.spread(materialize(self.tiles))

    def drop(self, column: str) -> "Stripes":
        """Return the stripes without the given column."""
        return self._then(lambda rows: rows.drop(column))

    def union(self, other: "Stripes") -> "Stripes":
        """Union two sets of stripes by column name, filling missing columns with nulls."""
        combined = self._then(
            lambda rows: rows.unionByName(other.rows, allowMissingColumns=True)
        )
        return replace(
            combined,
            n_terms=self.n_terms + other.n_terms,
            loose=(*self.loose, other.rows),
        )

    def _then(self, func: Reducer) -> "Stripes":
        return replace(
            self, rows=func(self.rows), spread=lambda tiles: func(self.spread(tiles))
        )


@dataclass(frozen=True)
class SizedGroups:
    """Materialized rows annotated with their group's ``_size``, plus self-join cost statistics.

    ``dominant_key`` identifies the large group, if any, that accounts for most of ``n_terms``.
    ``any_flagged`` is true if any row satisfies the ``flag`` predicate.
    """

    rows: DataFrame
    key: str
    n_terms: float
    largest_size: int
    dominant_key: int | str | None
    any_flagged: bool

    @classmethod
    def store(cls, df: DataFrame, key: str, flag: str = "false") -> "SizedGroups":
        """Compute group sizes and materialize the rows, which must not contain nulls."""
        rows = materialize(lookup_join(df, group_sizes(df, key, "_size"), key, "left"))
        n_terms, max_size, largest_key, any_flagged = rows.selectExpr(
            "zeroifnull(sum(double(_size)))",
            "zeroifnull(max(_size))",
            f"max_by({key}, _size)",
            f"count_if({flag}) > 0",
        ).first()
        is_dominant = (
            max_size >= MIN_DOMINANT_SIZE and 2 * max_size * max_size > n_terms
        )
        return cls(
            rows,
            key,
            n_terms,
            max_size,
            largest_key if is_dominant else None,
            any_flagged,
        )

    def large_keys(self) -> list:
        """Return the keys of the top large groups that each have more terms than the remainder."""
        if self.largest_size < MIN_DOMINANT_SIZE:
            return []
        large_df = self.rows.where(f"_size >= {MIN_DOMINANT_SIZE}").select(
            self.key, "_size"
        )
        groups = (
            large_df.distinct()
            .orderBy(F.desc("_size"), self.key)
            .take(_MAX_LARGE_GROUPS)
        )
        while groups and groups[-1][1] ** 2 <= self.n_terms - sum(
            size**2 for _, size in groups
        ):
            groups.pop()
        return [key for key, _ in groups]

    @property
    def members(self) -> DataFrame:
        """The input rows, without the ``_size`` column."""
        return self.rows.drop("_size")

    def partner_counts(self, column: str) -> DataFrame:
        """Count the other rows that share a group with each ``column`` value, as ``n_partners``."""
        return self.rows.groupBy(column).agg(F.expr("sum(_size - 1) AS n_partners"))


def build_stripes(
    left: DataFrame, right: DataFrame, on: str, left_id: str, right_id: str
) -> Stripes:
    """Join ``left`` and ``right`` many-to-many, with the right columns packed into arrays.

    ``left_id`` and ``right_id`` identify rows within a join key. The inputs must share no column
    except ``on`` and contain no arrays, and ``right`` must contain no nulls. Triggers a Spark
    action to count both sides.
    """
    sides = left.selectExpr(on, "1 AS _left", "0 AS _right").union(
        right.selectExpr(on, "0", "1")
    )
    sizes = sides.groupBy(on).sum("_left", "_right").toDF(on, "_left", "_right")
    is_skewed = f"greatest(_left, _right) > {TILE_SIZE}"
    n_terms, n_rows, n_skewed_keys, *match_stats = sizes.selectExpr(
        "zeroifnull(sum(double(_left) * _right))",
        "zeroifnull(sum(_left + _right))",
        f"count_if({is_skewed})",
        "count_if(_left > 0)",
        "coalesce(try_divide(sum(if(_left > 0, _right, 0)), sum(_right)), 1)",
        "count_if(_right > 0)",
        "coalesce(try_divide(sum(if(_right > 0, _left, 0)), sum(_left)), 1)",
    ).first()

    def prefilter(
        side: DataFrame, other: DataFrame, n_other_keys: int, match_rate: float
    ) -> DataFrame:
        if (
            match_rate >= _MAX_MATCHED_SHARE_TO_FILTER
            or n_other_keys > MAX_BROADCAST_ROWS
        ):
            return side
        keys = F.broadcast(other.select(on).distinct())
        return side.join(keys, on, "left_semi").select(*side.columns)

    right, left = prefilter(right, left, *match_stats[:2]), prefilter(
        left, right, *match_stats[2:]
    )

    array_cols = [right_id, *right.drop(on, right_id).columns]
    sides = (left, right, [on])
    if n_skewed_keys:
        skewed_keys = with_join_hint(materialize(sizes.where(is_skewed)), n_skewed_keys)
        sides_with_sizes = (
            lookup_join(side, skewed_keys, on, "left") for side in (left, right)
        )
        sides = _assign_tiles(*sides_with_sizes, on, left_id, right_id)
    return _packed_join(*sides, left.columns, array_cols, n_terms, n_rows)


def self_stripes(groups: SizedGroups, row_id: str, ascending: bool = False) -> Stripes:
    """Self-join groups into sides a and b, like ``build_stripes`` but without recounting rows.

    Both sides of a tile are packed in a single shuffle, with no Spark join. With ``ascending``,
    each row is paired only with rows that have a greater ``row_id``.
    """
    key = groups.key
    columns = [row_id, *groups.members.drop(groups.key, row_id).columns]
    n_blocks = f"ceil(_size / {TILE_SIZE})"
    # A tile pairs a block with the block at a given offset after it, or with itself at offset 0.
    offset = F.expr(f"explode(sequence(1 - {n_blocks}, {n_blocks} - 1))")
    replicated = groups.rows.withColumn("_step", offset).selectExpr(
        key,
        *columns,
        "_step >= 0 AS _is_a",
        f"pmod(hash({row_id}) + least(_step, 0), {n_blocks}) AS _block",
        "abs(_step) AS _distance",
    )

    def collect_expr(name: str, side: str) -> str:
        if not ascending:
            return f"collect_list(if({side}, {name}, NULL))"
        return f"sort_array(collect_list(if({side}, struct({row_id} AS _id, {name}), NULL))).{name}"

    aggs = {f"{name}_a": collect_expr(name, "_is_a") for name in columns}
    for name in columns:
        aggs[f"{name}_b"] = (
            f"if(_distance = 0, {aggs[f'{name}_a']}, {collect_expr(name, 'NOT _is_a')})"
        )
    right_template = "{0}"
    if ascending:
        a_indices = f"array_compact(transform({collect_expr('_is_a', 'true')}, (a, i) -> if(a, i, NULL)))"
        aggs["_n_lower"] = (
            f"transform({a_indices}, (i, n) -> if(_distance = 0, n + 1, i - n))"
        )
        right_template = "slice({0}, get(_n_lower, _position) + 1, size({0}))"

    tile_keys = [key, "_block", "_distance"]
    n_tasks = _task_count(
        replicated.sparkSession, groups.n_terms, PACKED_TERMS_PER_TASK
    )
    tiles = (
        replicated.repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .agg(*(F.expr(expression).alias(name) for name, expression in aggs.items()))
    )

    def explode_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.selectExpr(
            "*", f"posexplode({row_id}_a) AS (_position, _id)"
        ).selectExpr(
            key,
            f"_id AS {row_id}_a",
            *(f"get({name}_a, _position) AS {name}_a" for name in columns[1:]),
            *(f"{right_template.format(f'{name}_b')} AS {name}_b" for name in columns),
        )

    if ascending:
        return Stripes(explode_tiles(tiles), groups.n_terms / 2, tiles, explode_tiles)
    left_rows = F.arrays_zip(*(f"{name}_a" for name in columns)).alias(_LEFT_ROWS)
    zipped_tiles = tiles.select(key, left_rows, *(f"{name}_b" for name in columns))
    return Stripes(explode_tiles(tiles), groups.n_terms, zipped_tiles)


def estimate_stripe_load(
    left: DataFrame, right: DataFrame, on: str, row: str
) -> DataFrame:
    """Estimate a join's stripe load by repeating each left ``row`` once per full matching block."""
    large_groups = group_sizes(right, on, "_size").where(f"_size >= {TILE_SIZE}")
    repeat_expr = f"explode(array_repeat({row}, int(_size div {TILE_SIZE}))) AS {row}"
    return lookup_join(left, materialize(large_groups), on).selectExpr(repeat_expr)


def add_side_suffix(rows: DataFrame, key: str, side: str) -> DataFrame:
    """Append ``_<side>`` to the name of every column except the join key."""
    return rows.toDF(
        *(name if name == key else f"{name}_{side}" for name in rows.columns)
    )


def explode_stripes(df: DataFrame) -> DataFrame:
    """Explode stripes into one row per term."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    first_col, *other_cols = array_cols
    scalar_cols = [name for name in df.columns if name not in array_cols]
    terms = df.selectExpr(
        *scalar_cols,
        *other_cols,
        f"posexplode({first_col}) AS (_position, {first_col})",
    )
    elements = (f"get({name}, _position) AS {name}" for name in other_cols)
    return terms.selectExpr(*scalar_cols, first_col, *elements)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner join many-to-many, splitting skewed keys across tasks even if both sides are large."""
    return explode_stripes(build_stripes(left, right, on, left_id, right_id).rows)


def reduce_rows(
    stripes: Stripes,
    row: str,
    load_estimate: DataFrame,
    reducer: Reducer,
    keeps_little: bool = False,
    in_blocks: BlockReducer | None = None,
) -> DataFrame:
    """Apply ``reducer`` to the terms of the stripes.

    The reducer may use any grouping or ranking that treats each value of ``row`` independently.
    ``load_estimate`` is a cheap DataFrame with about one entry per stripe. It is used only to
    detect heavy rows and never affects the result.

    Set ``keeps_little`` if the reducer's output is small. A large product is then computed eagerly,
    slice by slice, and materialized. ``in_blocks`` is an equivalent block implementation of such a
    reducer, used for the non-heavy rows of a large product.
    """
    spark = load_estimate.sparkSession
    n_slices = max(stripes.n_slices, 1) if keeps_little else 1
    n_tasks = _task_count(spark, stripes.n_terms / n_slices, SUMMED_TERMS_PER_TASK)
    check_skew = stripes.n_terms > MIN_TERMS_TO_ROUTE
    heavy_keys, split_by_skew = (
        _find_heavy_rows(load_estimate, row) if check_skew else ([], None)
    )

    def repartition_and_reduce(rows: DataFrame) -> DataFrame:
        return reducer(
            explode_stripes(rows.repartition(n_tasks, row).sortWithinPartitions(row))
        )

    def reduce_stripe_slices() -> Iterator[DataFrame]:
        light_df = stripes.rereadable()
        if split_by_skew is not None:
            light_df, heavy_df = split_by_skew(light_df)
            yield reducer(explode_stripes(heavy_df))
        # Repartitioning uses a different hash function, so every slice spans all tasks.
        for slice_id in range(n_slices):
            yield repartition_and_reduce(
                light_df.where(f"pmod(xxhash64({row}), {n_slices}) = {slice_id}")
            )

    def reduce_block_slices() -> Iterator[DataFrame]:
        tiles = materialize(stripes.tiles)
        rows = stripes.spread(tiles)
        if split_by_skew is not None:
            yield reducer(explode_stripes(split_by_skew(rows)[1]))
        arrays = union_all(
            _as_arrays(df, row, in_blocks) for df in (tiles, *stripes.loose)
        )
        schema = reducer(explode_stripes(rows)).schema
        n_batches = math.ceil(n_slices / _BLOCK_SAVING)
        batch_size = _task_count(spark, stripes.n_terms / n_batches, TERMS_PER_BLOCK)
        for batch_id in range(n_batches):
            block_ids = range(batch_id * batch_size, (batch_id + 1) * batch_size)
            yield reduce_blocks(
                arrays,
                row,
                in_blocks,
                schema,
                n_batches * batch_size,
                block_ids,
                heavy_keys,
            )

    if (
        in_blocks
        and should_reduce_in_blocks(stripes.n_terms)
        and len(heavy_keys) <= _MAX_SKIPPED_ROWS
    ):
        return materialize_parts(spark, reduce_block_slices)
    if n_slices > 1:
        return materialize_parts(spark, reduce_stripe_slices)
    if split_by_skew is None:
        return repartition_and_reduce(stripes.rows)
    light_df, heavy_df = split_by_skew(stripes.rows)
    return repartition_and_reduce(light_df).unionByName(
        reducer(explode_stripes(heavy_df))
    )


def should_reduce_in_blocks(n_terms: float) -> bool:
    """Return whether a product is large enough to be reduced in blocks."""
    return n_terms > MIN_TERMS_FOR_BLOCKS


def _as_arrays(df: DataFrame, row: str, reducer: BlockReducer) -> DataFrame:
    """Convert tiles or stripes to one array per reducer input column, zero-filling missing ones."""
    is_tile = _LEFT_ROWS in df.columns
    available_cols = spread_tiles(df).columns

    def array_exprs(id_col: str, value_cols: list[str], template: str) -> Iterator[str]:
        yield f"{template.format(id_col)} AS {id_col}"
        zeros = f"array_repeat(0, size({template.format(id_col)}))"
        for name in value_cols:
            values = template.format(name) if name in available_cols else zeros
            yield f"cast({values} AS array<double>) AS {name}"

    left_exprs = array_exprs(
        row, reducer.left, f"{_LEFT_ROWS}.{{}}" if is_tile else "array({})"
    )
    return df.selectExpr(*left_exprs, *array_exprs(reducer.column, reducer.right, "{}"))


def _find_heavy_rows(
    load_estimate: DataFrame, row: str
) -> tuple[list, Callable | None]:
    """Return a capped list of heavy keys and, if any exist, a light/heavy split function."""
    sizes = group_sizes(load_estimate, row, "_size")
    heavy_keys_df = sizes.where(
        f"_size > {HEAVY_ROW_SIZE} AND {row} IS NOT NULL"
    ).select(row)
    heavy_keys = [key for (key,) in heavy_keys_df.take(_MAX_SKIPPED_ROWS + 1)]
    if not heavy_keys:
        return heavy_keys, None
    if len(heavy_keys) <= MAX_NAMED_HEAVY_ROWS:
        is_heavy = F.col(row).isin(heavy_keys)
        return heavy_keys, lambda rows: [rows.where(~is_heavy), rows.where(is_heavy)]
    lookup_df = materialize(heavy_keys_df)
    lookup_df = with_join_hint(lookup_df, lookup_df.count())
    return heavy_keys, lambda rows: [
        lookup_join(rows, lookup_df, row, how) for how in ("anti", "semi")
    ]


def _assign_tiles(
    left: DataFrame, right: DataFrame, on: str, left_id: str, right_id: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the join: hash each row to a block and replicate it once per block of the other side.

    ``_left`` and ``_right`` hold the group sizes of both sides and may be null for small groups.
    Returns the two sides and the tile key columns.
    """

    def salt_rows(
        rows: DataFrame, row_id: str, own_col: str, other_col: str
    ) -> DataFrame:
        n_own, n_other = (
            f"greatest(ceil({size} / {TILE_SIZE}), 1)" for size in (own_col, other_col)
        )
        return rows.selectExpr(
            "*",
            f"pmod(xxhash64({row_id}), {n_own}) AS {own_col}_block",
            f"explode(sequence(0, {n_other} - 1)) AS {other_col}_block",
        )

    return (
        salt_rows(left, left_id, "_left", "_right"),
        salt_rows(right, right_id, "_right", "_left"),
        [on, "_left_block", "_right_block"],
    )


def _packed_join(
    left: DataFrame,
    right: DataFrame,
    tile_keys: list[str],
    plain: list[str],
    array_cols: list[str],
    n_terms: float,
    n_rows: int,
) -> Stripes:
    """Join each left row's ``plain`` columns to the right ``array_cols`` collected for its tile."""
    n_tasks = _task_count(left.sparkSession, n_terms, PACKED_TERMS_PER_TASK)
    n_tasks = max(n_tasks, math.ceil(n_rows / JOINED_ROWS_PER_TASK))
    # One array per column allows column pruning. The arrays stay aligned because no value is null.
    aggs = (F.expr(f"collect_list({name}) AS {name}") for name in array_cols)
    # If Spark inferred one block per tile, it would estimate the term count as the input row count
    # and might broadcast the terms. The redundant grouping key makes it use runtime statistics.
    right_blocks = (
        right.repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys, F.hash(*tile_keys))
        .agg(*aggs)
    )
    joined = left.repartition(n_tasks, *tile_keys).join(
        right_blocks.hint("merge"), tile_keys
    )
    left_rows = F.collect_list(F.struct(*plain)).alias(_LEFT_ROWS)
    left_blocks = (
        left.repartition(n_tasks, *tile_keys).groupBy(*tile_keys).agg(left_rows)
    )
    tiles = left_blocks.join(right_blocks.hint("merge"), tile_keys).select(
        _LEFT_ROWS, *array_cols
    )
    return Stripes(joined.selectExpr(*plain, *array_cols), n_terms, tiles)


def _task_count(spark: SparkSession, n_terms: float, terms_per_task: int) -> int:
    """Choose a task count from the output term count; AQE would use the much smaller input size."""
    n_cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = n_cores * math.ceil(n_terms / terms_per_task / n_cores)
    return max(
        min(full_wave_tasks, math.ceil(n_terms / MIN_TERMS_PER_TASK), _MAX_TASKS), 2
    )
