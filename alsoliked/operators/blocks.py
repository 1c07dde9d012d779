"""Top-N cells of a large sparse matrix product, computed one block of output rows per task.

The stripes approach copies the right-side entries for every output row. Here Spark hash-partitions
the output rows into blocks and shuffles each tile to a block only once, in compressed payloads
(*parcels*) of many tiles. Each task generates, sums and ranks its product terms with numpy, a few
rows at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alsoliked.functions.numeric import RANKING_SCALE
from alsoliked.functions.runs import run_start_mask, concat_ranges, find_runs
from alsoliked.workers import ship_package

# Batch sizes: bytes of tiles partitioned at a time, and product terms summed at a time.
TARGET_TABLE_BYTES = 32 << 20
TERMS_PER_BATCH = 1 << 16

# Marks the first entry of each tile in a payload.
_TILE_START_COLUMN = "_opens"

# Delta-encoded column that replaces the integer ids on a payload's right side.
_DELTA_COLUMN = "_gaps"


class Cells:
    """Product terms for a batch of complete output rows, grouped by ``row`` and then ``column``.

    Rows and columns are integer indices in id order. ``left`` and ``right`` hold the values of
    each side, and ``left_indices`` and ``right_indices`` give each term's index into them.
    """

    def __init__(
        self, rows, columns, left: dict, right: dict, left_indices, right_indices
    ):
        keys, order = _sort_with_indices(
            (rows - rows[0]) * (int(columns.max()) + 1) + columns
        )
        is_cell_start = run_start_mask(keys)
        self._cell = np.cumsum(is_cell_start) - 1
        self._first = np.flatnonzero(is_cell_start)
        self._sides = ((left, left_indices[order]), (right, right_indices[order]))
        first_terms = order[self._first]
        self.row = rows[first_terms]
        self.column = columns[first_terms]
        self.n_terms = np.diff(self._first, append=len(keys))

    def terms(self, name: str) -> np.ndarray:
        """Return the named value, from either side, for each term."""
        return next(
            side[name][indices] for side, indices in self._sides if name in side
        )

    def constant(self, name: str) -> np.ndarray:
        """Return the named value for each cell. It must be the same for all the cell's terms."""
        return next(
            side[name][indices[self._first]]
            for side, indices in self._sides
            if name in side
        )

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum per-term values by cell."""
        return np.bincount(self._cell, terms)

    def of_terms(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and left-side index of each term selected by ``mask``."""
        return self._cell[mask], self._sides[0][1][mask]

    def best(
        self,
        values: np.ndarray,
        eligible: np.ndarray,
        n: int,
        *tie_breakers: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the top ``n`` eligible cells in each row.

        The order matches ``desc_rounded``. Ties go to higher ``tie_breakers`` values, then to the
        lower column.
        """
        indices = np.flatnonzero(eligible)
        rows = self.row[indices]
        rounded = np.rint(values[indices] * RANKING_SCALE) + 0.0
        is_number = ~np.isnan(rounded)
        rounded[~is_number] = np.inf
        candidates = _top_n_candidate_indices(rows, rounded, n)
        indices, rows = indices[candidates], rows[candidates]
        tie_keys = (-tie_breaker[indices] for tie_breaker in reversed(tie_breakers))
        order = np.lexsort(
            (*tie_keys, -rounded[candidates], is_number[candidates], rows)
        )
        starts, sizes = find_runs(run_start_mask(rows))
        ranks = concat_ranges(np.ones_like(starts), sizes)
        return indices[order][ranks <= n], ranks[ranks <= n]


@dataclass(frozen=True)
class BlockReducer:
    """Specification of a vectorized reduction over product terms.

    Attributes:
        column: The right-side id column, which identifies a cell within an output row.
        left: Numeric columns required from the left side. Nulls are treated as 0.
        right: Numeric columns required from the right side. Nulls are treated as 0.
        ids: Output column names for the row id and the column id.
        keep: Yields the indices of the cells to keep, along with their other output columns.
            The per-cell constant ``_own_column`` is the index of the column with the row's id.
    """

    column: str
    left: Sequence[str]
    right: Sequence[str]
    ids: Sequence[str]
    keep: Callable[[Cells], Iterable[tuple[np.ndarray, dict[str, np.ndarray]]]]


def reduce_blocks(
    tiles: DataFrame,
    row: str,
    reducer: BlockReducer,
    schema: StructType,
    n_blocks: int,
    blocks: range,
    skipped_rows: list,
) -> DataFrame:
    """Reduce ``blocks`` out of ``n_blocks``. Tiles must hold each required column as an array."""
    ship_package(tiles.sparkSession)
    side_columns = [row, *reducer.left], [reducer.column, *reducer.right]
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def partition_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            yield from _parcels(table, *side_columns, len(blocks), skipped_rows)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = [batch for batch in batches if batch.num_rows]
        for columns in (
            _reduce_block(pa.Table.from_batches(payloads), row, reducer)
            if payloads
            else ()
        ):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    block_ids = F.expr(
        f"transform({row}, id -> int(pmod(xxhash64(id), {n_blocks})) - {blocks.start})"
    )
    serialized = tiles.withColumn("_block", block_ids).mapInArrow(
        partition_tiles, "block int, a binary, b binary"
    )
    return serialized.repartitionById(len(blocks), "block").mapInArrow(
        reduce_partition, schema
    )


def iter_cell_batches(
    rows, indices, starts, sizes, columns, left, right
) -> Iterator[Cells]:
    """Yield product terms in batches of complete rows.

    The left entries at ``indices`` belong to the sorted ``rows``. Each is paired with the non-empty
    range of right entries given by ``starts`` and ``sizes``.
    """
    row_starts = np.flatnonzero(run_start_mask(rows))
    batch_ids = (np.cumsum(sizes) - sizes)[row_starts] // TERMS_PER_BATCH
    for begin, end in pairwise([*row_starts[run_start_mask(batch_ids)], len(rows)]):
        batch = slice(begin, end)
        left_indices = np.repeat(indices[batch], sizes[batch])
        right_indices = concat_ranges(starts[batch], sizes[batch])
        term_rows = np.repeat(rows[batch].astype(np.int64), sizes[batch])
        yield Cells(
            term_rows, columns[right_indices], left, right, left_indices, right_indices
        )


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``TARGET_TABLE_BYTES``."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= TARGET_TABLE_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _parcels(
    tiles: pa.Table,
    left_names: list[str],
    right_names: list[str],
    n_blocks: int,
    skipped_rows: list,
) -> Iterator[pa.RecordBatch]:
    """Yield a payload per block with its left rows and one copy of their tiles' right sides."""
    left, right = (
        pa.table(
            {name: pc.list_flatten(tiles[name]) for name in names}
        ).combine_chunks()
        for names in (left_names, right_names)
    )
    sizes = pc.list_value_length(tiles[right_names[0]]).to_numpy()
    starts = np.cumsum(sizes) - sizes
    use_deltas = pa.types.is_integer(right[0].type) and not right[0].null_count
    if use_deltas:
        right = right.take(np.lexsort((right[0].to_numpy(), np.repeat(starts, sizes))))
    tile_ids = np.repeat(
        np.arange(len(tiles)), pc.list_value_length(tiles["_block"]).to_numpy()
    )
    block_ids = pc.list_flatten(tiles["_block"]).to_numpy()
    is_skipped = pc.is_in(left[0], pa.array(skipped_rows, left[0].type)).to_numpy()
    selected = np.flatnonzero((block_ids >= 0) & (sizes[tile_ids] > 0) & ~is_skipped)
    selected = selected[np.argsort(block_ids[selected], kind="stable")]
    bounds = np.searchsorted(block_ids[selected], np.arange(n_blocks + 1))
    for block in np.flatnonzero(np.diff(bounds)):
        left_indices = selected[bounds[block] : bounds[block + 1]]
        is_tile_start = run_start_mask(tile_ids[left_indices])
        block_tiles = tile_ids[left_indices[is_tile_start]]
        right_indices = concat_ranges(starts[block_tiles], sizes[block_tiles])
        left_payload = _serialize_side(left.take(left_indices), is_tile_start)
        right_payload = (
            _delta_encode(right.take(right_indices))
            if use_deltas
            else right.take(right_indices)
        )
        right_payload = _serialize_side(
            right_payload,
            right_indices == np.repeat(starts[block_tiles], sizes[block_tiles]),
        )
        yield pa.record_batch(
            {"block": np.int32([block]), "a": [left_payload], "b": [right_payload]}
        )


def _delta_encode(side: pa.Table) -> pa.Table:
    """Replace ids with zigzag-encoded deltas, which are small within a sorted tile."""
    ids = side[0].to_numpy()
    deltas = np.diff(ids, prepend=ids.dtype.type(0))
    return side.set_column(
        0,
        _DELTA_COLUMN,
        pa.array((deltas << 1) ^ (deltas >> (8 * deltas.itemsize - 1))),
    )


def _delta_decode(encoded: np.ndarray) -> np.ndarray:
    deltas = ((encoded >> 1) & np.iinfo(encoded.dtype).max) ^ -(encoded & 1)
    return np.cumsum(deltas, dtype=encoded.dtype)


def _serialize_side(side: pa.Table, is_tile_start: np.ndarray) -> bytes:
    id_column, *value_columns = side.column_names
    sink = pa.BufferOutputStream()
    pq.write_table(
        side.append_column(_TILE_START_COLUMN, pa.array(is_tile_start)),
        sink,
        compression="zstd",
        use_dictionary=value_columns,
        use_byte_stream_split=(
            [id_column] if pa.types.is_integer(side[id_column].type) else False
        ),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_side(
    payloads: pa.ChunkedArray, key: str, names: Sequence[str]
) -> tuple:
    """Return a side's sorted distinct ids, per-entry id indices, values and tile start mask."""
    files = [
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in payloads
    ]

    def read_file_column(file: pq.ParquetFile, name: str) -> pa.Table:
        if name == key and _DELTA_COLUMN in file.schema.names:
            return pa.table(
                {
                    key: _delta_decode(
                        file.read([_DELTA_COLUMN], use_threads=False)[0].to_numpy()
                    )
                }
            )
        return file.read([name], use_threads=False)

    def read_column(name: str) -> pa.ChunkedArray:
        return pa.concat_tables(read_file_column(file, name) for file in files)[0]

    encoded = pc.dictionary_encode(read_column(key), null_encoding="encode")
    ids = encoded.chunks[-1].dictionary
    order = pc.array_sort_indices(ids).to_numpy()
    sorted_positions = np.argsort(order).astype(np.int32)
    id_indices = np.concatenate(
        [sorted_positions[chunk.indices.to_numpy()] for chunk in encoded.chunks]
    )
    values = {name: read_column(name).fill_null(0.0).to_numpy() for name in names}
    return (
        ids.take(order),
        id_indices,
        values,
        read_column(_TILE_START_COLUMN).to_numpy(),
    )


def _reduce_block(
    payloads: pa.Table, row: str, reducer: BlockReducer
) -> Iterator[dict]:
    row_ids, rows, left, left_start_mask = _deserialize_side(
        payloads["a"], row, reducer.left
    )
    column_ids, columns, right, right_start_mask = _deserialize_side(
        payloads["b"], reducer.column, reducer.right
    )
    pa.default_memory_pool().release_unused()
    if row_ids.type == column_ids.type:
        left["_own_column"] = (
            pc.index_in(row_ids, column_ids).fill_null(-1).to_numpy()[rows]
        )

    row_order = np.argsort(rows)
    tile_ids = (np.cumsum(left_start_mask) - 1)[row_order]
    starts, sizes = (per_tile[tile_ids] for per_tile in find_runs(right_start_mask))
    for cells in iter_cell_batches(
        rows[row_order], row_order, starts, sizes, columns, left, right
    ):
        with np.errstate(all="ignore"):
            results = list(reducer.keep(cells))
        for indices, value_columns in results:
            ids = row_ids.take(cells.row[indices]), column_ids.take(
                cells.column[indices]
            )
            yield dict(zip(reducer.ids, ids, strict=True)) | value_columns


def _top_n_candidate_indices(
    rows: np.ndarray, values: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each row's top ``n`` values, including ties in single precision.

    ``rows`` must be sorted.
    """
    bits = values.astype(np.float32).view(np.int32)
    # Flip the magnitude bits of negative floats so that integer order matches float order.
    keys = (rows << 32) - (bits ^ ((bits >> 31) & 0x7FFFFFFF))
    starts, sizes = find_runs(run_start_mask(rows))
    cutoffs = np.sort(keys)[starts + np.minimum(sizes, n) - 1]
    return np.flatnonzero(keys <= np.repeat(cutoffs, sizes))


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packing the indices into the keys' spare bits and sorting is several times faster than argsort.
    """
    n_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + n_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << n_bits | np.arange(len(keys)))
    return packed >> n_bits, packed & ((1 << n_bits) - 1)
