"""The statistics of item pairs that share a user, from which every similarity measure follows."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alsoliked.joins import with_join_hint
from alsoliked.operators.blocks import BlockReducer, Cells
from alsoliked.operators.grid import RatingGroup, co_rating_cells, reduce_group_pairs
from alsoliked.operators.groups import group_sizes, semi_join, lookup_join
from alsoliked.operators.products import (
    Reducer,
    SizedGroups,
    Stripes,
    add_side_suffix,
    reduce_rows,
    self_stripes,
    build_stripes,
    should_reduce_in_blocks,
    tiled_join,
)
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

ITEM_PAIR = ["item_a", "item_b"]

# What one common user adds to each moment by rating item_a with x and item_b with y.
MOMENTS = {
    "support": "1",
    "sum_x": "{x}",
    "sum_y": "{y}",
    "sum_xx": "{x} * {x}",
    "sum_yy": "{y} * {y}",
    "sum_xy": "{x} * {y}",
}

# Aggregates over all ratings of one item.
TOTALS = {
    "count": "count(*)",
    "total": "sum(rating)",
    "squares": "sum(rating * rating)",
}

_SWAP_COLUMN_PAIRS = (
    ("item_a", "item_b"),
    ("sum_x", "sum_y"),
    ("sum_xx", "sum_yy"),
    *((f"{name}_a", f"{name}_b") for name in TOTALS),
)

# Products and sums of squares of ratings beyond these may leave the range of a double.
_IS_EXTREME = "rating != 0 AND abs(rating) NOT BETWEEN 1e-100 AND 1e100"

# Looking a co-rating up costs about this many times as much as forming it in a stripe.
_LOOKUP_COST = 3

# From a dominant user's cells and everybody else's, that user's co-ratings that must be formed.
Shortlist = Callable[[DataFrame, SizedGroups], Stripes]

# From arrays of pair statistics and of one user's ratings of item_b, votes on item_a and weights.
Vote = Callable[[SimpleNamespace, np.ndarray], tuple[np.ndarray, np.ndarray]]


class CoRatings:
    """A rating matrix, stored in the form in which its ratings are paired up.

    Each cell carries the ``totals`` of its item, which spares two joins on the far larger table of
    pairs. If only the histories in ``paired`` are to be paired up, the totals still cover all.

    One history, say that of a crawler or of a shared guest account, may hold most of all
    co-ratings. Such a *dominant* history is not paired up unless the result really has a row for
    each of its pairs. Its ratings ride along with the items as *anchors* instead, and are added to
    the pairs that other users form.
    """

    def __init__(
        self,
        ratings: DataFrame,
        totals: Sequence[str] = tuple(TOTALS),
        paired: DataFrame | None = None,
    ):
        cells = ratings if paired is None else paired
        if totals:
            cells = lookup_join(cells, item_totals(ratings, totals), "item_id", "left")
        cells = cells.selectExpr("user_id", "item_id AS item", "rating", *totals)
        self.ratings, self.totals = ratings, list(totals)
        self.histories = SizedGroups.store(cells, "user_id", flag=_IS_EXTREME)
        self.dominant_user = self.histories.dominant_key
        self.has_extreme_ratings = self.histories.any_flagged

    @property
    def suits_arrays(self) -> bool:
        """Whether the matrix is large, and has neither a dominant history nor extreme ratings."""
        is_ordinary = self.dominant_user is None and not self.has_extreme_ratings
        return is_ordinary and should_reduce_in_blocks(self.histories.n_terms)

    def pairs(
        self, min_support: int = 1, moments: Collection[str] = tuple(MOMENTS)
    ) -> DataFrame:
        """Moments and both items' totals for each pair ``item_a < item_b`` with that support.

        Of the moments, ``support`` and those named in ``moments`` are computed.
        """
        require_positive(min_support=min_support)
        unused = [name for name in MOMENTS if name not in ("support", *moments)]
        if not self.suits_arrays:
            return self._reduce(True, min_support, lambda pairs: pairs).drop(*unused)
        ratings = self._complete_cells()
        schema = _aggregate_pairs(ratings, self.totals).drop(*unused).schema

        def summed(cells: Cells) -> tuple[np.ndarray, dict]:
            return cells.n_terms >= min_support, _compute_cell_statistics(
                cells, schema.names[2:]
            )

        return _aggregate_pairs_in_grid(ratings, self.histories.n_terms, summed, schema)

    def pairs_without(self, users: DataFrame, moments: Sequence[str]) -> DataFrame:
        """Everybody else's ``moments`` for the pairs of which a listed user has both items.

        The moments must include ``support``, and ``support_before`` counts the listed users too.
        It is meant for a matrix that ``suits_arrays``.
        """
        listed = materialize(users.selectExpr("user_id", "false AS stays").distinct())
        listed = with_join_hint(listed, listed.count())
        ratings = lookup_join(self._complete_cells(), listed, "user_id", "left").fillna(
            True, "stays"
        )
        columns = *ITEM_PAIR, "support AS support_before", *moments
        schema = _aggregate_pairs(ratings, ()).selectExpr(*columns).schema

        def summed(cells: Cells) -> tuple[np.ndarray, dict]:
            left = _compute_cell_statistics(cells, moments, cells.terms("stays_a"))
            return left["support"] < cells.n_terms, left | {
                "support_before": cells.n_terms
            }

        return _aggregate_pairs_in_grid(ratings, self.histories.n_terms, summed, schema)

    def votes(
        self, asked: DataFrame, statistics: Sequence[str], vote: Vote
    ) -> DataFrame:
        """Let a user's items vote on distinct ``user_id, item_id``, in the task that sums a pair.

        Returns the sums ``votes`` and ``weight``, and as ``evidence`` the number of votes with a
        positive weight, for the rows that have any. It is meant for a matrix that ``suits_arrays``.
        """
        questions = asked.selectExpr(
            "user_id", "item_id AS item", "true AS asks"
        ).dropna()
        ratings = self._complete_cells().unionByName(
            questions, allowMissingColumns=True
        )
        ratings = ratings.fillna(False, "asks").fillna(0, ["rating", *self.totals])
        totals = self.totals

        def one_way(a: RatingGroup, b: RatingGroup) -> Iterator[dict]:
            is_asked = np.bincount(a.items, a.values["asks"]) > 0
            for cells in co_rating_cells(a, b, is_asked[a.items], ~b.values["asks"]):
                asks = cells.terms("asks_a")
                at, askers = cells.of_terms(asks)
                found = _compute_cell_statistics(cells, statistics, ~asks)
                pair = SimpleNamespace(
                    **{name: value[at] for name, value in found.items()}
                )
                votes, weights = vote(pair, cells.terms("rating_b")[asks])
                counts = (weights > 0) & (
                    (cells.row[at] != cells.column[at]) | (a is not b)
                )
                askers, slots = np.unique(askers[counts], return_inverse=True)
                yield {
                    "user_id": a.users.take(askers).combine_chunks(),
                    "item_id": a.ids.take(a.items[askers]),
                    "votes": np.bincount(slots, votes[counts]),
                    "weight": np.bincount(slots, weights[counts]),
                    "evidence": np.bincount(slots),
                }

        def reduce(a: RatingGroup, b: RatingGroup) -> Iterator[dict]:
            for own, other in [(a, a)] if a is b else [(a, b), (b, a)]:
                rated = ~own.values["asks"]
                for name in totals:
                    of_item = np.zeros(len(own.ids))
                    of_item[own.items[rated]] = own.values[name][rated]
                    own.values[name] = of_item[own.items]
                yield from one_way(own, other)

        sums = {
            "votes": F.lit(0.0),
            "weight": F.lit(0.0),
            "evidence": F.lit(0).cast("bigint"),
        }
        schema = (
            ratings.selectExpr("user_id", "item AS item_id").withColumns(sums).schema
        )
        parts = reduce_group_pairs(ratings, self.histories.n_terms, reduce, schema)
        return parts.groupBy("user_id", "item_id").agg(
            *(F.sum(name).alias(name) for name in sums)
        )

    def rows(
        self,
        finish: Reducer,
        *,
        min_support: int = 1,
        items: DataFrame | None = None,
        shortlist: Shortlist | None = None,
        keeps_little: bool = False,
        in_blocks: BlockReducer | None = None,
    ) -> DataFrame:
        """The same for each item (``item_a``) with every other, passed through ``finish``.

        ``finish`` must treat each ``item_a`` on its own. It runs in the task that summed the item's
        pairs, so whatever it drops is never shuffled. ``items`` excludes ``shortlist``.

        Args:
            items: Limits the work to these rows of the matrix. Everybody's ratings still count.
            shortlist: Names the pairs that ``finish`` may keep although only a dominant user
                connects them.
            keeps_little: ``finish`` drops most pairs, so a large matrix is best stored in slices.
            in_blocks: Gets the result of such a ``finish`` from the co-ratings, held in arrays.
        """
        return self._reduce(
            False, min_support, finish, items, shortlist, keeps_little, in_blocks
        )

    def attach(
        self, asked: DataFrame, moments: Sequence[str] = tuple(MOMENTS)
    ) -> DataFrame:
        """Add ``moments`` to rows with ``item_a < item_b``, dropping those without common user.

        The moments must include ``support``.
        """
        if self.dominant_user is None:
            return lookup_join(
                asked,
                _compute_requested_moments(asked, self.histories, moments),
                ITEM_PAIR,
            )
        own, others = self._split_off_dominant()
        rest = _compute_requested_moments(
            asked, SizedGroups.store(others, "user_id"), moments
        )
        rows = lookup_join(asked, rest, ITEM_PAIR, "left")
        for side in "ab":
            anchors = own.selectExpr(f"item AS item_{side}", f"rating AS anchor_{side}")
            rows = lookup_join(rows, anchors, f"item_{side}", "left")
        return _add_anchors(rows.fillna(0, list(moments))).where("support > 0")

    def _complete_cells(self) -> DataFrame:
        cells = self.histories.members.dropna(subset=["user_id", "item"])
        numbers = [name for name in ("rating", *self.totals) if name != "count"]
        return cells.withColumns(
            {name: F.expr(f"nvl(double({name}), 0)") for name in numbers}
        )

    def _split_off_dominant(self) -> tuple[DataFrame, DataFrame]:
        cells = self.histories.members
        is_dominant = F.col("user_id") == self.dominant_user
        return materialize(cells.where(is_dominant).drop("user_id")), cells.where(
            ~is_dominant
        )

    def _reduce(
        self,
        ascending: bool,
        min_support: int,
        finish: Reducer,
        items: DataFrame | None = None,
        shortlist: Shortlist | None = None,
        keeps_little: bool = False,
        in_blocks: BlockReducer | None = None,
    ) -> DataFrame:
        require_positive(min_support=min_support)
        histories = self.histories
        carried = list(self.totals)
        anchored = self.dominant_user is not None and (
            min_support > 1 or shortlist is not None
        )
        if anchored:
            own, others = self._split_off_dominant()
            others = lookup_join(
                others, own.selectExpr("item", "rating AS anchor"), "item", "left"
            )
            histories = SizedGroups.store(
                others.fillna(float("nan"), "anchor"), "user_id"
            )
            carried.append("anchor")

        striped = _co_rating_stripes(histories, items, ascending).drop("user_id")
        if anchored and min_support == 1:
            striped = striped.union(_mask_anchor_terms(shortlist(own, histories)))
        aggregates = _pair_aggregates(carried)
        wanted = "item_a < item_b" if ascending else "item_a != item_b"

        def summed(terms: DataFrame) -> DataFrame:
            pairs = terms.where(wanted).groupBy(*ITEM_PAIR).agg(*aggregates)
            if anchored:
                pairs = _add_anchors(pairs)
            return finish(pairs.where(f"support >= {min_support}"))

        load = histories.members.selectExpr("item AS item_a")
        in_blocks = None if anchored else in_blocks
        return reduce_rows(striped, "item_a", load, summed, keeps_little, in_blocks)


def item_totals(
    ratings: DataFrame, names: Sequence[str] = tuple(TOTALS), *others: Column
) -> DataFrame:
    """Each item's ``count``, ``total`` and ``squares``: number, sum and square sum of ratings."""
    totals = (F.expr(f"{TOTALS[name]} AS {name}") for name in names)
    return ratings.groupBy("item_id").agg(*totals, *others)


def count_users(ratings: DataFrame) -> DataFrame:
    """One row holding ``n_users``, the exact number of distinct users."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"))


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Every co-rating, as ``user_id, item_a, rating_a, item_b, rating_b``, the lower id first."""
    cells = ratings.selectExpr("user_id", "item_id AS item", "rating")
    left, right = (add_side_suffix(cells, "user_id", side) for side in "ab")
    return tiled_join(left, right, "user_id", *ITEM_PAIR).where("item_a < item_b")


def pair_statistics(
    ratings: DataFrame,
    min_support: int = 1,
    moments: Collection[str] = tuple(MOMENTS),
    totals: Sequence[str] = tuple(TOTALS),
) -> DataFrame:
    """Moments and both items' totals for each pair ``item_a < item_b`` with that many users."""
    return CoRatings(ratings, totals).pairs(min_support, moments)


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair as it is and with its two sides swapped, in one pass."""
    # A column of flags, unlike an array of rows, leaves unused columns prunable.
    doubled = pairs.selectExpr("*", "explode(array(false, true)) AS _swap")
    return _swap_pair_sides(doubled, "_swap").drop("_swap")


def with_item_counts(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``count_a`` and ``count_b``, each item's number of users, to pairs of rated items."""
    counts = group_sizes(ratings, "item_id", "count")
    for side in "ab":
        pairs = lookup_join(
            pairs, counts.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    return pairs


def moments_of_pairs(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the moments to a few distinct pairs that carry their item counts, forming no other.

    Each pair costs as much as its rarer item has users. Pairs without a common user drop out.
    """

    def either(if_a_is_rarer: str, otherwise: str) -> Column:
        return F.expr(f"if(count_a <= count_b, {if_a_is_rarer}, {otherwise})")

    probes = pairs.withColumns(
        {"_rare": either("item_a", "item_b"), "item_id": either("item_b", "item_a")}
    )
    ratings = ratings.select("user_id", "item_id", "rating")
    audiences = ratings.toDF("user_id", "_rare", "_own")
    visits = tiled_join(probes, audiences, "_rare", "item_id", "user_id")
    common = lookup_join(visits, ratings, ["user_id", "item_id"])
    sides = {"rating_a": either("_own", "rating"), "rating_b": either("rating", "_own")}
    return common.withColumns(sides).groupBy(*pairs.columns).agg(*_moment_sums())


def _compute_requested_moments(
    asked: DataFrame, histories: SizedGroups, moments: Sequence[str]
) -> DataFrame:
    """The moments of just the asked pairs, by whichever way has less to do.

    Few pairs are looked up one by one. Many join the stripes as marks, and the task that sums an
    item's pairs drops those without a mark.
    """
    ratings = histories.members.selectExpr("user_id", "item AS item_id", "rating")
    wanted = materialize(with_item_counts(asked.select(*ITEM_PAIR).distinct(), ratings))
    sizes = wanted.selectExpr("count(*)", "zeroifnull(sum(least(count_a, count_b)))")
    n_wanted, n_lookups = sizes.first()
    striped = self_stripes(histories, "item", ascending=True).drop("user_id")
    if n_lookups * _LOOKUP_COST <= striped.n_terms:
        return moments_of_pairs(wanted, ratings).select(*ITEM_PAIR, *moments)

    def summed(terms: DataFrame) -> DataFrame:
        sums = terms.groupBy(*ITEM_PAIR).agg(
            *_moment_sums(), F.count("_mark").alias("_marks")
        )
        counted = sums.withColumn("support", F.col("support") - F.col("_marks"))
        return counted.where("_marks > 0 AND support > 0").select(*ITEM_PAIR, *moments)

    marks = wanted.selectExpr("item_a", "array(item_b) AS item_b", "true AS _mark")
    marked = striped.union(Stripes(marks, n_wanted))
    load = ratings.selectExpr("item_id AS item_a").union(wanted.select("item_a"))
    return reduce_rows(marked, "item_a", load, summed, n_wanted < striped.n_terms)


def _co_rating_stripes(
    histories: SizedGroups, items: DataFrame | None, ascending: bool
) -> Stripes:
    if items is None:
        return self_stripes(histories, "item", ascending)
    cells = histories.members
    chosen = materialize(semi_join(cells, items.selectExpr("item_id AS item"), "item"))
    left = add_side_suffix(chosen, "user_id", "a")
    right = add_side_suffix(cells, "user_id", "b")
    return build_stripes(left, right, "user_id", *ITEM_PAIR)


def _moment_sums() -> list[Column]:
    return [
        F.expr(f"sum({term.format(x='rating_a', y='rating_b')}) AS {name}")
        for name, term in MOMENTS.items()
    ]


def _pair_aggregates(carried: Sequence[str]) -> list[Column]:
    totals = (
        f"max({name}_{side}) AS {name}_{side}" for name in carried for side in "ab"
    )
    return [*_moment_sums(), *map(F.expr, totals)]


def _aggregate_pairs(ratings: DataFrame, totals: Sequence[str]) -> DataFrame:
    """The plain join and sum, which tells the types of the columns."""
    terms = add_side_suffix(ratings, "user_id", "a").join(
        add_side_suffix(ratings, "user_id", "b"), "user_id"
    )
    return terms.groupBy(*ITEM_PAIR).agg(*_pair_aggregates(totals))


def _aggregate_pairs_in_grid(
    ratings: DataFrame,
    n_terms: float,
    summed: Callable[[Cells], tuple],
    schema: StructType,
) -> DataFrame:
    """The pairs ``item_a < item_b`` that ``summed`` marks, with the columns that it gives them."""

    def reduce(a: RatingGroup, b: RatingGroup) -> Iterator[dict]:
        for cells in co_rating_cells(a, b):
            kept, columns = summed(cells)
            if a is b:
                kept &= cells.row < cells.column
            ids = {
                "item_a": a.ids.take(cells.row[kept]),
                "item_b": b.ids.take(cells.column[kept]),
            }
            yield ids | {name: values[kept] for name, values in columns.items()}

    return _swap_pair_sides(
        reduce_group_pairs(ratings, n_terms, reduce, schema), "item_a > item_b"
    )


def _compute_cell_statistics(
    cells: Cells, names: Sequence[str], counted: np.ndarray | None = None
) -> dict:
    """Moments and totals for every cell, over all its terms or over the ``counted`` ones."""
    ratings, support = {
        "x": cells.terms("rating_a"),
        "y": cells.terms("rating_b"),
    }, cells.n_terms
    if counted is not None:
        ratings = {side: values * counted for side, values in ratings.items()}
        support = cells.sum(counted)

    def statistic(name: str) -> np.ndarray:
        if name == "support":
            return support
        if name not in MOMENTS:
            return cells.constant(name)
        return cells.sum(math.prod(ratings[side] for side in name.removeprefix("sum_")))

    return {name: statistic(name) for name in names}


def _swap_pair_sides(pairs: DataFrame, condition: str) -> DataFrame:
    swaps = [
        swap
        for a, b in _SWAP_COLUMN_PAIRS
        if a in pairs.columns
        for swap in ((a, b), (b, a))
    ]
    return pairs.withColumns(
        {a: F.expr(f"if({condition}, {b}, {a})") for a, b in swaps}
    )


def _add_anchors(pairs: DataFrame) -> DataFrame:
    """Count the dominant user in wherever both anchors are numbers."""
    both_rated = "NOT isnan(coalesce(anchor_a + anchor_b, double('NaN')))"
    moments = {
        name: F.expr(
            f"{name} + if({both_rated}, {term.format(x='anchor_a', y='anchor_b')}, 0)"
        )
        for name, term in MOMENTS.items()
        if name in pairs.columns
    }
    return pairs.withColumns(moments).drop("anchor_a", "anchor_b")


def _mask_anchor_terms(own: Stripes) -> Stripes:
    """Keep the dominant user's own terms from counting twice: NaN wins a pair's ``max``."""
    blank = ("double('NaN') AS anchor_a", "array(double('NaN')) AS anchor_b")
    return Stripes(own.rows.selectExpr("*", *blank), own.n_terms)
