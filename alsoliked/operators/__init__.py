"""DataFrame transformations for building a recommender.

The operators share these schemas, with integer or string ids:

* ratings: ``user_id, item_id, rating``, one row per user and item
* similarities: ``item_a, item_b, similarity, support``, with ``item_a < item_b``
* neighbors: ``item_id, neighbor_id, rank, similarity, support``
* scores: ``user_id, item_id, score, evidence``, and recommendations, which add ``rank``

Many operators scan their input more than once. Pass a stored table, or call
``alsoliked.sources.scratch.materialize`` first if the input is expensive to recompute.
"""
