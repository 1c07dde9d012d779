"""Business rules that restrict which users and items are eligible for recommendations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


def require_compatible(users: object, items: object, allowed: object) -> None:
    """Reject an allow list combined with a user or item list, since it already specifies both."""
    if allowed is not None and (users is not None or items is not None):
        raise ValueError(
            "an allow list cannot be combined with a user list or an item list"
        )


@dataclass(frozen=True)
class Rules:
    """Optional recommendation filters. Nulls and duplicates in the lists are ignored.

    Rules never change the similarity model, and they apply before top-N truncation.

    Attributes:
        users: ``user_id`` rows. Only these users get recommendations.
        items: ``item_id`` rows. Only these are recommended; others still count as evidence.
        denied: ``(user_id, item_id)`` rows that are never recommended.
        allowed: ``(user_id, item_id)`` rows. Only these pairs can be recommended.
    """

    users: DataFrame | None = None
    items: DataFrame | None = None
    denied: DataFrame | None = None
    allowed: DataFrame | None = None

    def __post_init__(self) -> None:
        require_compatible(self.users, self.items, self.allowed)


NO_RULES = Rules()
