"""DataFrame -> DataFrame building blocks."""

from vitrine.operators.activity import attach_activity
from vitrine.operators.dedup import latest_per_key
from vitrine.operators.graph import connected_components

__all__ = ["attach_activity", "latest_per_key", "connected_components"
           ]
