"""Near-duplicate document detection using a chosen-path join on the Jaccard similarity of word n-grams."""

from airgauge.llm.similarity.join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_classes,
)

__all__ = ["JoinSettings", "drop_near_duplicates", "similarity_classes"]
