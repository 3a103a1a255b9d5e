"""An exact Jaccard self-join on word shingles that uses set relations to prune comparisons."""

from tabloom.llm.jaccard.join import drop_near_duplicates, similar_groups

__all__ = ["drop_near_duplicates", "similar_groups"]
