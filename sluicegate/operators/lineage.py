"""Trace recreated channels back to their root channel."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.session import materialize


def _initial_ancestor_links(channels_df: DataFrame) -> DataFrame:
    """Link each channel to its parent. A channel with no known parent is its own root."""
    parents_df = channels_df.selectExpr(
        "channel_id as recreated_from", "true as has_parent"
    )
    return channels_df.join(parents_df, "recreated_from", "left").selectExpr(
        "channel_id",
        "if(has_parent, recreated_from, channel_id) as ancestor",
        "if(has_parent, 1L, 0L) as generation",
        "if(has_parent, null, struct(opened_at, recreated_from is null as is_fresh)) as root",
    )


def _jump_pointers(pending_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Replace each pending channel's ancestor with that ancestor's ancestor."""
    next_hop_df = links_df.selectExpr(
        "channel_id as ancestor", "ancestor as next", "generation as further", "root"
    )
    return (
        pending_df.drop("root")
        .join(next_hop_df, "ancestor")
        .selectExpr(
            "channel_id",
            "next as ancestor",
            "generation + further as generation",
            "root",
        )
    )


def channel_lineage(channels_df: DataFrame) -> DataFrame:
    """Return each channel's root and generation (the number of recreations since the root).

    Pointer jumping doubles the distance covered on each iteration, so a chain of a million channels
    takes twenty iterations. Only unresolved channels continue to the next iteration. If an
    iteration resolves none, the remaining chains are cyclic and their lineage columns stay null.
    """
    is_resolved = F.col("root").isNotNull()
    is_pending = F.col("root").isNull()
    current_df = materialize(_initial_ancestor_links(channels_df), "lineage")
    resolved_dfs: list[DataFrame] = []
    while True:
        n_resolved, n_pending = current_df.select(
            F.count_if(is_resolved), F.count_if(is_pending)
        ).first()
        if n_resolved == 0 or n_pending == 0:
            break
        links_df = reduce(DataFrame.unionByName, resolved_dfs, current_df)
        resolved_dfs.append(current_df.filter(is_resolved))
        current_df = materialize(
            _jump_pointers(current_df.filter(is_pending), links_df), "lineage"
        )
    return reduce(DataFrame.unionByName, resolved_dfs, current_df).select(
        "channel_id",
        F.when(is_resolved, F.col("ancestor")).alias("root_channel_id"),
        F.col("root.opened_at").alias("root_opened_at"),
        F.when(is_resolved, F.col("generation")).alias("generation"),
        F.col("root.is_fresh").alias("root_is_fresh"),
    )
