"""Keyed merge-on-read state, where each micro-batch writes only its changes."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetide.storage import files
from pricetide.storage.table import Table

# Compact the newest segments once their total size reaches this multiple of the oldest one among them.
_COMPACTION_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class MergeOnReadState:
    """A changelog table that `fold` merges into the current state at read time.

    `fold` must give the same result however the rows are grouped, and must accept its own output. The
    newest segments are compacted as they accumulate, so each row is rewritten O(log n) times, and the
    full state is rewritten only after the changes add up to several times its size.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current state, restricted to the keys in `keys_df` if given."""
        changes_df = self.table.read()
        return self.fold(
            changes_df
            if keys_df is None
            else changes_df.join(keys_df, keys_df.columns, "left_semi")
        )

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes together with its batch ID, compacting segments if needed."""
        version = self.table.current()
        sizes = [
            files.size(self.table.spark, f"{self.table.path}/{folder}")
            for folder in version.folders
        ]
        compact_from = next(
            (
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i:]) >= _COMPACTION_GROWTH_FACTOR * size
            ),
            len(sizes),
        )
        if compact_from < len(sizes):
            to_compact_df = self.table.read(
                dataclasses.replace(version, folders=version.folders[compact_from:])
            )
            changes_df = to_compact_df.unionByName(changes_df)
        self.table.publish(
            self.table.draft(self.fold(changes_df), batch_id=batch_id),
            keeping=version.folders[:compact_from],
        )
