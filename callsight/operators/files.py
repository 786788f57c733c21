"""Prune reads to the files a step needs, and split a job's files into batches."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.operators.groups import with_global_index
from callsight.operators.joins import within_broadcast_limit, join_lookup
from callsight.sources.shared import checkpoint, checkpoint_with_metrics

# Maximum number of names inlined in an IN filter. A longer list is worthwhile for recordings,
# because pruned files are never opened.
MAX_LISTED_NAMES = 500
MAX_LISTED_RECORDINGS = 20_000


class FileSet:
    """Set of non-null file names, built from a single-column DataFrame that is cheap to read.

    A join discards rows only after reading them, so small sets use an IN filter, which is pushed
    down to directory listings and Parquet row groups. Larger sets use a min/max range filter
    followed by a semi-join, broadcasting the names if they fit within the broadcast limit.
    """

    def __init__(self, names: DataFrame, *, of_recordings: bool = False):
        max_listed = MAX_LISTED_RECORDINGS if of_recordings else MAX_LISTED_NAMES
        names = names.toDF("name").dropna().distinct()
        self._listed = [row.name for row in names.limit(max_listed + 1).collect()]
        self._joined = None
        if len(self._listed) > max_listed:
            metrics = within_broadcast_limit(names), F.min("name"), F.max("name")
            names, (can_broadcast, *self._range) = checkpoint_with_metrics(
                names, *metrics
            )
            self._joined = F.broadcast(names) if can_broadcast else names

    def __bool__(self) -> bool:
        return bool(self._listed)

    def may_hold(self, column: str) -> Column:
        """Return a membership predicate on ``column`` that may include false positives."""
        if self._joined is not None:
            return F.col(column).between(*self._range)
        # One SQL expression is much cheaper than a literal Column per name. Hex avoids escaping.
        literals = ", ".join(
            f"CAST(X'{name.encode().hex()}' AS STRING)" for name in self._listed
        )
        return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows whose ``column`` value is in the set."""
        candidates = df.filter(self.may_hold(column))
        if self._joined is None:
            return candidates
        return join_lookup(candidates, self._joined.toDF(column), [column], "left_semi")


def split_into_batches(
    names: DataFrame, n_files: int, files_per_save: int
) -> Iterator[FileSet]:
    """Yield the ``n_files`` names in ascending batches of ``files_per_save`` (0 for one batch)."""
    if not 0 < files_per_save < n_files:
        if n_files:
            yield FileSet(names)
        return
    indexed = checkpoint(with_global_index(names, names.columns, "position"))
    for offset in range(0, n_files, files_per_save):
        batch = indexed.filter(
            F.col("position").between(offset, offset + files_per_save - 1)
        )
        yield FileSet(batch.drop("position"))
