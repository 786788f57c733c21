"""Processing counts for the follow-up job that stay accurate across restarts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.operators.accounts import FILE_STATUSES, SEGMENT_COUNTS
from callsight.operators.emotions import processing_timestamp
from callsight.operators.groups import first_per_group
from callsight.sources.tables import Table

_APPENDED = "appended"


class Ledger:
    """Maintains the totals table ``name`` (``unit``, ``outcome``, ``n_items``) and its journal.

    The journal, ``<name>_journal``, gets one row per file or call just before it is committed. Lost
    or still-pending work is recorded again on restart, and only the latest entry is counted.
    The totals therefore cover all runs that use the same ledger name.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._totals = Table(spark, name)
        self._journal = self._totals.sibling("journal")

    def record_files(self, file_summaries: DataFrame) -> None:
        """Record the output of ``summarize_files`` in the journal."""
        outcome_by_column = SEGMENT_COUNTS | {"n_written": _APPENDED}
        segment_items = [
            _item("segment", outcome, F.col(column))
            for column, outcome in outcome_by_column.items()
        ]
        files = file_summaries.withColumnRenamed("audio_filename", "file_name")
        self._record(
            "audio", files, [_item("file", F.col("status"), 1), *segment_items]
        )

    def record_calls(self, answers: DataFrame) -> None:
        """Write a journal entry for each call whose answer is about to be appended."""
        self._record("text", answers, [_item("call", _APPENDED, 1)])

    def store(self, calls_listed: int) -> None:
        """Overwrite the totals with one row per unit and outcome, including zero counts."""
        base_items = [
            *[_item("file", status, 0) for status in FILE_STATUSES],
            *[
                _item("segment", outcome, 0)
                for outcome in (*SEGMENT_COUNTS.values(), _APPENDED)
            ],
            _item("call", _APPENDED, 0),
            _item("call", "listed", calls_listed),
        ]
        items = self._totals.spark.tvf.inline(F.array(*base_items))
        if self._journal.exists():
            entries = self._journal.read()
            latest_first = [F.desc("recorded_at")]
            latest_entries = first_per_group(
                entries, ["stage", "file_name"], latest_first
            )
            items = items.unionByName(latest_entries.select(F.inline("items")))
        totals = items.groupBy("unit", "outcome").agg(F.sum("n_items").alias("n_items"))
        self._totals.replace(totals)

    def _record(self, stage: str, df: DataFrame, items: list[Column]) -> None:
        entries = df.select(
            F.lit(stage).alias("stage"),
            "file_name",
            F.array(*items).alias("items"),
            F.lit(processing_timestamp()).alias("recorded_at"),
        )
        self._journal.append(entries)


def _item(unit: str, outcome: str | Column, n_items: int | Column) -> Column:
    return F.struct(
        F.lit(unit).alias("unit"),
        F.lit(outcome).alias("outcome"),
        F.lit(n_items).cast("long").alias("n_items"),
    )
