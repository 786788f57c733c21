"""Read input tables and conform them to their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DatetimeType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from callsight import schemas
from callsight.sources.tables import Table

# A job input: a catalog table name or a DataFrame.
Input = str | DataFrame


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, adding missing ones from ``defaults``."""
    defaults = defaults or {}
    dtypes = {field.name.lower(): field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in dtypes]
    errors = [f"{name} is missing" for name in missing if name not in defaults] + [
        f"{field.name} is {dtypes[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in dtypes
        and not _is_compatible_type(dtypes[field.name], field.dataType)
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    if list(dtypes.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    filled_df = df.withColumns({name: F.lit(defaults[name]) for name in missing})
    return filled_df.select(
        [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType | NullType)
    if isinstance(expected, DatetimeType):
        return isinstance(actual, DatetimeType | StringType | NullType)
    if isinstance(expected, StringType):
        return isinstance(actual, StringType | IntegralType | NullType)
    return isinstance(actual, type(expected) | NullType)


def read_input(spark: SparkSession, source: Input, schema: StructType) -> DataFrame:
    """Read a job input and conform it to ``schema``."""
    return conform_to_schema(_read_source(spark, source), schema)


def read_segments(
    spark: SparkSession,
    source: Input,
    defaults: Mapping[str, object] = schemas.SEGMENT_DEFAULTS,
) -> DataFrame:
    """Read diarized segments, accepting ``start`` and ``end`` as aliases for the time columns."""
    df = _rename_columns(_read_source(spark, source), start="start_sec", end="end_sec")
    return conform_to_schema(df, schemas.SEGMENTS, defaults)


def read_registry(spark: SparkSession, source: Input) -> DataFrame:
    """Read the phone system's registry, accepting ``name`` and ``timestamp`` as column aliases."""
    df = _rename_columns(
        _read_source(spark, source), name="file_name", timestamp="call_ts"
    )
    return conform_to_schema(df, schemas.REGISTRY, schemas.REGISTRY_DEFAULTS)


def emotion_table(spark: SparkSession, name: str) -> Table:
    """Return the audio job's target table, creating it or adding missing columns as needed.

    Existing ``start`` and ``end`` columns keep their names, and are mapped to ``start_sec`` and
    ``end_sec`` on read and write. A table with both names for the same column is rejected without
    modification, since it is ambiguous which one holds the values.
    """
    table = Table(spark, name)
    columns = (
        {column.lower() for column in table.read().columns} if table.exists() else set()
    )
    stored_as = {
        f"{column}_sec": column for column in ("start", "end") if column in columns
    }
    if conflicts := sorted(columns & stored_as.keys()):
        raise SchemaMismatchError(
            f"{name} has both {conflicts[0]} and {stored_as[conflicts[0]]}"
        )
    return Table(spark, name, stored_as).ensure(schemas.EMOTIONS)


def _read_source(spark: SparkSession, source: Input) -> DataFrame:
    return Table(spark, source).read() if isinstance(source, str) else source


def _rename_columns(df: DataFrame, **new_names: str) -> DataFrame:
    renames = {old: new for old, new in new_names.items() if new not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def read_parameters(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small table of model parameters, raising an error if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"a parameter table may hold at most {max_rows} rows")
    return rows


@dataclass(frozen=True)
class Dataset:
    """A folder that holds each input table as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def transcript_segments(self) -> DataFrame:
        return read_segments(self.spark, self.unchecked("transcript_segments"))

    def audio_segments(self) -> DataFrame:
        return read_segments(self.spark, self.unchecked("audio_segments"))

    def audio_files(self) -> DataFrame:
        return self._declared("audio_files", schemas.RECORDINGS)

    def branch_audio_files(self) -> DataFrame:
        return self._declared("branch_audio_files", schemas.RECORDINGS)

    def emotion_history(self) -> DataFrame:
        return self._declared("emotion_history", schemas.EMOTIONS)

    def insight_history(self) -> DataFrame:
        return self._declared("insight_history", schemas.INSIGHTS_WITHOUT_BILLING)

    def call_registry(self) -> DataFrame:
        return self._declared("call_registry", schemas.REGISTRY)

    def model_responses(self) -> DataFrame:
        return self._declared("model_responses", schemas.RESPONSES)

    def segment_scores(self) -> DataFrame:
        return self._declared("segment_scores", schemas.SCORES)

    def call_reviews(self) -> DataFrame:
        return self._declared("call_reviews", schemas.REVIEWS)

    def emotion_weights(self) -> DataFrame:
        return self._declared("emotion_weights", schemas.EMOTION_WEIGHTS)

    def cue_words(self) -> DataFrame:
        return self._declared("cue_words", schemas.CUE_WORDS)

    def unchecked(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files, without validation."""
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def _declared(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
