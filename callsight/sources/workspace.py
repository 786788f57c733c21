"""Scratch space for running jobs without touching live tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from callsight.sources.shared import get_shared_folder
from callsight.sources.tables import Table


class Workspace:
    """A uniquely named database and folder inside the cluster's shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.database = f"callsight_{uuid.uuid4().hex}"
        self.folder = f"{get_shared_folder(spark)}/{self.database}"
        spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
            {"name": self.database, "folder": self.path("tables")},
        )

    def path(self, name: str) -> str:
        """Return a path in the workspace, e.g. for a stream checkpoint or a saved model."""
        return f"{self.folder}/{name}"

    def table(self, name: str, starting_as: DataFrame | None = None) -> Table:
        """Return a table in the workspace, seeded with a copy of ``starting_as`` if provided."""
        table = Table(self.spark, f"{self.database}.{name}")
        if starting_as is not None:
            table.append(starting_as)
        return table
