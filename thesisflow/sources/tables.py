"""Access to the input tables of a deployment, stored as Parquet by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "etd_archives", "inv_objects", "inv_ingests", "feed_lines", "gateway_responses",
    "vendor_files", "vendor_shipments", "deliveries", "exclusions", "external_items", "file_listings",
    "campuses", "subjects",
)


class Tables:
    """Lazily opened input tables below one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self[name]
