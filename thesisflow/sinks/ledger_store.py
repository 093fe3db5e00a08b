"""Ledgers kept between jobs: numbered versions of a set of tables, and the file that names the current one.

A job writes the next version beside the current one and then publishes it by renaming one small file.  Readers find
either the old set of tables or the new one, never a mixture, and a job that fails before that step changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Version:
    """A published set of ledgers: its number, its folder and the last day of input that it covers."""

    number: int
    folder: str
    as_of: dt.date


class LedgerStore:
    """The published versions below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _hadoop_path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def current(self) -> Version | None:
        """The version published last; None while there is none."""
        root = self._hadoop_path("published")
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
        numbers = [int(n) for n in names if n.isdigit()]
        if not numbers:
            return None
        folder, as_of = self.spark.read.text(f"{self.path}/published/{max(numbers):012d}").first()[0].split("\t")
        return Version(max(numbers), f"{self.path}/versions/{folder}", dt.date.fromisoformat(as_of))

    def read(self, ledger: str) -> DataFrame:
        """A table of the current version."""
        version = self.current()
        if version is None:
            raise RuntimeError(f"no ledgers are published below {self.path}")
        return self.spark.read.parquet(f"{version.folder}/{ledger}")

    def new_folder(self) -> str:
        """Where the next version's tables may be written; nobody reads them before they are published."""
        return f"{self.path}/versions/{uuid.uuid4().hex}"

    def publish(self, folder: str, as_of: dt.date, base: Version | None) -> None:
        """Make ``folder`` the version after ``base``; fails if another job has published one since."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        name = folder.rsplit("/", 1)[-1]
        draft = self._hadoop_path(f"published/_{name}")
        out = draft.getFileSystem(conf).create(draft, False)
        out.write(f"{name}\t{as_of.isoformat()}".encode())
        out.close()
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf)
        files.rename(draft, self._hadoop_path(f"published/{(base.number if base else 0) + 1:012d}"), no_options)
