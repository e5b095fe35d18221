"""Tables written one folder per micro-batch (``{path}/batch_id=N``).

A batch replayed after a restart gets the same input, so it would write the
same rows: a batch folder that already holds a committed write (its
``_SUCCESS`` marker) is kept as it is, and only a partial, uncommitted attempt
of that same batch is replaced.  The table therefore ends up as if every
batch ran once.  Readers see all batches as one table with a ``batch_id``
partition column, and a range of batch ids reads only its folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchTable:
    """A Parquet table partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def committed(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` has been written completely (its ``_SUCCESS`` marker exists).

        Resolving a path checks that it exists without running a job.
        """
        try:
            self.spark.read.text(f"{self._batch_path(batch_id)}/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def write(self, df: DataFrame, batch_id: int, again: bool = False) -> None:
        """Write batch ``batch_id`` unless it is already committed; ``df`` has the table's columns.

        With ``again`` a committed batch is computed and written anew.  The
        output of a stateful query needs that: its state for the batch is only
        saved if the batch runs.
        """
        if self.committed(batch_id) and not again:
            return
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(self._batch_path(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        """Rows of one written batch, without ``batch_id``."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._batch_path(batch_id))

    def among(self, batch_ids: Sequence[int]) -> DataFrame:
        """Rows of the listed written batches, without ``batch_id``."""
        return self.spark.read.schema(self.schema).parquet(*map(self._batch_path, batch_ids))

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Rows with ``batch_id``: all batches, or only ``first..last``.

        A bounded range reads just those batch folders, so a window's cost does
        not grow with the number of batches already written.
        """
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        reader = self.spark.read.schema(full)
        if first is None or last is None:
            df = reader.parquet(self.path)
            if first is not None:
                df = df.where(F.col("batch_id") >= F.lit(first))
            if last is not None:
                df = df.where(F.col("batch_id") <= F.lit(last))
            return df
        ids = range(max(first, 0), last + 1)
        if not ids:
            return self.spark.createDataFrame([], full)
        return reader.option("basePath", self.path).parquet(*[self._batch_path(b) for b in ids])
