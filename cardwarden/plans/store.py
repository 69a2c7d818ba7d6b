"""Tables that grow run by run, and markers of finished steps, under one folder of shared storage.

A step writes its rows as Spark partitions named by run and leaves a marker
when all of them are there.  Readers name the runs that they want, taken from
the markers, so rows of an unfinished step are never seen.  A step that was cut
short is repeated and replaces its own partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows, known as such to Spark's optimizer, which drops the joins and unions with it."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class Store:
    """Partitioned tables and step markers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._read: dict[str, dict] = {}

    def exists(self, *parts: str) -> bool:
        return self.exists_at("/".join([self.root, *parts]))

    def exists_at(self, path: str) -> bool:
        return bool(self._files.exists(self._path(path)))

    def put(self, df: DataFrame, table: str, *order: str) -> None:
        """Write rows under their ``run``, sorted by ``order``; what a repeated step left there before is replaced."""
        # Rebalancing gives each run few files, and splits a run too large for one.
        df.hint("rebalance", "run").sortWithinPartitions("run", *order).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{self.root}/{table}")

    def rows(self, table: str, schema: T.StructType, runs: Collection[str]) -> DataFrame:
        """The rows of some runs with their ``run``; other partitions are not read."""
        schema = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        if not runs or not self.exists(table):
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").where(F.col("run").isin(sorted(runs)))

    def mark(self, step: str, content: dict) -> None:
        """Record a finished step.  The marker is renamed into place, so it is seen whole or not at all."""
        part, target = self._path(f"{self.root}/_parts/{uuid.uuid4().hex}"), self._path(f"{self.root}/_steps/{step}")
        out = self._files.create(part, False)
        try:
            out.write(bytearray(json.dumps(content).encode("utf-8")))
        finally:
            out.close()
        self._files.mkdirs(target.getParent())
        if not self._files.rename(part, target):
            raise OSError(f"could not record {step}")

    def marks(self, kind: str) -> dict[str, dict]:
        """Finished steps whose names begin with ``kind``, in the order of their names."""
        folder = self._path(f"{self.root}/_steps")
        names = [s.getPath().getName() for s in self._files.listStatus(folder)] if self._files.exists(folder) else []
        for name in set(names) - self._read.keys():
            stream = self._files.open(self._path(f"{self.root}/_steps/{name}"))
            try:
                self._read[name] = json.loads(str(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            finally:
                stream.close()
        return {name: self._read[name] for name in sorted(names) if name.startswith(kind)}

    def move(self, source: str, target: str) -> int:
        """Move a file to a place that is free, and return its length; a file that is there already stays."""
        old, new = self._path(source), self._path(target)
        if not self._files.exists(new):
            self._files.mkdirs(new.getParent())
            if not self._files.rename(old, new):
                raise OSError(f"could not move {source}")
        return int(self._files.getFileStatus(new).getLen())
