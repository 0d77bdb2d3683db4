"""Tables whose rows are updated by key, so that an update rewrites only the parts it touches.

A table is cut into a fixed number of parts by a hash of its key. An update writes new copies of
the parts whose keys it names, then one small file that says which folder holds each part. Readers
follow the latest such file, so they see either the whole update or nothing of it, and an update
that died half way can simply be run again. One writer at a time may update a table; folders of
replaced parts stay behind and can be deleted once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trueup.operators.lineage import materialize
from trueup.sources.loads import read_if_exists

PARTS = 64
_PLACES = T.StructType([T.StructField("update", T.LongType()), T.StructField("part", T.IntegerType()),
                        T.StructField("folder", T.StringType())])


class KeyedTable:
    """The table at `path`, with rows of `schema`, updated by the columns `keys`.

    `parts` must stay the same for a table's life. Null is a key value like any other.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], parts: int = PARTS):
        self.spark, self.path, self.schema, self.keys, self.parts = spark, path.rstrip("/"), schema, list(keys), parts

    def _places(self) -> tuple[int, dict[int, str]]:
        """Number of the latest update and the folder of each part that has rows (at most `parts`)."""
        places = read_if_exists(self.spark, f"{self.path}/places", _PLACES)
        if places is None:
            return 0, {}
        latest = places.groupBy("update").agg(F.collect_list(F.struct("part", "folder")).alias("at"))
        row = latest.orderBy(F.desc("update")).first()
        return row["update"], {p: folder for p, folder in row["at"] if folder}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/{folder}/part={p}" for p, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The rows as of the latest update, of some parts or of all."""
        return self._rows({p: f for p, f in self._places()[1].items() if parts is None or p in parts})

    def part_of(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def update(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None) -> list[int]:
        """Bring `changes` into the table; returns the parts rewritten.

        combine: gets the rows now in these parts together with `changes` and returns those to
        keep. Where its result doesn't depend on repeats, updating again changes nothing. Without
        it, changed rows take the place of all rows with the same key.
        """
        names = self.schema.fieldNames()
        changes = materialize(changes.select(*names))
        touched = [r[0] for r in changes.select(self.part_of()).distinct().collect()]
        if not touched:
            return []
        number, places = self._places()
        old = self._rows({p: f for p, f in places.items() if p in touched})
        if combine is None:
            same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.keys]
            new_keys = changes.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
            rows = old.join(new_keys, same, "left_anti").unionByName(changes)
        else:
            rows = combine(old.unionByName(changes)).select(*names)
        self.replace(rows, touched, number, places)
        return sorted(touched)

    def replace(self, rows: DataFrame, parts: list[int], number: int | None = None, places: dict[int, str] | None = None) -> None:
        """Make `rows` the whole content of `parts`; they must belong to these parts."""
        if number is None or places is None:
            number, places = self._places()
        folder = f"rows/{uuid.uuid4().hex}"
        (rows.select(*self.schema.fieldNames()).withColumn("part", self.part_of()).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.path}/{folder}"))
        written = read_if_exists(self.spark, f"{self.path}/{folder}", T.StructType([T.StructField("part", T.IntegerType())]))
        filled = {r[0] for r in written.distinct().collect()}
        now = {p: f for p, f in places.items() if p not in parts} | dict.fromkeys(filled, folder)
        listed = [(number + 1, p, f) for p, f in sorted(now.items())] or [(number + 1, -1, None)]
        # a single file appears at once or not at all
        self.spark.createDataFrame(listed, _PLACES).coalesce(1).write.mode("append").parquet(f"{self.path}/places")
