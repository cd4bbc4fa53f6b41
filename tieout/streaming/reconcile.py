"""Continuous reconciliation while both extracts keep arriving.

Every break except NO_LEGACY_ID depends only on the source rows with one
trade id and the target rows carrying that id as legacy id.  So each
micro-batch:

1. stores its new source and target rows (batch-keyed, replay-safe);
2. takes the match keys it touched (new source ids, new legacy ids);
3. re-runs the standard checks for just those keys over everything delivered
   so far, and stores the result as the keys' newest version;
4. stores NO_LEGACY_ID breaks of new blank-id targets, which never change.

The current register is the newest version of every key plus the blank-id
breaks.  A late target therefore retracts an earlier MISSING_IN_TARGET and a
late duplicate adds its breaks; a restart replays from the stream checkpoint.
It is kept as a table, ``register`` in the state folder, that takes in the
stored results every few batches and at the end of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout import schemas
from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.plans import reconcile as R
from tieout.sources import store
from tieout.streaming.sink import read_batches, run_to_end, write_batch

KEYED_BREAKS = T.StructType([T.StructField("match_key", T.StringType())] + list(schemas.BREAKS.fields))
REGISTER = T.StructType(list(KEYED_BREAKS.fields) + [T.StructField("through_batch", T.LongType())])
KEYS = T.StructType([T.StructField("match_key", T.StringType())])

_SRC_FIELDS = [f.name for f in schemas.SOURCE_TRADES.fields]
_TGT_FIELDS = [f.name for f in schemas.TARGET_TRADES.fields]


def tagged(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Both extracts as one stream of ``(kind, src, tgt)`` rows."""
    s = src.select(F.lit("S").alias("kind"), F.struct(*_SRC_FIELDS).alias("src"),
                   F.lit(None).cast(schemas.TARGET_TRADES).alias("tgt"))
    t = tgt.select(F.lit("T").alias("kind"), F.lit(None).cast(schemas.SOURCE_TRADES).alias("src"),
                   F.struct(*_TGT_FIELDS).alias("tgt"))
    return s.unionByName(t)


class StreamingReconciler:
    """State folders of one continuous reconciliation under ``state``."""

    def __init__(self, spark: SparkSession, state: str, account_map: DataFrame, security_map: DataFrame,
                 cfg: ReconConfig = STANDARD, register_every: int = 16):
        self.spark, self.state, self.cfg = spark, state.rstrip("/"), cfg
        self.register_every = register_every
        self.account_map, self.security_map = account_map, security_map

    def delivered(self, kind: str, besides: int | None = None) -> DataFrame:
        """All rows stored so far, without those of the batch ``besides``."""
        schema = schemas.SOURCE_TRADES if kind == "source" else schemas.TARGET_TRADES
        rows = read_batches(self.spark, f"{self.state}/{kind}", schema)
        return (rows if besides is None else rows.where(F.col("batch_id") != besides)).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        new_src = batch.where(F.col("kind") == "S").select("src.*")
        new_tgt = batch.where(F.col("kind") == "T").select("tgt.*")
        write_batch(new_src, f"{self.state}/source", batch_id)
        write_batch(new_tgt, f"{self.state}/target", batch_id)
        # From here on the stored rows are read, not the stream's input again.
        new_src = spark.read.schema(schemas.SOURCE_TRADES).parquet(f"{self.state}/source/batch_id={batch_id}")
        new_tgt = spark.read.schema(schemas.TARGET_TRADES).parquet(f"{self.state}/target/batch_id={batch_id}")
        keys = new_src.select(F.col("source_trade_id").alias("match_key")).unionByName(
            new_tgt.where(~is_blank_id(F.col("legacy_trade_id"))).select(F.col("legacy_trade_id").alias("match_key"))
        ).distinct()
        write_batch(keys, f"{self.state}/keys", batch_id)
        keys = spark.read.parquet(f"{self.state}/keys/batch_id={batch_id}")

        # The batch's own rows have their keys in ``keys``; only earlier deliveries are searched for them.
        src = new_src.where(F.col("source_trade_id").isNotNull()).unionByName(self.delivered("source", batch_id).join(
            keys, F.col("source_trade_id") == F.col("match_key"), "left_semi"))
        tgt = new_tgt.where(~is_blank_id(F.col("legacy_trade_id"))).unionByName(self.delivered("target", batch_id).join(
            keys, F.col("legacy_trade_id") == F.col("match_key"), "left_semi"))
        breaks = R.reconcile(src, tgt, self.account_map, self.security_map, self.cfg) \
            .where(F.col("break_code") != "NO_LEGACY_ID")
        keyed = breaks.select(
            F.col("source_trade_id").alias("match_key"), *schemas.BREAKS.fieldNames())
        write_batch(keyed, f"{self.state}/keyed_breaks", batch_id)
        blanks = R.no_legacy_id_breaks(R.targets_in_window(new_tgt, self.cfg))
        write_batch(blanks, f"{self.state}/blank_breaks", batch_id)

        if (batch_id + 1) % self.register_every == 0:
            self.update_register()

    def _register(self) -> tuple[DataFrame, int]:
        """The register table and the last batch it holds, -1 if none."""
        path = f"{self.state}/register"
        if not store.has_versions(self.spark, path):
            return self.spark.createDataFrame([], REGISTER), -1
        table = store.read(self.spark, path)
        through = table.agg(F.max("through_batch")).first()[0]
        return table, -1 if through is None else through

    def _newer(self, name: str, schema: T.StructType, through: int) -> DataFrame:
        return read_batches(self.spark, f"{self.state}/{name}", schema).where(F.col("batch_id") > through)

    def _merged(self, table: DataFrame, through: int) -> DataFrame:
        """``table`` with the results of all batches after ``through``; reads no others."""
        newest = self._newer("keys", KEYS, through).groupBy("match_key").agg(F.max("batch_id").alias("batch_id"))
        keyed = self._newer("keyed_breaks", KEYED_BREAKS, through).join(newest, ["match_key", "batch_id"], "left_semi")
        blanks = self._newer("blank_breaks", schemas.BREAKS, through).withColumn("match_key", F.lit(None).cast("string"))
        columns = KEYED_BREAKS.fieldNames()
        return table.join(newest, "match_key", "left_anti").select(*columns).unionByName(
            keyed.select(*columns)).unionByName(blanks.select(*columns))

    def update_register(self) -> None:
        """Take the results of all batches since the last update into the register table."""
        table, through = self._register()
        touched = self._newer("keys", KEYS, through).select("batch_id").unionByName(
            self._newer("blank_breaks", schemas.BREAKS, through).select("batch_id"))
        last = touched.agg(F.max("batch_id")).first()[0]
        if last is not None:
            merged = self._merged(table, through).withColumn("through_batch", F.lit(last).cast("long"))
            store.publish(self.spark, merged, f"{self.state}/register")

    def current_register(self) -> DataFrame:
        """Breaks as of the last finished batch: the register table and what came after it."""
        return self._merged(*self._register()).select(*schemas.BREAKS.fieldNames())

    def run(self, source_path: str, target_path: str, max_files_per_trigger: int = 32) -> DataFrame:
        rs = self.spark.readStream
        src = rs.schema(schemas.SOURCE_TRADES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
        tgt = rs.schema(schemas.TARGET_TRADES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(target_path)
        run_to_end(tagged(src, tgt).writeStream.foreachBatch(self.process), f"{self.state}/checkpoint")
        self.update_register()
        return self.current_register()
