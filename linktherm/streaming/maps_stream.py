"""Each round's map drawn once, from a telemetry stream in arrival order.

A point counts if it arrives at most two hours after the end of its ten-minute
window, so once the stream has a row that arrived over two hours after a round's
end, nothing can change that round any more. Each micro-batch

1. keeps its points that count, by round and batch id (a replayed batch replaces
   its own points, nothing else);
2. draws the rounds that became complete with it, from all of their kept points.

So maps do not depend on how arrivals are cut into micro-batches, and a query
restarted after a stop draws what is missing and nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktherm.functions.times import MICROS, round_end, window_end
from linktherm.operators import points as pts
from linktherm.operators import telemetry as tel
from linktherm.plans.rounds import RoundJob, RoundOutputs, overwrite_rounds, read_rounds
from linktherm.plans.stations import PREDICTION_COLUMNS, StationPlan
from linktherm.settings import LATE_ALLOWANCE_SECONDS, PipelineSettings
from linktherm.sources.tables import TELEMETRY
from linktherm.sources.versions import read_if_any
from linktherm.streaming.progress import advance
from linktherm.streaming.telemetry_stream import read_stream

WRITERS = 8  # tasks among which one round's points of a micro-batch are dealt


def run_stream_maps(spark: SparkSession, source: str, folder: str, out: str, checkpoint: str,
                    settings: PipelineSettings | None = None, files_per_trigger: int = 1,
                    allowance_seconds: int = LATE_ALLOWANCE_SECONDS) -> None:
    """Process every available telemetry file under ``source``; draw each complete round into a PNG file and a table row."""
    s = settings or PipelineSettings()
    job = RoundJob(spark, folder, out, s)
    base = StationPlan(spark, settings=s, tables=job.tables)
    kept = f"{job.out.root}/arrived"
    of_window = window_end("ts", s.window_seconds)
    in_time = F.unix_micros("received_at") - F.unix_micros(of_window) <= allowance_seconds * MICROS

    def draw(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if newest is None:
            return
        points = tel.radio_only(batch, s.measurements, (s.field_temperature, s.field_signal)).where(in_time)
        (points.withColumns({"round": F.unix_seconds(round_end(of_window)), "batch_id": F.lit(batch_id)})
         .repartition("round", F.pmod(F.xxhash64("agent_host"), F.lit(WRITERS)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("round", "batch_id").parquet(kept))
        before, now = advance(spark, f"{job.out.root}/progress", batch_id, newest)
        closes = (F.col("round") + allowance_seconds) * MICROS
        complete = spark.read.schema(T.StructType([*TELEMETRY, T.StructField("round", T.LongType())])).parquet(kept).where(
            (closes >= before) & (closes < now)).drop("round", "batch_id")
        plan = StationPlan(spark, settings=s, tables=job.tables, telemetry=complete, metadata_from=base)
        overwrite_rounds(plan.predictions.join(_drawn(spark, job.out), "round_end", "left_anti"), job.out.predictions)
        some = read_rounds(spark, job.out.predictions, plan.predictions.schema).where(
            (F.unix_micros("round_end") >= before - allowance_seconds * MICROS)
            & (F.unix_micros("round_end") < now - allowance_seconds * MICROS))
        job.write_maps(base, some.join(_drawn(spark, job.out), "round_end", "left_anti").select(*PREDICTION_COLUMNS))

    q = (read_stream(spark, source, files_per_trigger).writeStream.foreachBatch(draw)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _drawn(spark: SparkSession, out: RoundOutputs) -> DataFrame:
    return read_if_any(spark, out.maps, "round_end timestamp")


def drawn_maps(spark: SparkSession, out: str) -> DataFrame:
    """The maps drawn so far: round_end, image_name, valid_rows, vmin, vmax, opaque_pixels."""
    files = RoundOutputs(out.rstrip("/"))
    maps = read_if_any(spark, files.maps, "round_end timestamp, image_name string, vmin int, vmax int, opaque_pixels bigint")
    columns = "round_end timestamp, lon double, lat double, air_temp double"
    rows = pts.eligible_rounds(read_if_any(spark, files.predictions, columns)).select("round_end", "valid_rows")
    return maps.join(rows, "round_end").select("round_end", "image_name", "valid_rows", "vmin", "vmax", "opaque_pixels")
