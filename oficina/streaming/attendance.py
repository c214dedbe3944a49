"""Attendance as a stream: one accepted row per enrollment and session date, and live rates.

Rows arrive in recording order.  Within a micro-batch the first arrival of each
(enrollment, date) key is found among the rows of its enrollment, where keys taken by
earlier batches, read from what those batches wrote, count as first.  Late rows (recorded
months after the session) are ordinary arrivals and revise their own month.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.functions.dates import month_of
from oficina.operators.keys import deal, join_small
from oficina.schema import SCHEMAS
from oficina.session import new_work_dir
from oficina.sources.replay import arrival_bounds, arriving_slices
from oficina.sources.tables import Catalog
from oficina.streaming.batches import batch_months, batch_tasks, earlier, read_all, run_available, write_batch

KEY = ["fk_matricula", "data_aula"]
MONTH = ["fk_matricula", "mes_referencia"]
COLUMNS = SCHEMAS["tb_frequencia"].fieldNames()


def _with_first(rows: DataFrame, taken: DataFrame | None, tasks: int | None = None) -> DataFrame:
    """``rows`` with ``_is_first``: accepted so far, and the first such arrival of a key not taken before.

    Taken keys join the rows as arrivals before all others, so that one shuffle by enrollment
    brings together all that has to be compared.
    """
    rows = rows.withColumn("_taken", F.lit(False))
    if taken is not None:
        rows = rows.unionByName(taken.select(*KEY, F.lit(True).alias("_taken")), allowMissingColumns=True)
    open_ = F.col("_taken") | F.col("reject_reason").isNull()
    pos = F.struct(~F.col("_taken"), "data_criacao", "pk_frequencia")
    first = F.min(F.when(open_, pos)).over(Window.partitionBy(*KEY))
    return deal(rows, "fk_matricula", tasks=tasks).withColumn("_is_first", open_ & (pos == first)).where("not _taken").drop("_taken")


class AttendanceIngest:
    """foreachBatch handler: checks, first arrival per key, accepted and quarantined rows."""

    def __init__(self, spark: SparkSession, t: Catalog, out: str):
        self.spark = spark
        self.enrollments = t.raw("tb_matricula").select(
            F.col("pk_matricula").alias("fk_matricula")).distinct().withColumn("_m", F.lit(True))
        self.grants = t.raw("tb_repasse").select(
            F.col("pk_repasse").alias("fk_repasse")).distinct().withColumn("_r", F.lit(True))
        self.accepted = f"{out}/tb_frequencia"
        self.quarantine = f"{out}/tb_frequencia_quarentena"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tasks = batch_tasks(batch)
        rows = deal(batch, "fk_matricula", tasks=tasks).distinct()
        rows = join_small(join_small(rows, self.enrollments, "fk_matricula", "left"),
                          self.grants, "fk_repasse", "left")
        reason = (F.when(F.col("_m").isNull(), F.lit("matricula"))
                  .when(F.col("fk_repasse").isNotNull() & F.col("_r").isNull(), F.lit("repasse"))
                  .when(F.length("motivo_falta") > 100, F.lit("motivo")))
        rows = rows.withColumn("reject_reason", reason).drop("_m", "_r") \
            .withColumn("mes_referencia", month_of("data_aula"))
        months = batch_months(batch.select(month_of("data_aula").alias("mes_referencia")))
        rows = _with_first(rows, earlier(self.spark, self.accepted, batch_id, months), tasks).persist(StorageLevel.DISK_ONLY)
        write_batch(rows.where("_is_first").select(*COLUMNS, "mes_referencia").hint("rebalance", "mes_referencia"), self.accepted, batch_id, ["mes_referencia"])
        rejected = rows.where("not _is_first").withColumn("reject_reason", F.coalesce("reject_reason", F.lit("repetida")))
        write_batch(rejected.select(*COLUMNS, "reject_reason"), self.quarantine, batch_id)
        rows.unpersist()


class AttendanceRates:
    """foreachBatch handler keeping (enrollment, month) counts current, late rows included.

    Its state is one row per enrollment and month: the days counted so far and those attended,
    a bit each.  So a batch reads far fewer rows of state than there were sessions.
    """

    def __init__(self, spark: SparkSession, t: Catalog, out: str):
        self.spark = spark
        self.enrollments = t.raw("tb_matricula").select(
            F.col("pk_matricula").alias("fk_matricula")).distinct()
        self.days = f"{out}/dias"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("pk_frequencia", *KEY, "presente", "data_criacao")
        rows = join_small(deal(rows, "fk_matricula", tasks=batch_tasks(batch)), self.enrollments, "fk_matricula", "left_semi")
        arrival = F.row_number().over(Window.partitionBy(*KEY).orderBy("data_criacao", "pk_frequencia"))
        new = day_bits(rows.withColumn("_arrival", arrival).where("_arrival = 1")).persist(StorageLevel.DISK_ONLY)
        before = earlier(self.spark, self.days, batch_id, batch_months(new))
        if before is None:
            now = new
        else:
            bits = ["dias", "presentes"]
            known = before.select(*MONTH, *[F.col(c).alias(f"_{c}") for c in bits])
            now = new.unionByName(known, allowMissingColumns=True).groupBy(*MONTH).agg(
                *[F.bit_or(c).alias(c) for c in (*bits, *[f"_{c}" for c in bits])]).where("dias is not null")
            seen, attended = [F.coalesce(f"_{c}", F.lit(0).cast("long")) for c in bits]
            now = now.select(*MONTH, seen.bitwiseOR(F.col("dias")).alias("dias"),  # a day counted before stays as it was
                             attended.bitwiseOR(F.col("presentes").bitwiseAND(F.bitwise_not(seen))).alias("presentes"))
        write_batch(now.hint("rebalance", "mes_referencia"), self.days, batch_id, ["mes_referencia"])
        new.unpersist()


def day_bits(sessions: DataFrame) -> DataFrame:
    """For each enrollment and month the days with a session, ``dias``, and those attended, ``presentes``.

    Bit 1 stands for the first day of the month.
    """
    day = F.expr("shiftleft(1L, coalesce(day(data_aula), 0))")
    return sessions.groupBy("fk_matricula", month_of("data_aula").alias("mes_referencia")).agg(
        F.bit_or(day).alias("dias"), F.bit_or(F.when(F.col("presente"), day).otherwise(0)).alias("presentes"))


def rates_view(days: DataFrame, threshold: int = 75) -> DataFrame:
    """Counts and rate of each enrollment and month, from the days written by all batches."""
    total, attended = F.bit_count("dias").cast("long"), F.bit_count("presentes").cast("long")
    cur = days.groupBy(*MONTH).agg(F.bit_or("dias").alias("dias"), F.bit_or("presentes").alias("presentes")) \
        .select(*MONTH, total.alias("total_aulas"), attended.alias("presencas"))
    tenths = F.expr("(2000 * presencas + total_aulas) div (2 * total_aulas)")  # exact, halves up
    rate = (tenths.cast("decimal(4,0)") / 10).cast("decimal(4,1)")
    return cur.select(*MONTH, "total_aulas", "presencas", (F.col("total_aulas") - F.col("presencas")).alias("ausencias"),
                      rate.alias("taxa_presenca_pct"),
                      (rate < F.lit(threshold)).cast("int").alias("fl_risco_evasao"))


def replay(spark: SparkSession, root: str, handler_of, slices: int = 6) -> str:
    """Replay ``tb_frequencia`` through a handler, a slice of arrivals at a time.

    The stream stops after each slice and goes on from its checkpoint with the next.
    Returns the output folder.
    """
    t = Catalog(spark, root)
    work = new_work_dir(spark, "stream")
    landing, checkpoint, out = f"{work}/chegada", f"{work}/checkpoint", f"{work}/saida"
    raw = t.raw("tb_frequencia")
    cuts = arrival_bounds(raw, "data_criacao", slices)
    handler = handler_of(spark, t, out)
    for _ in arriving_slices(raw, "data_criacao", landing, cuts):
        run_available(spark, landing, SCHEMAS["tb_frequencia"], checkpoint, handler)
    return out


def ingest_attendance_stream(spark: SparkSession, root: str, slices: int = 6) -> DataFrame:
    """Accepted attendance after streaming the whole table in arrival order."""
    out = replay(spark, root, AttendanceIngest, slices)
    return read_all(spark, f"{out}/tb_frequencia", SCHEMAS["tb_frequencia"]).select(*COLUMNS)



def attendance_rate_stream(spark: SparkSession, root: str, threshold: int = 75,
                           slices: int = 6) -> DataFrame:
    """Monthly counts and rate per enrollment, kept current while attendance streams in."""
    out = replay(spark, root, AttendanceRates, slices)
    days = "fk_matricula long, dias long, presentes long, batch int, mes_referencia string"
    return rates_view(read_all(spark, f"{out}/dias", days), threshold)
