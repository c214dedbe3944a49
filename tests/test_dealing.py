"""What one task takes doesn't grow with a table."""

import datetime as dt

from pyspark.sql import functions as F

from oficina.operators import keys
from oficina.plans import loads, marts, model
from oficina.plans.warehouse import Warehouse
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from oficina.streaming.attendance import _with_first

DAY = dt.date(2025, 3, 1)


def written(spark, enrollments):
    """Sessions made up for the test: 30 of each enrollment, every tenth one stored twice."""
    root = new_work_dir(spark, "dealing")
    n = enrollments * 30
    rows = spark.range(n + n // 10).select(F.when(F.col("id") < n, F.col("id")).otherwise((F.col("id") - n) * 10).alias("k")).select(
        F.col("k").alias("pk_frequencia"), (F.col("k") % enrollments).alias("fk_matricula"), F.lit(None).cast("long").alias("fk_repasse"),
        F.date_add(F.lit(DAY), (F.col("k") / enrollments).cast("int")).alias("data_aula"), (F.col("k") % 3 > 0).alias("presente"),
        F.lit(None).cast("string").alias("motivo_falta"), F.lit(dt.datetime(2025, 6, 1)).cast("timestamp_ntz").alias("data_criacao"))
    rows.write.parquet(f"{root}/tb_frequencia.parquet")
    spark.range(enrollments).select(F.col("id").alias("pk_matricula")).write.parquet(f"{root}/tb_matricula.parquet")
    spark.range(1).select(F.col("id").alias("pk_repasse")).write.parquet(f"{root}/tb_repasse.parquet")
    return root


def shuffles(df):
    """The keys by which the plan of ``df`` shuffles rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


def largest(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_that_drop_copies_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_BYTES", 20_000)
    few, many = (Catalog(spark, written(spark, n)).rows("tb_frequencia", "fk_matricula", "presente") for n in (2_000, 20_000))
    assert (few.count(), many.count()) == (60_000, 600_000)
    assert largest(many) < 2 * largest(few)


def test_attendance_rates_are_counted_where_the_sessions_lie(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_BYTES", 20_000)
    rates = marts._enrollment_month_rates(Catalog(spark, written(spark, 2_000)))
    assert not [keys_ for keys_ in shuffles(rates) if "pk_frequencia" in keys_ or "_groupingexpression" in keys_]
    assert rates.agg(F.sum("n")).first()[0] == 60_000


def test_features_come_from_one_shuffle_of_the_sessions(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_BYTES", 20_000)
    found = model.attendance_features(Catalog(spark, written(spark, 2_000)))
    assert len(shuffles(found)) == 1 and found.count() == 2_000
    one = found.where("fk_matricula = 0").first()  # its sessions 0, 2000, ... lie on 30 days in a row; every tenth session is stored twice
    absent = sum(k * 2_000 % 3 == 0 for k in range(30))
    assert (one["sessoes"], one["dias_com_aula"], one["faltas"], one["faltas_30d"]) == (30, 30, absent, absent)


def test_sessions_are_judged_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_BYTES", 20_000)
    judged = loads.judged(Catalog(spark, written(spark, 2_000)), "tb_frequencia")
    assert len(shuffles(judged)) <= 3  # one of the sessions, one for each parent table
    assert judged.where("reject_reason is null").count() == 60_000


def test_first_arrivals_of_a_batch_are_found_after_one_shuffle(spark):
    """Made up for the test: the first key is taken, the second comes twice, the third is refused and comes again."""
    rows = spark.createDataFrame([(1, 1, DAY, 5, None), (2, 2, DAY, 7, None), (3, 2, DAY, 6, None), (4, 3, DAY, 1, "motivo"), (5, 3, DAY, 2, None)],
                                 "pk_frequencia long, fk_matricula long, data_aula date, data_criacao long, reject_reason string")
    first = _with_first(rows, rows.where("pk_frequencia = 1").select("fk_matricula", "data_aula"))
    assert len(shuffles(first)) == 1
    assert {r["pk_frequencia"] for r in first.where("_is_first").collect()} == {3, 5} and first.count() == 5


def test_a_month_of_a_fact_fills_some_files_not_one_for_every_task(spark, monkeypatch):
    root = written(spark, 2_000)
    monkeypatch.setattr(keys, "TASK_BYTES", 20_000)
    wh = Warehouse(spark, new_work_dir(spark, "files"))
    rows = spark.read.parquet(f"{root}/tb_frequencia.parquet").select(
        F.col("pk_frequencia").alias("nk_frequencia"), F.date_format("data_aula", "yyyy-MM").alias("mes_referencia"))
    tasks = keys.task_count(rows)
    wh._append_by_month("ft_frequencia", rows.repartition(tasks), "nk_frequencia")
    assert len(wh.table("ft_frequencia").inputFiles()) < tasks and wh.table("ft_frequencia").count() == rows.count()


def test_rows_are_dealt_over_no_fewer_tasks_than_the_planner_takes(spark):
    rows, usual = spark.range(100), int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert keys.deal(rows, "id", tasks=2).rdd.getNumPartitions() == max(2, usual) > 2
    assert keys.deal(rows, "id", tasks=usual + 5).rdd.getNumPartitions() == usual + 5
    assert keys.deal(rows, "id", tasks=1) is rows
