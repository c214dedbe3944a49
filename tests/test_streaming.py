"""Streaming jobs: the final state equals the batch result, whatever the batch sizes."""

import pytest
from pyspark.sql import functions as F

from oficina.plans import loads
from oficina.schema import SCHEMAS
from oficina.sources import replay
from oficina.sources.tables import Catalog
from oficina.streaming import attendance as st
from tests.compare import normalized, sort_key
from tests.conftest import scale_dir


@pytest.mark.parametrize("slices", [1, 5])
def test_attendance_stream_equals_batch_load(spark, slices):
    root = scale_dir("sf0.01")
    streamed = st.ingest_attendance_stream(spark, root, slices=slices)
    batch = loads.judged(Catalog(spark, root), "tb_frequencia").filter(
        F.col("reject_reason").isNull()).drop("reject_reason")
    a = sorted(normalized(streamed.collect()), key=sort_key)
    b = sorted(normalized(batch.collect()), key=sort_key)
    assert a == b


def test_rate_stream_equals_batch_counts(spark, duck):
    root = scale_dir("sf0.01")
    got = sorted(normalized(st.attendance_rate_stream(spark, root, slices=4).collect()),
                 key=sort_key)
    want = duck(root).sql("""
        WITH f AS (SELECT DISTINCT * FROM tb_frequencia
                   WHERE fk_matricula IN (SELECT pk_matricula FROM tb_matricula)),
        r AS (SELECT *, row_number() OVER (PARTITION BY fk_matricula, data_aula
                                           ORDER BY data_criacao, pk_frequencia) AS rn FROM f),
        g AS (SELECT fk_matricula, strftime(data_aula, '%Y-%m') AS mes, count(*) AS n,
                     sum(CASE WHEN presente THEN 1 ELSE 0 END) AS p FROM r WHERE rn = 1 GROUP BY ALL)
        SELECT fk_matricula, mes, n, p, n - p, CAST(((2000 * p + n) // (2 * n)) / 10 AS DECIMAL(4, 1)),
               CASE WHEN (2000 * p + n) // (2 * n) < 750 THEN 1 ELSE 0 END FROM g""").fetchall()
    assert got == sorted(normalized(want), key=sort_key)


def test_enrollment_stream_equals_batch_load(spark):
    from oficina.streaming import enrollment
    root = scale_dir("sf0.01")
    streamed = {r[0]: r[1] for r in enrollment.ingest_enrollment_stream(spark, root, slices=3)
                .select("pk_matricula", "reject_reason").collect()}
    batch = {r[0]: r[1] for r in loads.judged_enrollments(Catalog(spark, root))
             .select("pk_matricula", "reject_reason").collect()}
    assert streamed == batch


def test_state_of_batches_that_accept_nothing(spark, tmp_path):
    from oficina.streaming import batches

    path = str(tmp_path / "state")
    rows = spark.createDataFrame([(1, "2025-03")], "pk long, mes_referencia string")
    assert batches.earlier(spark, path, 0) is None
    batches.write_batch(rows.limit(0), path, 0, ["mes_referencia"])
    assert batches.earlier(spark, path, 1) is None
    assert batches.read_all(spark, path, rows.schema).count() == 0
    batches.write_batch(rows, path, 1, ["mes_referencia"])
    assert [r["pk"] for r in batches.earlier(spark, path, 2).collect()] == [1]


def test_rate_state_has_a_row_for_each_month_not_for_each_session(spark, tmp_path):
    import datetime as dt

    schema = SCHEMAS["tb_frequencia"]
    row = lambda pk, m, day, there, hour: (pk, m, None, day, there, None, dt.datetime(2025, 6, 1, hour))
    march = [dt.date(2025, 3, d) for d in range(1, 32)]
    first = [row(d.day, 1, d, d.day > 10, 1) for d in march[:30]] + [row(40, 1, march[0], True, 2), row(41, 9, march[0], True, 1)]
    late = [row(50, 1, march[30], True, 3), row(51, 1, march[4], True, 3), row(52, 2, march[4], False, 3)]
    enrollments = spark.createDataFrame([(1,), (2,)], "pk_matricula long")
    handle = st.AttendanceRates(spark, Catalog(spark, frames={"tb_matricula": enrollments}), str(tmp_path))
    for n, rows in enumerate([first, late + late[:1]]):
        handle(spark.createDataFrame(rows, schema), n)
    state = [spark.read.parquet(str(x)) for x in tmp_path.iterdir()]
    assert sum(x.count() for x in state) == 3  # enrollment 1 in both batches, enrollment 2 in the second
    got = {tuple(r) for r in st.rates_view(state[0]).select("fk_matricula", "total_aulas", "presencas", "ausencias", "fl_risco_evasao").collect()}
    assert got == {(1, 31, 21, 10, 1), (2, 1, 0, 1, 1)}


def test_slices_hold_all_rows_in_arrival_order(spark, tmp_path):
    rows = spark.range(1000).select("id", F.timestamp_seconds(1_700_000_000 + F.col("id") * 1800).cast("timestamp_ntz").alias("at"))
    cuts = replay.arrival_bounds(rows, "at", 4)
    landing, seen = str(tmp_path / "landing"), []
    for _ in replay.arriving_slices(rows, "at", landing, cuts):
        seen.append(sorted(r["id"] for r in spark.read.parquet(landing).collect()))
    assert [len(x) for x in seen] == pytest.approx([250, 500, 750, 1000], abs=3)
    assert all(x == list(range(len(x))) for x in seen) and len(seen[-1]) == 1000
