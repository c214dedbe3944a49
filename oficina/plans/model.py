"""Dropout model: which enrollments end cancelled, learned from closed enrollments.

Features come from the enrollment's attendance (sessions, presences, justified
absences, the span of its sessions), its class and its student; the
enrollment's own status and closing date are never used.  A Spark ML pipeline
(assembler, scaler, logistic regression) is fitted on closed enrollments outside
the holdout (``pk_matricula % 5 == 0``), saved for scoring later batches, and
used to score every enrollment with attendance.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.functions.dates import age_years
from oficina.functions.text import fold
from oficina.operators.keys import deal, join_small, task_count
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog, write_table

FEATURES = ["sessoes", "taxa", "faltas", "faltas_justificadas", "dias_com_aula", "semanas",
            "capacidade", "idade_inicio", "mes_inicio", "faltas_30d", "taxa_30d"]


def attendance_features(t: Catalog) -> DataFrame:
    """Attendance of each enrollment, repeated rows counted once, from its sessions in order of their day.

    One sort brings copies, the sessions of a day and an enrollment's first day next to each other,
    so a task holds its sessions only once.
    """
    columns = ["fk_matricula", "data_aula", "pk_frequencia", "presente", "motivo_falta"]
    in_order = Window.partitionBy("fk_matricula").orderBy(*columns[1:])
    f = deal(t.raw("tb_frequencia").select(*columns), "fk_matricula") \
        .withColumn("_before", F.lag(F.struct(*columns[1:])).over(in_order)) \
        .withColumn("_d0", F.first("data_aula", ignorenulls=True).over(in_order)) \
        .where(~F.col("_before").eqNullSafe(F.struct(*columns[1:])))
    early = F.datediff("data_aula", "_d0") < 30
    present, new_day = F.col("presente").cast("double"), ~F.col("_before.data_aula").eqNullSafe(F.col("data_aula"))
    return f.groupBy("fk_matricula").agg(
        F.count(F.lit(1)).alias("sessoes"),
        F.avg(present).alias("taxa"),
        F.sum((~F.col("presente")).cast("int")).alias("faltas"),
        F.sum((~F.col("presente") & F.col("motivo_falta").isNotNull()).cast("int"))
        .alias("faltas_justificadas"),
        F.count(F.when(new_day, F.col("data_aula"))).alias("dias_com_aula"),
        (F.datediff(F.max("data_aula"), F.min("data_aula")) / 7.0).alias("semanas"),
        F.sum((early & ~F.col("presente")).cast("int")).alias("faltas_30d"),
        F.avg(F.when(early, present)).alias("taxa_30d"))


def features(t: Catalog) -> DataFrame:
    """One feature row per distinct enrollment with at least one attendance row."""
    m = t.rows("tb_matricula", "fk_aluno", "fk_turma", "data_matricula", "situacao_matricula").dropDuplicates(["pk_matricula"])
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"),
                                   F.col("capacidade_max").alias("capacidade"))
    students = t.rows("tb_aluno", "data_nascimento").withColumnRenamed("pk_aluno", "fk_aluno").dropDuplicates(["fk_aluno"])
    j = join_small(attendance_features(t).withColumnRenamed("fk_matricula", "pk_matricula").join(m, "pk_matricula"), classes, "fk_turma", "left")
    j = deal(j, "fk_aluno", tasks=task_count(m)).join(students, "fk_aluno", "left")
    status = fold("situacao_matricula")
    label = F.when(status == "cancelada", 1.0).when(status == "concluida", 0.0)
    return j.select(
        "pk_matricula", label.alias("label"), *[c for c in FEATURES[:6]],
        F.coalesce(F.col("capacidade").cast("double"), F.lit(0.0)).alias("capacidade"),
        F.coalesce(age_years("data_nascimento", F.col("data_matricula")).cast("double"),
                   F.lit(0.0)).alias("idade_inicio"),
        F.month("data_matricula").cast("double").alias("mes_inicio"),
        "faltas_30d", F.coalesce("taxa_30d", F.lit(0.0)).alias("taxa_30d"))


def holdout(df: DataFrame) -> DataFrame:
    return df.filter(F.col("pk_matricula") % 5 == 0)


def fit(train: DataFrame) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats.fillna(0.0, subset=FEATURES))
    return scored.select("pk_matricula",
                         vector_to_array("probability")[1].alias("prob_cancelamento"))


def dropout_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on labelled enrollments outside the holdout, save the model, write and return scores.

    Without labelled enrollments to learn from, every chance is 0.
    """
    t = Catalog(spark, root)
    target = new_work_dir(spark, "dropout-model")
    feats = features(t).fillna(0.0, subset=FEATURES)
    write_table(feats, target, "atributos")
    feats = spark.read.parquet(f"{target}/atributos.parquet")
    train = feats.filter(F.col("label").isNotNull() & (F.col("pk_matricula") % 5 != 0))
    if train.isEmpty():
        write_table(feats.select("pk_matricula", F.lit(0.0).alias("prob_cancelamento")), target, "escores")
        return spark.read.parquet(f"{target}/escores.parquet")
    model = fit(train)
    model.write().save(f"{target}/modelo")
    write_table(score(PipelineModel.load(f"{target}/modelo"), feats), target, "escores")
    return spark.read.parquet(f"{target}/escores.parquet")
