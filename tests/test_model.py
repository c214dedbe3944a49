"""The dropout model ranks held-out enrollments better than chance."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from oficina.plans import model
from oficina.sources.tables import Catalog
from tests.conftest import scale_dir


def test_holdout_auc_and_coverage(spark):
    root = scale_dir("sf0.01")
    scores = model.dropout_model(spark, root)
    t = Catalog(spark, root)
    with_att = t["tb_frequencia"].select("fk_matricula").distinct().join(
        t["tb_matricula"].select(F.col("pk_matricula").alias("fk_matricula")).distinct(),
        "fk_matricula", "left_semi")
    assert scores.count() == with_att.count()
    assert scores.filter((F.col("prob_cancelamento") < 0) | (F.col("prob_cancelamento") > 1)).count() == 0
    labels = model.features(t).select("pk_matricula", "label").filter(F.col("label").isNotNull())
    held = model.holdout(labels).join(scores, "pk_matricula")
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob_cancelamento", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.6, auc
