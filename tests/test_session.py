import time

from pyspark.sql import functions as F

from oficina.session import SHUFFLE_CLEANUP, cut


def test_cut_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {x for x in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in x}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, "false")
    rows = cut(spark.range(20_000).repartition(4, "id").groupBy((F.col("id") % 100).alias("k")).count())
    until = time.time() + 20  # files go in the background
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == setting
    assert rows.agg(F.sum("count")).first()[0] == 20_000
