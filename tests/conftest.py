import glob
import os
import tempfile

import duckdb
import pytest

from oficina.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
        s = builder.config("spark.ui.enabled", "false").getOrCreate()
        if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
            s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="oficina-test-"))
    s = local_session()
    yield s


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def get(root: str):
        if root not in cache:
            cache[root] = duck_for(root)
        return cache[root]

    return get
