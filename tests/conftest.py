import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from tieout.session import build_session


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not found")
    return path


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tieout-tests", {"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-test-ckpt-"))
    yield s


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sql: str, root: str, tables):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()
