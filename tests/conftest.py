import os
import time
from pathlib import Path
from uuid import uuid4

import pytest

from tests.settings import force_large_data_plans
from tillhouse.session import build_session, local_mode_settings
from tillhouse.sources.database import Database
from tillhouse.storage.lake import Lake

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark converts timestamps to and from Python using the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **local_mode_settings(8),
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    session = build_session("tillhouse tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def extracts_at():
    """Return a function that maps a scale factor to its sample extract directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark):
    with force_large_data_plans(spark):
        yield


@pytest.fixture
def database(spark, tmp_path_factory):
    """Create an embedded in-memory database with a ``gold`` schema, using Spark's bundled Derby."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    db = Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3)
    db.execute("CREATE SCHEMA gold")
    return db
