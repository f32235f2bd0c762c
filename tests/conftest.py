import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reviewlake.session import ensure_checkpoint_dir


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 datasets (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("reviewlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="reviewlake-ckpt-"))
    yield session


@pytest.fixture(params=["odd", "sf0.001"])
def dataset(request) -> str:
    return os.path.join(data_root(), request.param)
