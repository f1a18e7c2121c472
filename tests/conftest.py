import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

# Python renders Spark timestamps in the process time zone; keep it UTC like the session.
os.environ["TZ"] = "UTC"
time.tzset()

from swiftreply.session import build_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="swiftreply-tests-")
    session = build_session(
        "local[*]",
        app_name="swiftreply-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="swiftreply-scratch-")
