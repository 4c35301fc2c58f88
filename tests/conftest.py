import os

import pytest

from topicsieve.operators.block_join import BROADCAST_BYTES_CONF, TILE_ROWS_CONF
from topicsieve.session import build_session

from .helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["broadcast", "tiles"])
def either_strategy(request, spark):
    """Run a test with both join strategies: broadcast, and tiled with broadcasting disabled."""
    no_broadcast_conf = {
        BROADCAST_BYTES_CONF[0]: "0",
        TILE_ROWS_CONF[0]: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf if request.param == "tiles" else {}):
        yield request.param
