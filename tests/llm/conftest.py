import pytest
from pyspark.sql import SparkSession

from topicsieve.llm.batches import ARROW_BATCH_BYTES


@pytest.fixture(autouse=True, scope="module")
def own_batch_size():
    """Unset the Arrow batch size that these operators set, so it cannot leak into other tests."""
    yield
    if session := SparkSession.getActiveSession():
        session.conf.unset(ARROW_BATCH_BYTES[0])
