"""Embedding model selection from the Spark session configuration."""

from pyspark.sql import SparkSession

from topicsieve.models.base import TextModel
from topicsieve.models.encoder import TextEncoder
from topicsieve.models.hashing import HashingModel
from topicsieve.models.onnx import OnnxModel
from topicsieve.models.service import ServiceModel

MODEL_CONF_PREFIX = "spark.topicsieve.model"
DEFAULT_SERVICE_MAX_TASKS = 8


def load_configured_model(spark: SparkSession) -> TextModel | None:
    """The model that ``spark.topicsieve.model.*`` describes; None if no ``kind`` is set.

    ``kind`` is 'hashing', 'encoder', 'onnx' or 'service'. All but the first need a ``location``
    (a folder or a URL); the last two also need a ``name`` and a ``vectorLength``.
    """

    def require_conf(name: str) -> str:
        if (value := spark.conf.get(f"{MODEL_CONF_PREFIX}.{name}", None)) is None:
            raise ValueError(f"set {MODEL_CONF_PREFIX}.{name}")
        return value

    match spark.conf.get(f"{MODEL_CONF_PREFIX}.kind", None):
        case None:
            return None
        case "hashing":
            return HashingModel()
        case "encoder":
            return TextEncoder.load(spark, require_conf("location"))
        case "onnx":
            return OnnxModel(
                require_conf("location"),
                require_conf("name"),
                int(require_conf("vectorLength")),
            )
        case "service":
            return ServiceModel(
                require_conf("location"),
                require_conf("name"),
                int(require_conf("vectorLength")),
            )
        case other:
            raise ValueError(f"unknown kind of model: {other!r}")


def get_max_model_tasks(spark: SparkSession) -> int | None:
    """How many tasks may call the model at once: ``spark.topicsieve.model.maxTasks``.

    A service is shared, so it has a limit by default. Other models run inside their task.
    """
    default = (
        DEFAULT_SERVICE_MAX_TASKS
        if spark.conf.get(f"{MODEL_CONF_PREFIX}.kind", None) == "service"
        else None
    )
    limit = spark.conf.get(f"{MODEL_CONF_PREFIX}.maxTasks", None)
    return int(limit) if limit else default
