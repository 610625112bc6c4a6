"""Base class and writer for this package's ``pyspark.ml`` pipeline stages."""

import json
import time

from pyspark.ml.param import Params
from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter

from reelwright.storage import StoragePath


class Stage(Params, DefaultParamsReadable, MLWritable):
    """Base stage that takes its params as keyword arguments and can be saved alone or in a pipeline."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def write(self) -> MLWriter:
        return StageWriter(self)


class StageWriter(MLWriter):
    """Writes the standard MLlib metadata file directly.

    The default writer starts a Python worker per core just to write this one-line file.
    """

    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": f"{type(self.stage).__module__}.{type(self.stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": self.stage.uid,
            "paramMap": {
                param.name: value
                for param, value in self.stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        (StoragePath(self.sparkSession, path) / "metadata" / "part-00000").write_bytes(
            json.dumps(metadata).encode()
        )
