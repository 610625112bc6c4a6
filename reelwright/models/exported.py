"""Batch inference with an externally trained text encoder exported to ONNX. Requires ``onnxruntime``."""

from collections.abc import Iterator
from importlib import import_module

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelwright.models.passes import as_lists, as_matrix, iter_slices


def predict_exported_logits(
    spark: SparkSession, model_path: str, batch_size: int = 16
) -> Column:
    """Return the model's first output, an array of logits, for rows with ``input_ids`` and ``attention_mask``.

    Each executor fetches the model file once, and each task runs inference on a single core.
    """
    spark.sparkContext.addFile(model_path)
    file_name = model_path.rpartition("/")[2]

    @F.arrow_udf("array<float>")
    def logits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ort = import_module("onnxruntime")
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1
        session = ort.InferenceSession(SparkFiles.get(file_name), options)

        def predict(ids: pa.Array, mask: pa.Array) -> np.ndarray:
            tensors = {"input_ids": as_matrix(ids), "attention_mask": as_matrix(mask)}
            tensors["token_type_ids"] = np.zeros_like(tensors["input_ids"])
            return session.run(
                None,
                {
                    arg.name: tensors[arg.name].astype(np.int64)
                    for arg in session.get_inputs()
                },
            )[0]

        for ids, mask in batches:
            yield as_lists(
                np.vstack(
                    list(
                        map(
                            predict,
                            iter_slices(ids, batch_size),
                            iter_slices(mask, batch_size),
                        )
                    )
                )
            )

    return logits("input_ids", "attention_mask")
