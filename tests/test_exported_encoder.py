"""Tests scoring with a stub ONNX encoder whose two logits are the sums of its two inputs."""

import pytest

from reelwright.plans.text_models import score_with_exported_encoder, tokenize_plots
from tests.support import collect_by_key

pytest.importorskip("onnxruntime")

FLOAT, INT64 = 1, 7


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, since the project has no ONNX exporter dependency."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_sum_encoder_model() -> bytes:
    def make_node(
        op_type: str,
        inputs: list[str],
        output: str,
        attribute: str,
        value: int | list[int],
    ) -> tuple:
        attribute_fields = (
            [(8, value[0]), (20, 7)]
            if isinstance(value, list)
            else [(3, value), (20, 2)]
        )
        input_fields = [(1, name) for name in inputs]
        return 1, encode_protobuf_message(
            *input_fields,
            (2, output),
            (4, op_type),
            (5, encode_protobuf_message((1, attribute), *attribute_fields)),
        )

    def make_tensor_info(name: str, element_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    inputs = ("input_ids", "attention_mask")
    graph = [(2, "sums"), (12, make_tensor_info("logits", FLOAT))]
    for name in inputs:
        graph.append((11, make_tensor_info(name, INT64)))
        graph.append(make_node("Cast", [name], f"{name}_values", "to", FLOAT))
        graph.append(
            make_node("ReduceSum", [f"{name}_values"], f"{name}_sum", "axes", [1])
        )
    graph.append(
        make_node("Concat", [f"{name}_sum" for name in inputs], "logits", "axis", 1)
    )
    return encode_protobuf_message(
        (1, 7),
        (8, encode_protobuf_message((2, 11))),
        (7, encode_protobuf_message(*graph)),
    )


def test_exported_encoder_receives_correct_tokens_per_title(
    spark, awkward_dir, tmp_path
):
    model_path = tmp_path / "sums.onnx"
    model_path.write_bytes(build_sum_encoder_model())
    scored_rows = collect_by_key(
        score_with_exported_encoder(spark, awkward_dir, model_path=str(model_path))
    )
    assert scored_rows == {
        row.row_id: (row.row_id, [sum(row.input_ids), row.n_tokens], 0.0, False)
        for row in tokenize_plots(spark, awkward_dir).collect()
    }
