"""A minimal synthetic ONNX text classifier for testing the inference adapter."""

import json
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

# Element types and versions from the ONNX specification.
_FLOAT, _INT64 = 1, 7
_IR_VERSION, _OPSET = 8, 13


def export_network(weights: dict[str, float], folder: Path) -> str:
    """Write the model, tokenizer and config of a classifier that sums ``weights`` as log-odds."""
    tokens = ["[PAD]", "[UNK]", *sorted(weights)]
    # Give the padding token a large weight so a missing attention mask changes the predictions.
    log_odds = [100, 0, *(weights[token] for token in tokens[2:])]
    artifacts = {
        "model.onnx": _encode_model(
            np.array([[logit, 0] for logit in log_odds], np.float32)
        ),
        # The last token has no embedding, so inference fails on any text that contains it.
        "tokenizer.json": _tokenizer([*tokens, "poison"]).encode(),
        "config.json": json.dumps(
            {"id2label": {"0": "positive", "1": "negative"}}
        ).encode(),
    }
    for name, content in artifacts.items():
        (folder / name).write_bytes(content)
    return str(folder)


def _tokenizer(tokens: list[str]) -> str:
    tokenizer = Tokenizer(
        models.WordLevel({token: n for n, token in enumerate(tokens)}, "[UNK]")
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\P{L}+"), "removed")
    # Prepend [UNK] in place of a real model's start token so that no sequence is empty.
    tokenizer.post_processor = processors.TemplateProcessing(
        "[UNK] $A", None, [("[UNK]", 1)]
    )
    return tokenizer.to_str()


def _encode_model(embeddings: np.ndarray) -> bytes:
    """Serialise an ONNX ``ModelProto`` whose logits sum ``mask * embeddings[id]`` over tokens."""
    equation_attribute = (
        _encode_field(1, "equation")
        + _encode_field(4, "btl->bl")
        + _encode_field(20, 3)
    )
    nodes = [
        _encode_node("Gather", ["embeddings", "input_ids"], "embedded"),
        _encode_node("Gather", ["mask_values", "attention_mask"], "mask"),
        _encode_node("Mul", ["embedded", "mask"], "masked"),
        _encode_node("Einsum", ["masked"], "logits", equation_attribute),
    ]
    initializers = {
        "embeddings": embeddings,
        "mask_values": np.array([[0], [1]], np.float32),
    }
    graph = b"".join(
        [
            *(_encode_field(1, node) for node in nodes),
            _encode_field(2, "bag_of_words"),
            *(
                _encode_field(5, _encode_tensor(name, values))
                for name, values in initializers.items()
            ),
            *(
                _encode_field(11, _encode_value_info(name, _INT64))
                for name in ("input_ids", "attention_mask")
            ),
            _encode_field(12, _encode_value_info("logits", _FLOAT)),
        ]
    )
    return (
        _encode_field(1, _IR_VERSION)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, _OPSET))
    )


def _encode_node(
    operator: str, inputs: list[str], output: str, attribute: bytes = b""
) -> bytes:
    io_fields = b"".join(_encode_field(1, name) for name in inputs) + _encode_field(
        2, output
    )
    return (
        io_fields
        + _encode_field(4, operator)
        + (_encode_field(5, attribute) if attribute else b"")
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    shape = b"".join(_encode_field(1, size) for size in values.shape)
    return (
        shape
        + _encode_field(2, _FLOAT)
        + _encode_field(8, name)
        + _encode_field(9, values.tobytes())
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, element_type))
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
