"""A stub language model for tests: an ONNX graph that looks up each token in an embedding table."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

FLOAT, INT64 = 1, 7


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _varint(value >> 7)
    )


def _message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _varint(field_number << 3) + _varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += _varint(field_number << 3 | 2) + _varint(len(payload)) + payload
    return encoded


def _tensor_info(name: str, element_type: int) -> bytes:
    return _message((1, name), (2, _message((1, _message((1, element_type))))))


def write_lookup_model(model_dir: Path, embeddings: dict[str, list[float]]) -> str:
    """Write a tokenizer and ONNX model that map each word to its embedding, or to zeros if out of vocabulary."""
    model_dir.mkdir()
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate([*embeddings, "?"])},
            unk_token="?",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embedding_table = np.pad(
        np.array(list(embeddings.values()), "<f4"), [(0, 1), (0, 0)]
    )
    weights = _message(
        (1, embedding_table.shape[0]),
        (1, embedding_table.shape[1]),
        (2, FLOAT),
        (8, "table"),
        (9, embedding_table.tobytes()),
    )
    gather_node = _message((1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather"))
    graph = _message(
        (1, gather_node),
        (2, "lookup"),
        (5, weights),
        (11, _tensor_info("input_ids", INT64)),
        (12, _tensor_info("states", FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _message((1, 8), (7, graph), (8, _message((2, 13))))
    )
    return str(model_dir)
