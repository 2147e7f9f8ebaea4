"""Sentiment models that run in Python on the executors.

This module is pickled by value with each task, so executors do not need the package installed.
It must therefore not import anything else from the package.
"""

import json
import math
import os
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import regex

Prediction = tuple[str, float]
Model = Callable[[list[str]], Sequence[Prediction]]
"""A callable returning one (label, score) per text, in order. May raise on unsupported input."""


def predict_with_error_isolation(
    model: Model, texts: list[str]
) -> dict[str, Prediction]:
    """Return predictions keyed by text, bisecting failed batches to skip only the failing texts."""
    try:
        predictions = zip(texts, model(texts), strict=True)
        return {
            text: _validate_prediction(label, score)
            for text, (label, score) in predictions
        }
    except Exception:
        if len(texts) == 1:
            return {}
    mid = len(texts) // 2
    return predict_with_error_isolation(
        model, texts[:mid]
    ) | predict_with_error_isolation(model, texts[mid:])


def _validate_prediction(label: str, score: float) -> Prediction:
    if not isinstance(label, str) or not math.isfinite(score):
        raise ValueError(f"({label!r}, {score!r}) is not a label and a score")
    return label, float(score)


class TermWeightModel:
    """A logistic model over summed term weights. Raises ``ValueError`` if no word is known."""

    def __init__(self, weights: Mapping[str, int]) -> None:
        self._weights = weights
        self._find_words = regex.compile(r"\p{L}+").findall

    def __call__(self, texts: list[str]) -> list[Prediction]:
        return [self._judge(text) for text in texts]

    def _judge(self, text: str) -> Prediction:
        weights = map(self._weights.get, map(str.lower, self._find_words(text)))
        matched_weights = [weight for weight in weights if weight is not None]
        if not matched_weights:
            raise ValueError("the text has no known word")
        logit = sum(matched_weights)
        return "POSITIVE" if logit >= 0 else "NEGATIVE", 1 / (1 + math.exp(-abs(logit)))


class NetworkModel:
    """A pretrained text classifier exported to ONNX, such as a fine-tuned BERT.

    Built from the contents of the standard export files listed in ``FILES``. The configuration
    must define the labels under ``id2label``.
    """

    FILES = ("model.onnx", "tokenizer.json", "config.json")
    MAX_TOKENS = 512

    def __init__(
        self, network: bytes, tokenizer: bytes, config: bytes, threads: int = 1
    ) -> None:
        # Spark already runs a task per core; limit library threads to avoid oversubscription.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import onnxruntime
        from tokenizers import Tokenizer

        model_config = json.loads(config)
        self._labels = {
            int(index): name.upper() for index, name in model_config["id2label"].items()
        }
        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._tokenizer.enable_truncation(self.MAX_TOKENS)
        self._tokenizer.enable_padding(pad_id=model_config.get("pad_token_id") or 0)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = threads
        self._session = onnxruntime.InferenceSession(network, options)

    def __call__(self, texts: list[str]) -> list[Prediction]:
        encodings = self._tokenizer.encode_batch_fast(texts)
        available_inputs = {
            "input_ids": (encoding.ids for encoding in encodings),
            "attention_mask": (encoding.attention_mask for encoding in encodings),
            "token_type_ids": (encoding.type_ids for encoding in encodings),
        }
        input_names = (node.name for node in self._session.get_inputs())
        inputs = {
            name: np.array(list(available_inputs[name]), np.int64)
            for name in input_names
        }
        logits = self._session.run(None, inputs)[0].astype(np.float64)
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        labels = [self._labels[label_id] for label_id in logits.argmax(axis=1)]
        return list(zip(labels, confidence))
