"""Pretrained transformer inference on executors using ONNX Runtime."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass
class OnnxModel:
    """A sentence encoder exported as ``model.onnx`` and ``tokenizer.json``.

    ``folder`` must be readable on every executor, for example through ``spark.archives``, and the
    packages ``onnxruntime`` and ``tokenizers`` installed there. The model's first output is one
    vector per token, or one per sequence. A text longer than ``max_tokens`` is not cut off: it is
    read window by window, and the windows are averaged by their number of tokens.
    """

    folder: str
    name: str
    vector_length: int
    max_tokens: int = 512
    windows_per_run: int = 16

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        # Tokens beyond the limit are kept as additional windows in ``overflowing``.
        tokenizer.enable_truncation(self.max_tokens)
        return tokenizer

    def embed(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_idx, window.ids)
            for text_idx, encoding in enumerate(map(self._tokenizer.encode, texts))
            for window in (encoding, *encoding.overflowing)
            if window.ids
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(texts), self.vector_length))
        for start in range(0, len(windows), self.windows_per_run):
            text_indices, token_ids = zip(
                *windows[start : start + self.windows_per_run]
            )
            np.add.at(sums, list(text_indices), self._summed_states(token_ids))
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)

    def _summed_states(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        token_ids = np.zeros(mask.shape, np.int64)
        token_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": token_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(token_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        hidden_states = self._session.run(None, inputs)[0]
        if hidden_states.ndim == 2:
            return hidden_states * lengths[:, None]
        return (hidden_states * mask[:, :, None]).sum(axis=1)
