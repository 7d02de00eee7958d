"""A BPE vocabulary with end-of-word suffixes, loaded from a `tokenizers` JSON file.

Normalisation and pre-tokenization are delegated to `tokenizers` so that its Unicode tables are
used. BPE merges are applied by this package.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from odflow.llm.arrays import sizes_to_offsets, row_sums, iter_batch_ranges
from odflow.llm.merging import MergeTable
from odflow.llm.texts import to_list_array

# Total bytes of words encoded per batch.
BATCH_BYTES = 1 << 17
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "normalized")
NO_SYMBOL = -1


class WordVocabulary:
    """BPE encoder for words delimited by ASCII whitespace.

    The tokenizer must discard whitespace so that encoding word by word matches encoding the full
    text. Unsupported tokenizers raise `ValueError`. The file is read once, on the driver.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        self._splitter = json.dumps(
            {
                **spec,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._check_supported(spec)
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        self._inner_symbols = _symbol_table(vocab, "")
        self._last_symbols = _symbol_table(vocab, model.get("end_of_word_suffix") or "")
        piece_to_id = {**vocab, **self._special}
        token_ids = pa.array(piece_to_id.values(), pa.int32())
        self.pieces = pa.record_batch({"id": token_ids, "piece": list(piece_to_id)})

    def _check_supported(self, spec: dict) -> None:
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError(
                f"the model must be BPE without any of {UNSUPPORTED_MODEL_OPTIONS}"
            )
        if any(
            token.get(option)
            for token in added_tokens
            for option in UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError("added tokens must be matched literally")
        expected, _ = self._pre_tokens(["one", "two"])
        actual, _ = self._pre_tokens([" one \t\n\v\f\rtwo "])
        if actual != expected or any(
            re.search(r"\s", content) for content in self._special
        ):
            raise ValueError("the tokenizer must split at white space and drop it")
        if spec.get("decoder"):
            raise ValueError(
                "only tokenizers that decode by joining their pieces are supported"
            )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids."""
        sizes = pc.binary_length(words).to_numpy()
        parts = [
            self._encode(words[start:end])
            for start, end in iter_batch_ranges(sizes, BATCH_BYTES)
        ]
        return pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))])

    def _encode(self, words: pa.Array) -> pa.Array:
        pre_tokens, word_offsets = self._pre_tokens(words.to_pylist())
        token_ids, offsets = self._merges.apply(*self._symbols(pre_tokens))
        return to_list_array(offsets[word_offsets], token_ids)

    def _pre_tokens(self, words: list[str]) -> tuple[list[str | int], list[int]]:
        """Return all pre-tokens and per-word offsets. Special tokens are returned as their ids."""
        tokenizer = Tokenizer.from_str(self._splitter)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            raise ValueError("the tokenizer must have a pre-tokenizer")
        normalize = normalizer.normalize_str if normalizer is not None else str
        special_tokens = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        pre_tokens, offsets = [], [0]
        for word in words:
            for part in special_pattern.split(word):
                if part in self._special:
                    pre_tokens.append(self._special[part])
                else:
                    splits = pre_tokenizer.pre_tokenize_str(normalize(part))
                    pre_tokens += [pre_token for pre_token, _ in splits]
            offsets.append(len(pre_tokens))
        return pre_tokens, offsets

    def _symbols(self, pre_tokens: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Map each pre-token's characters to symbol ids, dropping out-of-vocabulary characters."""
        special_ids = {
            index: item
            for index, item in enumerate(pre_tokens)
            if isinstance(item, int)
        }
        strings = [" " if isinstance(item, int) else item for item in pre_tokens]
        offsets = sizes_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._last_symbols.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        in_vocab = symbols != NO_SYMBOL
        return symbols[in_vocab], sizes_to_offsets(row_sums(in_vocab, offsets))


def _symbol_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of that character plus `suffix`. The last entry is `NO_SYMBOL`."""
    code_point_to_id = {
        ord(piece[0]): token_id
        for piece, token_id in vocab.items()
        if piece[1:] == suffix
    }
    table = np.full(max(code_point_to_id, default=0) + 2, NO_SYMBOL, np.int32)
    table[list(code_point_to_id)] = list(code_point_to_id.values())
    return table
