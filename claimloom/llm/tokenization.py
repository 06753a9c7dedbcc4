"""Token counting with pretrained tokenizer vocabularies."""

import base64
import hashlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from claimloom.llm.frames import make_text_udf
from claimloom.llm.words import utf8_bytes

# The vocabulary is serialized with the tasks, so executors do not need a copy of the file.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenization regex for GPT-2-style byte-level BPE. Rank files do not include it.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TokenCounter = Callable[[pa.Array], np.ndarray | list[int]]


class Tokenizer:
    """A tokenizer loaded from a tiktoken (``.tiktoken``), tokenizers (``.json``) or sentencepiece (``.model``) file.

    Only the library for the given format must be installed. ``version`` combines the file name with a content
    hash, so counts from different versions of a file are never aggregated together.
    """

    def __init__(self, path: str):
        file = Path(path)
        if file.suffix not in _LOADERS or file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} must end in one of {', '.join(_LOADERS)} and hold at most 64 MB"
            )
        self._vocabulary = file.read_bytes()
        self._load = _LOADERS[file.suffix]
        self._counter: TokenCounter | None = None
        self.version = (
            f"{file.name}@{hashlib.sha256(self._vocabulary).hexdigest()[:12]}"
        )

    def count(self, text: Column) -> Column:
        """Count the tokens in the full text (0 if null or empty). Special tokens are neither added nor recognised."""
        return make_text_udf(self._count_texts, "n_tokens BIGINT")(text)["n_tokens"]

    def _count_texts(self, texts: pa.Array) -> dict[str, np.ndarray | list[int]]:
        self._counter = self._counter or self._load(self._vocabulary)
        return {"n_tokens": self._counter(texts.fill_null(""))}


def _load_tiktoken(vocabulary: bytes) -> TokenCounter:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(texts: pa.Array) -> np.ndarray:
        chunks, offsets = _split_at_token_boundaries(texts)
        dict_encoded = chunks.dictionary_encode()
        token_counts = np.fromiter(
            map(
                len,
                map(encoding.encode_ordinary, dict_encoded.dictionary.to_numpy(False)),
            ),
            np.int64,
        )
        return np.diff(
            np.append(0, np.cumsum(token_counts[dict_encoded.indices.to_numpy()]))[
                offsets
            ]
        )

    return count_tokens


def _split_at_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries and return the chunks and each text's offset into them.

    This allows each distinct word to be encoded once per batch. The split is safe because the pre-tokenization
    regex always starts a new piece at a space adjacent to a visible ASCII character.
    """
    data, text_offsets = utf8_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = np.pad((byte_values > 0x20) & (byte_values < 0x7F), 1)
    is_boundary = np.append(
        (byte_values == 0x20) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


def _load_huggingface(vocabulary: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]


def _load_sentencepiece(vocabulary: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
