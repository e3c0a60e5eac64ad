"""A common interface over ``tokenizers`` and SentencePiece that maps bytes to token ids and each id back to its bytes.

Neither tokenizer type produces tokens in which a space follows a non-whitespace character. A text can therefore be
split before any such space and tokenized in chunks without changing the ids. This allows a long text to be distributed
across tasks, and each distinct word in a batch to be encoded only once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow.llm.arrays import from_binary, lengths_to_offsets
from meterflow.llm.words import Words

# Sentinel id emitted for each byte of a word that does not round-trip through the tokenizer.
LOST = -1

_WORDS_PER_CALL = 64
_SPACE = ord(" ")
# The last byte of each whitespace character in UTF-8.
_WHITESPACE_LAST_BYTES = frozenset(
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
)
_IS_VISIBLE_LAST_BYTE = ~np.isin(np.arange(256), list(_WHITESPACE_LAST_BYTES))


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` byte-level BPE file (``.json``) or a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read a driver-local file. Raises ``ValueError`` if splitting texts at spaces is unsafe for this tokenizer."""
        file = cls(Path(path).read_bytes(), Path(path).suffix == ".json")
        tokenizer = file.load()
        spans_words = any(
            safe_split_mask(np.frombuffer(token, np.uint8)).any()
            for token in tokenizer.inner_spaced()
        )
        if spans_words or LOST in tokenizer.spell([b" a", b"  b "]):
            raise ValueError(
                f"The tokens of {path} must keep all spaces and must not span words"
            )
        return file

    def load(self) -> ByteTokenizer:
        return (
            _load_byte_level_bpe(self.content)
            if self.is_json
            else _load_sentencepiece(self.content)
        )


class ByteTokenizer:
    """Tokenizer wrapper. ``encode`` expects text with a leading space, and ``token_bytes`` maps each id to its bytes."""

    def __init__(self, encode: Callable[[str], list[int]], token_bytes: list[bytes]):
        self._encode = encode
        self._spellings = token_bytes
        # The extra entry is the length of ``LOST``.
        self.lengths = np.array([*map(len, token_bytes), 1], np.int32)

    def inner_spaced(self) -> list[bytes]:
        """Return the tokens that contain a space after their first byte."""
        return [token for token in self._spellings if b" " in token[1:]]

    def spell(self, words: list[bytes]) -> list[int]:
        """Encode words as token ids, emitting ``LOST`` for each byte of a word that does not round-trip."""
        text = b"".join(words)
        ids = self._encode(text.decode(errors="replace"))
        if b"".join(map(self._spellings.__getitem__, ids)) == text:
            return ids
        return (
            [LOST] * len(text)
            if len(words) == 1
            else [token_id for word in words for token_id in self.spell([word])]
        )

    def ids_per_word(self, vocabulary: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each entry of a vocabulary built by ``split_words_lossless``."""
        ids = np.fromiter(
            chain.from_iterable(map(self.spell, _group_joinable_words(vocabulary))),
            np.int32,
        )
        word_offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.lengths[ids]).searchsorted(word_offsets), ids
        )


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets (end included) that is true where a space follows a non-whitespace character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:] == _SPACE)
    is_boundary[1:][spaces] = _IS_VISIBLE_LAST_BYTE[data[spaces]]
    return is_boundary


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word boundary offsets in concatenated texts. A text's trailing space stays with its last word."""
    is_boundary = safe_split_mask(data)
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def split_words_lossless(texts: pa.Array) -> Words:
    """Split binary texts into words, preserving every byte. Each text must be empty or start with a space."""
    data, lengths = from_binary(texts, np.uint8)
    boundaries = find_word_boundaries(data, lengths_to_offsets(lengths))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        boundaries.searchsorted(lengths_to_offsets(lengths)),
    )


def _group_joinable_words(vocabulary: pa.Array) -> Iterator[list[bytes]]:
    """Yield groups of words to encode as one text. Trailing whitespace ends a group, as it could merge with the next word."""
    for start in range(0, len(vocabulary), _WORDS_PER_CALL):
        group = []
        for word in vocabulary.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ):
            group.append(word)
            if word[-1] in _WHITESPACE_LAST_BYTES:
                yield group
                group = []
        if group:
            yield group


def _load_byte_level_bpe(tokenizer_json: bytes) -> ByteTokenizer:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters map to their own byte. Code points from U+0100 map to the remaining bytes in order.
    remapped_bytes = [
        byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return ByteTokenizer(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids,
        [token.translate(codepoint_to_byte).encode("latin-1") for token in tokens],
    )


def _load_sentencepiece(model: bytes) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    # Strip the leading space because SentencePiece adds its own.
    return ByteTokenizer(
        lambda text: processor.encode(text[1:]),
        list(map(id_to_bytes, range(len(processor)))),
    )
