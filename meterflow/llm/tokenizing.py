"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from meterflow.llm.arrays import expand, lengths_to_offsets
from meterflow.llm.documents import document_id, text_or_empty
from meterflow.llm.words import Words, bounded_slices, unify_vocabularies

ID_TYPE = np.dtype("<u4")
# Bytes of text that share one vocabulary. Larger batches have a smaller fraction of distinct words.
_BYTES_PER_VOCABULARY = 48 << 20
_WORDS_PER_CALL = 200
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split only sequences longer than ``max_length``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (binary, little-endian uint32). Every piece except a document's last has ``max_length`` tokens.

    ``tokenizer_file`` is a local ``tokenizers`` file that only the driver needs. Set ``wordwise`` for a BPE tokenizer
    that has an end-of-word suffix, drops whitespace and splits letters from punctuation. Each distinct word in a
    batch is then encoded only once, which produces the same ids several times faster.

    All rows are processed, including duplicates and rows with a null id. A null or empty text yields one piece
    containing only ``eos_id``. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in bounded_slices(batches, _BYTES_PER_VOCABULARY):
            encoder = encoder or (_WordEncoder if wordwise else _TextEncoder)(
                tokenizer_json.value
            )
            slices = list(bounded_slices([batch]))
            for chunk, encoded in zip(
                slices, encoder.encode([chunk["text"] for chunk in slices]), strict=True
            ):
                ids = np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
                )
                yield _split_into_pieces(
                    chunk["doc_id"],
                    ids,
                    encoded.value_lengths().to_numpy() + 1,
                    max_length,
                )

    texts = docs.select(document_id(), text_or_empty())
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, slices: Sequence[pa.Array]) -> Iterator[pa.LargeListArray]:
        """Yield the token ids of each text, one slice at a time."""
        for texts in slices:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            yield pa.LargeListArray.from_arrays(
                lengths_to_offsets([len(ids) for ids in encoded]),
                np.concatenate(encoded),
            )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


class _WordEncoder(_TextEncoder):
    """Encodes many distinct words per tokenizer call, then recovers the word boundaries from the token ids.

    A word of Latin letters ends at its only token with the model's end-of-word suffix. All other words are
    delimited by a dedicated tab token. The delimiter works for any word but takes twice as long.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._tokenizer.add_tokens([AddedToken("\t", normalized=False)])
        self._tab_id = self._tokenizer.token_to_id("\t")
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "Only a tokenizer with a word-end suffix can be used wordwise"
            )
        self._ending_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]

    def encode(self, slices: Sequence[pa.Array]) -> Iterator[pa.LargeListArray]:
        word_slices = unify_vocabularies(map(Words.of, slices))
        vocab_slices = (
            chunk["text"]
            for chunk in bounded_slices(
                [pa.record_batch({"text": word_slices[0].vocabulary})]
            )
        )
        pretokenized = [
            pc.replace_substring_regex(words, r"([A-Za-z])([.,;:!?]+)$", r"\1 \2")
            for words in vocab_slices
        ]
        parts = unify_vocabularies(
            map(Words.of, pretokenized or [word_slices[0].vocabulary])
        )
        ids_per_part = self._ids_per_part(parts[0].vocabulary)
        ids_per_word = pa.concat_arrays(
            [_expand_word_token_ids(words, ids_per_part) for words in parts]
        )
        return (_expand_word_token_ids(words, ids_per_word) for words in word_slices)

    def _ids_per_part(self, parts: pa.Array) -> pa.LargeListArray:
        is_latin = pc.match_substring_regex(parts, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        latin_ids = self._ids_per_word(parts.filter(is_latin), " ", self._ending_ids)
        other_ids = self._ids_per_word(parts.filter(~is_latin), "\t", [self._tab_id])
        indices = (
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_ids) + np.cumsum(~is_latin)
            )
            - 1
        )
        return pa.concat_arrays([latin_ids, other_ids]).take(indices)

    def _ids_per_word(
        self, words: pa.Array, separator: str, word_end_ids: list[int]
    ) -> pa.LargeListArray:
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [
            self._ids(separator.join([*chunk.to_numpy(zero_copy_only=False), ""]))
            for chunk in chunks
        ]
        ids = np.concatenate([*encoded, np.zeros(0, ID_TYPE)])
        is_text = ids != self._tab_id
        is_word_end = np.isin(ids, word_end_ids)
        if is_word_end.sum() != len(words):
            raise ValueError(
                "This tokenizer does not keep words of letters whole, so it cannot be used wordwise"
            )
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(is_text)[is_word_end]), ids[is_text]
        )


def _expand_word_token_ids(
    words: Words, ids_per_word: pa.LargeListArray
) -> pa.LargeListArray:
    """Build each text's token ids from the token ids of the vocabulary entries."""
    ids_per_occurrence = ids_per_word.take(words.codes)
    return pa.LargeListArray.from_arrays(
        ids_per_occurrence.offsets.take(words.offsets), ids_per_occurrence.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    row_idx, piece_idx = expand(-(-token_counts // max_length))
    lengths = np.minimum(token_counts[row_idx] - piece_idx * max_length, max_length)
    byte_offsets = pa.array(lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(row_idx),
                [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
            ),
        }
    )
