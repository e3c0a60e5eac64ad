import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from meterflow.errors import BadDataError
from meterflow.llm import jobs, tokenizing
from meterflow.llm.packing import assemble_sequences, pack_pieces, place
from meterflow.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpus import documents

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's  John's\tcafé ́, isn't it?!",
    "ΟΔΟΣ İstanbul ǅ 3.14 a b c\x1cd\x00e 漢字 😀",
    "before<|endoftext|>after <|startoftext|>",
    "it's. isn't, 'd. a'. <|endoftext|>. e.g., x.y.z... A!? 3. é.",
    "x" * 5000,
    "many words here " * 20_000,
]


def tokenizer_file(filename=jobs.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def generate_reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_valid_sequences(placements, capacity):
    """Count sequences in (sequence, offset, length) rows, asserting each starts at 0 with no gaps or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks)
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def count_packed_sequences(lengths, capacity):
    lengths = sorted(lengths, reverse=True)
    return count_valid_sequences(
        [(*slot, length) for slot, length in zip(place(lengths, capacity), lengths)],
        capacity,
    )


def min_sequences_by_pairing(lengths, capacity):
    if not lengths:
        return 0
    first, *rest = lengths
    remainders = (
        rest[:i] + rest[i + 1 :]
        for i, other in enumerate(rest)
        if first + other <= capacity
    )
    return 1 + min(
        min_sequences_by_pairing(remaining, capacity)
        for remaining in (rest, *remainders)
    )


@pytest.mark.parametrize(
    ("name", "wordwise"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_per_document_encoding(spark, name, wordwise):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    chunks = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(name), 1, 1000, wordwise
    ).collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in chunks) == Counter(
        generate_reference_chunks(rows, name, 1000)
    )


def test_word_encoder_matches_text_encoder_on_random_texts():
    rng = random.Random(0)
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    fragments = [
        *map(chr, range(0x400)),
        *"a '.,!\t\u2028\u3000" * 60,
        *["'s", "'ll", "</w>", "<|endoftext|>"] * 20,
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    )
    word_encoder = tokenizing._WordEncoder(tokenizer_json)
    text_encoder = tokenizing._TextEncoder(tokenizer_json)
    for slices in (
        [texts],
        [texts[:1], texts[1:40], texts[40:]],
        [pa.array(["", " "])],
    ):
        assert list(word_encoder.encode(slices)) == list(text_encoder.encode(slices))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(34, 100), max_size=9))
def test_large_chunks_are_paired_optimally(lengths):
    assert count_packed_sequences(lengths, 100) == min_sequences_by_pairing(
        lengths, 100
    )


def test_large_chunks_pair_with_longest_fit_and_small_chunks_use_best_fit():
    assert place([70, 60, 55, 40, 35, 10, 9], 100) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 60),
        (2, 55),
        (2, 90),
        (0, 70),
    ]


def test_typical_lengths_pack_with_minimal_padding():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(20_000)]
    assert count_packed_sequences(lengths, 4096) < 1.001 * sum(lengths) / 4096


def test_packing_round_trips_all_rows_across_shards(spark, many_partitions):
    rng = random.Random(1)
    rows = [(doc_id, "some words " * rng.randrange(60)) for doc_id in range(200)]
    rows += [(7, "again and again")] * 100 + [
        (None, None),
        (300, "a " * 63),
        (301, "a " * 64),
    ]
    chunks_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(), 1, 64, wordwise=True
    )
    name_collision_df = chunks_df.withColumns(
        dict.fromkeys(["offset", "position", "row", "shard"], lit("clash"))
    )
    packed_df = pack_pieces(name_collision_df, 64, pieces_per_shard=100)
    assert (
        packed_df.filter("position = 'clash' AND row = 'clash'").count()
        == chunks_df.count()
    )
    count_valid_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 64
    )

    unpacked = Counter()
    for _, ids, doc_ids, lengths in assemble_sequences(packed_df).collect():
        starts = accumulate(lengths, initial=0)
        unpacked.update(
            (doc_id, bytes(ids[4 * i : 4 * (i + n)]))
            for doc_id, i, n in zip(doc_ids, starts, lengths)
        )
    assert unpacked == Counter(
        (row[0], row[-1])
        for row in generate_reference_chunks(rows, jobs.TOKENIZER_FILE, 64)
    )


def test_sequence_layout_has_correct_checksums_and_minimal_padding(
    spark, sample_corpus
):
    rows = (
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in generate_reference_chunks(rows, jobs.TOKENIZER_FILE, 4096)
    ]
    layout = jobs.sequence_layout(spark, sample_corpus).collect()
    assert sorted(row[:5] for row in layout) == sorted(expected)
    num_sequences = count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in layout], 4096
    )
    assert num_sequences <= sum(row.length for row in layout) / 4096 + 2


def test_equal_length_chunks_are_packed_in_id_order(spark):
    rows = [(2, 0, 20), (1, 1, 20), (3, 0, 20), (1, 0, 20)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    assert [row[3:] for row in sorted(pack_pieces(chunks_df, 64).collect())] == [
        (0, 0),
        (0, 20),
        (0, 40),
        (1, 0),
    ]


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None)]):
        chunks_df = tokenize_into_pieces(
            documents(spark, rows), tokenizer_file(), 1, 64, wordwise=True
        )
        assert pack_pieces(chunks_df, 64).drop("ids").collect() == [
            (1, 0, 0, 1, 0, 0)
        ] * len(rows)


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(BadDataError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            64,
        )
