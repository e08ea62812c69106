"""Tests that sequence packing is lossless, respects capacity limits and wastes little space."""

from __future__ import annotations

import struct
import zlib
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from casebook.llm import packing
from casebook.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
)
from casebook.llm.queries import TOKENIZER
from casebook.llm.tokens import tokenize_documents, resolve_tokenizer_path
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    numbered,
    generate_random_text,
    with_conflicting_columns,
)

CHUNKS_SCHEMA = "doc_id bigint, length bigint"


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packed_token_ids_match_full_text_tokenization(spark, name, by_word):
    rng = Random(1)
    tokenizer_path = resolve_tokenizer_path(name)
    fragments = [
        *"aB \n\t\x1c\u00a0\u0301İΣ'1.",
        "'s",
        "'ll",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        EDGE_CASE_TEXTS[-1][:200_000],
        *("a " * n for n in (62, 63, 64, 127, 128)),
    ]
    texts += [
        "".join(rng.choices(fragments, k=30)) + generate_random_text(rng, n)
        for n in range(200)
    ]
    docs = with_conflicting_columns(numbered(spark, texts))
    packed = pack_sequences(
        tokenize_documents(docs, tokenizer_path, 64, by_word=by_word, with_ids=True),
        SequenceCapacity(64),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = [
        (*row[:5], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed.drop("ids").collect()
    ]
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 64, start, len(chunk), checksum, chunk))
    assert sorted(actual) == expected
    assert max(map(len, sequences.values())) == 64


@pytest.mark.parametrize(
    ("capacity", "lengths", "openers"),
    [
        (SequenceCapacity(10), [5, 7, 3, 5], [0, 1, 1, 0]),
        (SequenceCapacity(10, misfit=packing.dot_product), [5, 7, 3, 5], [0, 1, 0, 3]),
        (SequenceCapacity(10, documents=2), [1, 1, 1], [0, 0, 2]),
        (SequenceCapacity(10, attention_share=0.4), [5, 5, 3, 7], [0, 1, 0, 3]),
        # Both sequences hold 8 tokens, but the second has used more of its attention budget.
        (SequenceCapacity(10, weights=(1, 0, 1)), [4, 4, 8, 2], [0, 0, 2, 2]),
        (SequenceCapacity(10, weights=(1, 1, 0)), [4, 4, 8, 2], [0, 0, 2, 0]),
    ],
)
def test_best_fit_respects_capacity_limits_and_weights(capacity, lengths, openers):
    assert pack_best_fit(np.array(lengths), capacity)[0].tolist() == openers


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(), SequenceCapacity(documents=3, attention_share=0.6)]
)
def test_sharded_packing_is_nearly_as_efficient_as_single_task(
    spark_at_scale, capacity
):
    lengths = np.random.default_rng(0).lognormal(6, 1, 6000).astype(int) % 1500 + 1
    chunks = create_literal_df(
        spark_at_scale, enumerate(lengths.tolist()), CHUNKS_SCHEMA
    )
    packed = pack_sequences(chunks, capacity, shard_pieces=1000)
    pdf = packed.toPandas().sort_values("offset").eval("attention = length ** 2")
    sequences = pdf.groupby("sequence_id")
    usage = sequences.agg({"length": "sum", "doc_id": "count", "attention": "sum"})
    assert len(pdf) == len(lengths) and (usage <= capacity.limits()).all(axis=None)
    assert (sequences.length.cumsum() - pdf.length == pdf.offset).all()
    assert len(usage) <= 1.005 * len(
        set(pack_best_fit(np.sort(lengths)[::-1], capacity)[0])
    )
    assert_rows_equal(
        pack_sequences(chunks.repartition(7), capacity, shard_pieces=1000), packed
    )


def test_handles_nulls_duplicates_oversized_chunks_column_conflicts_and_empty_input(
    spark,
):
    rows = [(None, 5)] * 3 + [(1, 11), (2, None)]
    packed = pack_sequences(
        with_conflicting_columns(create_literal_df(spark, rows, CHUNKS_SCHEMA)),
        SequenceCapacity(10),
    )
    assert_rows_equal(
        packed.where("rank = 'mine'").select("doc_id", "sequence_id", "offset"),
        [(1, 0, 0), (None, 1, 0), (None, 1, 5), (None, 3, 0), (2, 1, 10)],
    )
    assert (
        pack_sequences(
            tokenize_documents(
                numbered(spark, []), resolve_tokenizer_path(TOKENIZER), 9
            )
        ).collect()
        == []
    )
