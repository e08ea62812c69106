"""Tokenize documents with a public tokenizer and split the token ids into pieces."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from casebook.functions.text import column
from casebook.llm.words import WordCache, split_on_whitespace
from casebook.llm.workers import prepare_workers, iter_text_batches, text_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 128
_WORD_END = "\n"
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[bytes]) -> pa.ListArray:
    decoded = (text.decode(errors="replace") for text in texts)
    encoded = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)
        for text in decoded
    )
    return pa.array(
        [np.array(encoding.ids, np.int32) for (encoding,) in encoded], _TOKEN_IDS_TYPE
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> pa.ListArray:
    """Encode words in batches, with a separator token after each word.

    Batching amortizes the per-call overhead, which is as high as the cost of encoding one word.
    """
    batches = (
        _WORD_END.encode().join([*batch, b""])
        for batch in batched(words, _WORDS_PER_CALL)
    )
    ids = _encode_texts(tokenizer, batches).values.to_numpy()
    is_separator = ids == tokenizer.token_to_id(_WORD_END)
    offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_separator])


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids, cached per worker across tasks."""
    # Spark already runs one task per core, so avoid oversubscribing the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())
    tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
    word_cache = WordCache(partial(_encode_words, tokenizer))

    def encode(texts: pa.Array) -> pa.ListArray:
        words = split_on_whitespace(texts)
        cached_ids, indices = word_cache.look_up(words.values)
        ids_per_word = cached_ids.take(indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    return encode


def _split_into_pieces(
    encoded: pa.ListArray, end_id: int, max_tokens: int
) -> tuple[np.ndarray, dict]:
    """Split encoded documents into pieces, returning each piece's document index and columns."""
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    n_pieces = np.diff(offsets) // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(encoded)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    bounds = np.append(
        offsets[doc_indices] + doc_indices + piece_indices * max_tokens, len(ids)
    )
    return doc_indices, {
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_tokens,
        "length": np.diff(bounds),
        "ids_crc32": pa.array(
            [zlib.crc32(ids[a:b]) for a, b in pairwise(bounds)], pa.int64()
        ),
        "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
    }


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    by_word: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces.

    Every piece has ``max_tokens`` tokens except a document's last, which may be shorter. Each row
    has the document id, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, the CRC-32 of its ids as little-endian 32-bit integers and, if ``with_ids`` is set,
    the ``ids``. Null or empty text yields only ``end_id``; duplicate rows yield duplicate pieces.

    Set ``by_word`` only if the tokenizer discards whitespace and treats each word independently.
    Workers then cache token ids per word, which gives the same result several times faster.
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(column(id_column).alias("id"), text_bytes(text).alias("text"))
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA + ", ids array<int>" * with_ids)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(definition.value, by_word)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                doc_indices, pieces = _split_into_pieces(
                    encode(texts), end_id, max_tokens
                )
                piece_columns = {name: pieces[name] for name in piece_schema.names}
                yield pa.record_batch(
                    {"id": batch["id"].take(doc_indices + row_offset), **piece_columns}
                )
                row_offset += len(texts)

    schema = StructType([rows.schema["id"], *piece_schema])
    return rows.mapInArrow(tokenize, schema).withColumnRenamed("id", id_column)
