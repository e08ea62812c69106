"""Language identification with unigram models marginalized over all segmentations.

All languages share the pieces of one public tokenizer, and each has its own piece probabilities.
A text's likelihood in a language is summed over all segmentations with the forward algorithm,
rather than taken from one tokenization. Pieces never span words, so it factorizes over words.

Some language always scores highest, even for noise or an unseen script. Each text is therefore also
scored by a uniform background model, which fits such texts better than any language does.

The probabilities are fitted by expectation-maximization (EM). Spark counts words per language once;
each iteration then computes expected piece counts per partition and aggregates them with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casebook.functions.draws import deterministic_uniform
from casebook.functions.text import column, string_array_literal
from casebook.llm.lattice import Lattice, LongLattice, Vocabulary, build_lattices
from casebook.llm.words import LETTERS_TABLE, WordCache, split_on_whitespace
from casebook.llm.workers import apply_text_udf, prepare_workers, text_bytes
from casebook.schema import SEED
from casebook.sources.folders import read_json, write_json
from casebook.sources.scratch import pin

UNDETERMINED = "und"
# Limits the broadcast model's size: each language takes eight bytes per piece, about 200 kB.
MAX_LANGUAGES = 512

# Replaces the tokenizer's word-start marker.
_WORD_START = " "
# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
_SMOOTHING = 1e-3
_WORDS_PER_LATTICE = 16_384


def read_pieces(model_file: str) -> tuple[bytes, ...]:
    """Return the pieces of a SentencePiece model that can occur in a lowercase word."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = (
        piece.replace("▁", _WORD_START)
        for piece in model.id_to_piece([*range(len(model))])
    )
    lowercase = (
        piece.encode()
        for piece in pieces
        if piece == piece.lower() and " " not in piece[1:]
    )
    return tuple(
        piece for piece in lowercase if piece == piece.translate(LETTERS_TABLE)
    )


@lru_cache(maxsize=1)
def _build_vocabulary(pieces: tuple[bytes, ...]) -> Vocabulary:
    return Vocabulary(pieces)


def _background_distribution(pieces: tuple[bytes, ...]) -> np.ndarray:
    n_pieces = len(_build_vocabulary(pieces).pieces)
    return np.full(n_pieces, 1 / n_pieces)


def _words(texts: pa.Array) -> pa.ListArray:
    normalized = [text.translate(LETTERS_TABLE) for text in texts.to_pylist()]
    return split_on_whitespace(pa.array(normalized, pa.binary()))


def _build_word_lattices(
    pieces: tuple[bytes, ...], words: list[bytes]
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Yield lattices of the lowercased words, each with the word index of every entry."""
    for index_batch in batched(
        (i for i, word in enumerate(words) if word), _WORDS_PER_LATTICE
    ):
        prefixed = b"\n".join([_WORD_START.encode() + words[i] for i in index_batch])
        lowercased = prefixed.decode(errors="replace").lower().encode().split(b"\n")
        word_indices = np.array(index_batch)
        for batch_positions, lattice in build_lattices(
            _build_vocabulary(pieces), lowercased
        ):
            yield word_indices[batch_positions], lattice


@dataclass(frozen=True)
class LanguageModel:
    """Document counts and piece probabilities per language, with languages in code-point order."""

    pieces: tuple[bytes, ...]
    languages: list[str]
    n_documents: np.ndarray
    probabilities: np.ndarray

    def _word_scores(self, words: list[bytes]) -> pa.Array:
        scores = np.zeros((len(words), len(self.languages) + 1))
        distributions = [*self.probabilities, _background_distribution(self.pieces)]
        for word_indices, lattice in _build_word_lattices(self.pieces, words):
            for i, probabilities in enumerate(distributions):
                np.add.at(
                    scores[:, i], word_indices, lattice.log_likelihoods(probabilities)
                )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(distributions))

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_scores)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a row of log-likelihoods per UTF-8 text: each language, then the background."""
        words = _words(texts)
        cached_scores, indices = self._memo.look_up(words.values)
        scores = cached_scores.flatten().to_numpy().reshape(-1, len(self.languages) + 1)
        starts = words.offsets.to_numpy()[:-1]
        return np.column_stack(
            [np.add.reduceat(col[indices], starts) for col in scores.T]
        )

    def likeliest(self, texts: pa.Array) -> pa.Array:
        """Return the ``index``, ``posterior`` and ``margin`` of each text's predicted language."""
        scores = self.log_likelihoods(texts)
        log_joint = scores[:, :-1] + np.log(self.n_documents)
        best = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        fields = [best, posterior, scores[np.arange(len(texts)), best] - scores[:, -1]]
        return pa.StructArray.from_arrays(fields, ["index", "posterior", "margin"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single JSON file."""
        pieces = [piece.decode() for piece in self.pieces]
        params = self.n_documents.tolist(), self.probabilities.tolist()
        write_json(spark, path, [pieces, self.languages, *params])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        pieces, languages, *params = read_json(spark, path)
        return cls(
            tuple(piece.encode() for piece in pieces), languages, *map(np.array, params)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch["text"])
        languages = batch["language"].take(words.value_parent_indices())
        occurrences = pa.table(
            {"language": languages, "word": words.values.view(pa.binary())}
        )
        grouped = occurrences.group_by(["language", "word"], use_threads=False)
        yield from grouped.aggregate([([], "count_all")]).to_batches()


def _count_pieces(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected piece counts (the E-step) for one partition of word counts."""
    model = shared.value
    counts = np.zeros_like(shared.value.probabilities)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["language"], language))
            probabilities = model.probabilities[language]
            word_counts = rows["n"].to_numpy()
            for word_indices, lattice in _build_word_lattices(
                model.pieces, rows["word"].to_pylist()
            ):
                counts[language] += lattice.expected_counts(
                    probabilities, word_counts[word_indices]
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"slot": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
    )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration and return the updated model."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    partial_counts = word_counts.mapInArrow(
        partial(_count_pieces, broadcast_model), "slot bigint, n double"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros_like(model.probabilities)
    counts.flat[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / counts.shape[1]
    return LanguageModel(model.pieces, model.languages, model.n_documents, smoothed)


def fit_language_model(
    docs: DataFrame,
    model_file: str,
    documents_per_language: int = 2000,
    passes: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    seed: int = SEED,
) -> LanguageModel:
    """Fit a unigram model per non-null ``label`` over the SentencePiece pieces in ``model_file``.

    The prior counts all documents, including duplicates. Piece probabilities are estimated from
    full texts, using a seeded sample of about ``documents_per_language`` documents, or all of a
    language's documents if it has fewer.
    """
    prepare_workers(docs.sparkSession)
    label_col = column(label).cast("string")
    pieces = read_pieces(model_file)
    labelled_df = docs.filter(label_col.isNotNull())
    doc_counts = dict(
        sorted(
            labelled_df.groupBy(label_col).count().limit(MAX_LANGUAGES + 1).collect()
        )
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values, too many for languages"
        )
    uniform = np.tile(_background_distribution(pieces), (len(doc_counts), 1))
    model = LanguageModel(
        pieces, list(doc_counts), np.array(list(doc_counts.values())), uniform
    )
    if not doc_counts:
        return model
    language_index = (
        F.array_position(string_array_literal(doc_counts), label_col) - 1
    ).cast("int")
    sample_rate = F.get(
        F.lit([documents_per_language / count for count in doc_counts.values()]),
        language_index,
    )
    random_value = deterministic_uniform(
        F.xxhash64(column(id_column), text_bytes(text)), seed, "language"
    )
    word_counts = pin(
        labelled_df.filter(random_value < sample_rate)
        .select(language_index.alias("language"), text_bytes(text).alias("text"))
        .mapInArrow(_count_words, "language int, word binary, count_all bigint")
        .groupBy("language", "word")
        .agg(F.sum("count_all").alias("n"))
        .sortWithinPartitions("language")
    )
    for _ in range(passes):
        model = _run_em_step(model, word_counts)
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted ``language`` of each full text and its posterior as ``language_score``.

    ``language_margin`` is the log-likelihood ratio of that language to the background model. It is
    negative for noise and for scripts not seen in training.

    A text that is null or contains no letters gets ``'und'`` with score and margin 0, as does every
    text if the model has no languages. Ties go to the first language in code-point order.
    """
    zero = F.lit(0.0)
    defaults = {
        "language": F.lit(UNDETERMINED),
        "language_score": zero,
        "language_margin": zero,
    }
    if not model.languages:
        return docs.withColumns(defaults)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
    return_type = "struct<index: bigint, posterior: double, margin: double>"
    prediction = apply_text_udf(
        docs, text, lambda texts: broadcast_model.value.likeliest(texts), return_type
    )
    predicted_cols = {
        "language": string_array_literal(model.languages)[F.col("language.index")],
        "language_score": F.col("language.posterior"),
        "language_margin": F.col("language.margin"),
    }
    has_letter = column(text).cast("string").rlike(r"\p{L}")
    return docs.withColumn("language", prediction).withColumns(
        {
            name: F.when(has_letter, predicted_cols[name]).otherwise(defaults[name])
            for name in defaults
        }
    )
