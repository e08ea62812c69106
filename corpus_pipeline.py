"""From raw documents to packed training sequences, in five stages.

Each stage processes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor only reruns its active tasks, and an interrupted run resumes at the
first incomplete stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage except the last preserves its input columns, regardless of their names, and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import queries
from casebook.llm.language import with_language
from casebook.llm.mixing import mix_documents
from casebook.llm.simhash import drop_near_duplicates
from casebook.llm.toxicity import with_toxicity
from casebook.plans.inputs import fingerprint_tables
from casebook.session import build_session
from casebook.sources.outputs import JobOutputs

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.65
# Each n-gram unseen in a language incurs a penalty of about 7, so a short text may contain two.
MIN_LANGUAGE_MARGIN = -20.0


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so new columns cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` in ``data_dir``.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    scored_df = with_toxicity(
        _wrap_row(docs), queries.train_toxicity_model(docs, data_dir)
    )
    return scored_df.filter(F.col("toxicity") < queries.TOXIC_FROM).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are confidently identified as any of the corpus languages.

    Null texts, texts without letters, noise and texts in an unseen script are dropped. If no
    document has a ``lang`` label to train on, all documents are kept.
    """
    model = queries.train_language_model(docs)
    if not model.languages:
        return docs
    is_confident = F.col("language_score") >= MIN_LANGUAGE_SCORE
    is_known_language = F.col("language_margin") >= MIN_LANGUAGE_MARGIN
    return (
        with_language(_wrap_row(docs), model)
        .filter(is_confident & is_known_language)
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and SimHash near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their weights. Rows appear once or twice; those with no words are dropped."""
    return mix_documents(docs, queries.MIX, position=None)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences. Null text counts as empty."""
    return queries.packed_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def _store(
    name: str, stage: Stage, docs: DataFrame, data_dir: str, outputs: JobOutputs
) -> int:
    return outputs.write(name, stage(outputs.spark, docs, data_dir)).count()


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks.

    Each stage's table and row count are written to a subdirectory of ``output_dir`` named after
    the fingerprint of the input files. Rerunning on the same files skips completed stages.
    """
    fingerprint = fingerprint_tables(spark, data_dir, "documents", "labels")
    outputs = JobOutputs.for_job(spark, "corpus", output_dir).section(
        f"input-{fingerprint}"
    )
    docs = queries.read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        outputs.progress.once(
            name, partial(_store, name, stage, docs, data_dir, outputs)
        )
        docs = outputs.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument(
        "output_dir", help="where each stage is written; reuse it to resume"
    )
    run(build_session(), **vars(parser.parse_args())).show()
