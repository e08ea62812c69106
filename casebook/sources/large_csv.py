"""Split a large CSV file across tasks, even when quoted fields span multiple lines.

Spark reads the file line by line in any number of splits, and each task concatenates its lines into
*fragments*. A fragment may start inside or outside quotes, so its final quote state is computed for
both cases, and window functions resolve which one applies. If a fragment starts mid-record, the
rest of that record is appended to the fragment where it began. No other text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.csv_text import (
    has_closing_quote,
    ends_in_quotes,
    first_record,
    record_continuation,
)
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin

_FRAGMENT_KEY = ["file_name", "split", "serial"]


def _pieces(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into ``text`` fragments without a shuffle."""

    def group_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Arrow preserves row order only when grouping is single-threaded.
            splits = pa.table(batch).group_by(["file_name", "split"], use_threads=False)
            yield from splits.aggregate([("line", "list")]).to_batches()

    grouped_df = lines_df.mapInArrow(
        group_lines, "file_name string, split bigint, lines array<string>"
    )
    text = F.concat(F.array_join("lines", "\n"), F.lit("\n")).alias("text")
    return grouped_df.select(
        "file_name", "split", F.monotonically_increasing_id().alias("serial"), text
    )


def _starts(fragments_df: DataFrame) -> DataFrame:
    """Determine whether each fragment ``continues`` a record, and assign its ``chunk`` number.

    The windows are cheap: they process only a few flags per fragment of thousands of lines.
    """
    text = F.col("text")
    quote_flags_df = fragments_df.select(
        *_FRAGMENT_KEY,
        ends_in_quotes(text, starts_in_quotes=False).alias("from_outside"),
        ends_in_quotes(text, starts_in_quotes=True).alias("from_inside"),
        has_closing_quote(text).alias("closes"),
        record_continuation(text).isNotNull().alias("ends_record"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split", "serial")
    reverse_window = Window.partitionBy("file_name").orderBy(
        F.desc("split"), F.desc("serial")
    )
    # A fragment whose final quote state is independent of its initial state starts a new run.
    # Each later fragment in the run either preserves or toggles the state.
    run_id = F.count_if(F.col("from_outside") == F.col("from_inside")).over(file_window)
    run_window = Window.partitionBy("file_name", "run").orderBy("split", "serial")
    # Treat a quote that is never closed as a literal character.
    is_continuation = F.lag("open", default=False).over(file_window) & F.bool_or(
        "closes"
    ).over(reverse_window)
    starts_chunk = ~F.col("continues") | F.col("ends_record")
    return (
        quote_flags_df.withColumn("run", run_id)
        .withColumn("open", F.count_if("from_outside").over(run_window) % 2 == 1)
        .withColumn("continues", is_continuation)
        .select(
            *_FRAGMENT_KEY,
            "continues",
            F.count_if(starts_chunk).over(file_window).alias("chunk"),
        )
    )


def _assemble_chunks(fragments_df: DataFrame) -> DataFrame:
    """Return the records that start in each fragment, completing the last from later fragments."""
    remainder = F.col("rest")
    with_remainder_df = fragments_df.withColumn(
        "rest",
        F.when(F.col("continues"), record_continuation(F.col("text"))).otherwise(""),
    )
    continuation = F.struct(
        "split", "serial", F.coalesce(remainder, "text").alias("text")
    )
    suffixes_df = (
        with_remainder_df.filter("continues")
        .groupBy(
            "file_name",
            (F.col("chunk") - remainder.isNotNull().cast("int")).alias("chunk"),
        )
        .agg(
            F.array_join(F.sort_array(F.collect_list(continuation))["text"], "").alias(
                "ending"
            )
        )
    )
    joined_df = join_lookups(
        with_remainder_df.filter(remainder.isNotNull()),
        Lookup(pin(suffixes_df), ["file_name", "chunk"]),
    )
    text = F.concat_ws("", F.substr("text", F.length(remainder) + 1), "ending")
    return joined_df.select("file_name", "chunk", text.alias("text"))


def split_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Group ``(file_name, split, line)`` rows into chunks of complete records with their header."""
    # Checkpoint the fragments, since they depend on the scan's split and batch boundaries.
    fragments_df = pin(_pieces(lines_df))
    chunks_df = _assemble_chunks(
        join_lookups(fragments_df, Lookup(pin(_starts(fragments_df)), _FRAGMENT_KEY))
    )
    headers_df = (
        chunks_df.select(
            "file_name", "chunk", first_record(F.col("text")).alias("header")
        )
        .withColumn("chunk", F.when(F.col("header").isNotNull(), F.col("chunk")))
        .groupBy("file_name")
        .agg(
            F.min("chunk").alias("header_chunk"),
            F.min_by("header", "chunk").alias("header"),
        )
    )
    is_header_chunk = F.col("chunk") == F.col("header_chunk")
    return join_lookups(chunks_df, Lookup(pin(headers_df), ["file_name"])).select(
        "file_name", "chunk", "text", "header", is_header_chunk.alias("holds_header")
    )
