"""Tree ensembles stored as a node table in shared storage, and batch scoring with them.

A deep forest has tens of millions of nodes, so it is never collected or broadcast. A scoring task
reads the table one file at a time, and each file holds one deep tree or many shallow ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from posixpath import join
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.models.binning import BinEdges, bins_to_bytes, to_bins
from casebook.models.splits import LEAF, Nodes, node_depth, pick, route
from casebook.shipping import ship_package
from casebook.sources.folders import to_arrow_uri, read_json, write_json
from casebook.sources.outputs import replace_table
from casebook.sources.scratch import new_scratch_path

NODES = (
    "tree int, node bigint, feature int, cut tinyint, gain double, value array<double>"
)
# Link functions: how a row's leaf values are aggregated into its prediction.
MEAN = "mean"
LIKELIEST = "likeliest"
SUM = "sum"
LOGISTIC = "logistic"

_NODES_PER_FILE = 2**21
# Number of rows a task buffers before each read of the trees.
_SCORED_ROWS = 400_000


class TreeParams(NamedTuple):
    """The size of one tree. Field names follow Spark ML."""

    depth: int
    numNodes: int


def build_node_table(
    tree: int, nodes: Nodes, prunable_to: Sequence[int] = ()
) -> pa.Table:
    """Convert nodes to the ``NODES`` schema, keeping values only at leaves and ``prunable_to`` depths."""
    has_value = nodes.feature == LEAF
    for depth in prunable_to:
        has_value |= nodes.node >> depth == 1
    offsets = np.append(0, np.cumsum(has_value) * nodes.value.shape[1]).astype(np.int32)
    return pa.table(
        {
            "tree": np.full(len(has_value), tree, np.int32),
            "node": nodes.node,
            "feature": nodes.feature.astype(np.int32),
            "cut": nodes.cut.astype(np.int8),
            "gain": nodes.gain,
            "value": pa.ListArray.from_arrays(offsets, nodes.value[has_value].ravel()),
        }
    )


def _store(nodes_df: DataFrame, n_files: int, path: str) -> DataFrame:
    partitioned_df = nodes_df.repartitionById(n_files, "tree")
    return replace_table(partitioned_df.sortWithinPartitions("tree", "node"), path)


def _list_parquet_files(uri: str) -> tuple[FileSystem, list[str]]:
    file_system, root = FileSystem.from_uri(uri)
    files = file_system.get_file_info(FileSelector(root))
    return file_system, sorted(
        file.path for file in files if file.extension == "parquet"
    )


def _read_file_batches(
    uri: str, numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, paths = _list_parquet_files(uri)
    for file_index in (i for batch in numbers for i in batch["id"].to_pylist()):
        with pq.ParquetFile(paths[file_index], filesystem=file_system) as file:
            yield from file.iter_batches(use_threads=False)


def _read_trees(uri: str) -> Iterator[pa.Table]:
    file_system, paths = _list_parquet_files(uri)
    for path in paths:
        with pq.ParquetFile(path, filesystem=file_system) as file:
            table = file.read(["node", "feature", "cut", "value"], use_threads=False)
        root_indices = np.flatnonzero(table["node"].to_numpy() == 1)
        yield from (
            table[start:end] for start, end in pairwise([*root_indices, len(table)])
        )


def _predict_batch(uri: str, link: str, bins: np.ndarray) -> pa.Array:
    """Score a batch of binned rows, deduplicating them so identical rows are scored only once."""
    encoded = bins_to_bytes(bins).dictionary_encode()
    unique_bins = np.empty((len(encoded.dictionary), bins.shape[1]), np.uint8)
    unique_bins[encoded.indices.to_numpy()] = bins
    return _aggregate_leaf_values(uri, link, np.ascontiguousarray(unique_bins.T)).take(
        encoded.indices
    )


def _aggregate_leaf_values(uri: str, link: str, columns: np.ndarray) -> pa.Array:
    total, n_trees = 0.0, 0
    for tree in _read_trees(uri):
        node, feature, cut = (
            tree[name].to_numpy() for name in ("node", "feature", "cut")
        )
        value_lists = tree["value"].combine_chunks()
        value_index = np.cumsum(np.diff(value_lists.offsets) > 0) - 1
        values = value_lists.flatten().to_numpy().reshape(value_index[-1] + 1, -1)
        total += pick(values, pick(value_index, route(node, feature, cut, columns)))
        n_trees += 1
    if link == LIKELIEST:
        return pa.array(total.argmax(axis=1).astype(float))
    if link == LOGISTIC:
        return pa.array(1 / (1 + np.exp(-2 * total[:, 0])))
    return pa.array(total[:, 0] / (n_trees if link == MEAN else 1))


class Ensemble(Model):
    """A tree ensemble that adds a ``prediction`` column computed from a ``features`` array column.

    It writes its own copy of ``nodes``, so the directory it was loaded from can be overwritten.
    """

    def __init__(self, nodes: DataFrame, edges: BinEdges, link: str, n_files: int):
        super().__init__()
        self.edges = edges
        self.link = link
        self.n_files = n_files
        self._folder = new_scratch_path(nodes.sparkSession, "trees")
        self.nodes = _store(nodes, n_files, self._folder)

    @classmethod
    def of(
        cls, nodes: DataFrame, edges: BinEdges, link: str, n_trees: int, depth: int
    ) -> Ensemble:
        """Create an ensemble, deriving the file count from ``n_trees`` and the maximum ``depth``."""
        n_files = min(n_trees, math.ceil(n_trees * 2 ** (depth + 1) / _NODES_PER_FILE))
        return cls(nodes, edges, link, n_files)

    def pruned(self, n_trees: int, depth: int) -> Ensemble:
        """Return a copy pruned to ``depth``. The nodes at that depth must have stored values."""
        at_max_depth = F.col("node") >= 2**depth
        leaf_cols = {
            "feature": F.lit(LEAF),
            "cut": F.lit(0).cast("tinyint"),
            "gain": F.lit(0.0),
        }
        pruned_df = self.nodes.filter(F.col("node") < 2 ** (depth + 1)).withColumns(
            {
                name: F.when(at_max_depth, value).otherwise(F.col(name))
                for name, value in leaf_cols.items()
            }
        )
        return self.of(pruned_df, self.edges, self.link, n_trees, depth)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        uri = to_arrow_uri(dataset.sparkSession, self._folder)
        edges = self.edges
        link = self.link

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffer, n_buffered = [], 0
            for features in batches:
                buffer.append(to_bins(features, edges))
                n_buffered += len(features)
                if n_buffered >= _SCORED_ROWS:
                    yield _predict_batch(uri, link, np.concatenate(buffer))
                    buffer, n_buffered = [], 0
            if n_buffered:
                yield _predict_batch(uri, link, np.concatenate(buffer))

        ship_package(dataset.sparkSession)
        # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on the prediction.
        predict_udf = F.arrow_udf(score_batches, "double").asNondeterministic()
        return dataset.withColumn("prediction", predict_udf("features"))

    @property
    def trees(self) -> list[TreeParams]:
        """The depth and node count of each tree."""
        tree_stats = (
            self.nodes.groupBy("tree").agg(F.max("node"), F.count("*")).collect()
        )
        return [
            TreeParams(node_depth(max_node_id), n_nodes)
            for _, max_node_id, n_nodes in sorted(tree_stats)
        ]

    def importances(self) -> Sequence[float]:
        """Return each feature's share of the total split gain. Forests weight all trees equally."""
        grouped_splits = self.nodes.filter(F.col("feature") != LEAF).groupBy(
            "tree", "feature"
        )
        gain_rows = grouped_splits.sum("gain").collect()
        gains = np.zeros(
            (max((row.tree for row in gain_rows), default=0) + 1, len(self.edges))
        )
        for tree, feature, gain in gain_rows:
            # Round off floating-point noise that depends on the summation order.
            gains[tree, feature] = float(f"{gain:.9e}")
        gains = gains[gains.any(axis=1)]
        if self.link in (MEAN, LIKELIEST):
            gains /= gains.sum(axis=1, keepdims=True)
        return (gains.sum(axis=0) / (gains.sum() or 1.0)).tolist()

    def save(self, path: str) -> None:
        """Write the node table and its metadata, including the bin edges, to ``path``."""
        spark = self.nodes.sparkSession
        n_stored_files = len(self.nodes.inputFiles())
        ship_package(spark)
        # The files are already sorted, so copy them with one task per file to avoid a shuffle.
        read_batches = partial(_read_file_batches, to_arrow_uri(spark, self._folder))
        nodes_df = spark.range(n_stored_files, numPartitions=n_stored_files).mapInArrow(
            read_batches, NODES
        )
        replace_table(nodes_df, join(path, "trees"))
        metadata = {"edges": self.edges, "link": self.link, "n_files": self.n_files}
        write_json(spark, join(path, "trees.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load an ensemble written by :meth:`save`."""
        metadata = read_json(spark, join(path, "trees.json"))
        return cls(spark.read.schema(NODES).parquet(join(path, "trees")), **metadata)
