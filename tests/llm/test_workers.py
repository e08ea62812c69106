"""Tests for per-task memory limits and for distributing the package to executors."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pyarrow as pa

from casebook.llm.words import WordCache
from casebook.llm.workers import BATCH_BYTES, prepare_workers, iter_text_batches


def test_batches_approximate_target_size_without_splitting_texts():
    sizes = [0, BATCH_BYTES // 2, BATCH_BYTES // 2, 3 * BATCH_BYTES, 1, 0]
    batches = iter_text_batches(pa.array([b"x" * size for size in sizes]))
    assert [list(map(len, batch.to_pylist())) for batch in batches] == [
        sizes[:3],
        sizes[3:4],
        sizes[4:],
    ]


def test_full_cache_returns_correct_values_without_evicting_entries():
    def compute_lengths(words):
        computed.extend(words)
        return pa.array(map(len, words), pa.int32())

    computed, long_word = [], b"x" * 500
    cache = WordCache(compute_lengths, max_bytes=100)
    for words in (
        [b"a", b"bb", b"a"],
        [long_word, b"bb", long_word],
        [b"a", long_word],
    ):
        values, indices = cache.look_up(pa.array(words))
        assert values.take(indices).to_pylist() == list(map(len, words))
    assert computed == [b"a", b"bb", long_word, long_word]


def test_package_is_distributed_once_via_checkpoint_dir(spark, tmp_path):
    for _ in range(2):
        prepare_workers(spark)
    (archive,) = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "casebook/library-*.zip"
    )
    assert any(name.endswith(archive.name) for name in spark.sparkContext.listFiles)
    code = (
        f"import sys; sys.path.insert(0, {str(archive)!r}); import casebook.llm.roles"
    )
    subprocess.run([sys.executable, "-E", "-c", code], cwd=tmp_path, check=True)
