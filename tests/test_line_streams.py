"""Streams of text files: how micro-batches are cut."""

import pytest
from tempest.streaming import jobs


@pytest.fixture
def folder(tmp_path):
    """Six small files of readings, made up for the test."""
    path = tmp_path / "in"
    path.mkdir()
    for i in range(6):
        (path / f"f{i}.txt").write_text("".join(f"s{j},{100 + 10 * i + j},{j}.5\n" for j in range(5)))
    return str(path)


@pytest.mark.parametrize("slide, sql", [(None, False), ("4 seconds", True)])
def test_window_counts_take_many_small_files_at_once(spark, folder, tmp_path, slide, sql):
    query = jobs.write_files(jobs.lines_window_counts(spark, folder, slide, sql), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [30]
