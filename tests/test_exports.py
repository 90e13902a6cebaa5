"""Tests for the output files and shuffle volume of exports."""

import gzip
from datetime import timedelta
from pathlib import Path

import pytest

from gatewright import read_snapshot
from gatewright.schema import ROLE_PERMISSIONS, LOGIN_LOG
from gatewright.sources.exports import read_export, write_exports
from tests.made_up import NOW, make_log_row, write_data_dir
from tests.support import rows, get_shuffle_write_bytes


@pytest.fixture
def long_log(spark, tmp_path):
    log_rows = [
        make_log_row(n, n % 500, NOW + timedelta(seconds=17 * n)) for n in range(10_000)
    ]
    return read_snapshot(
        spark, write_data_dir(tmp_path / "stored", {LOGIN_LOG: log_rows})
    )


def test_exporting_multiple_formats_adds_no_shuffle(spark, long_log, out):
    initial_bytes = get_shuffle_write_bytes(spark)
    write_exports(long_log, f"{out}/one", ["parquet"])
    bytes_after_parquet = get_shuffle_write_bytes(spark)
    write_exports(long_log, f"{out}/three")
    assert get_shuffle_write_bytes(spark) - bytes_after_parquet < 1.1 * (
        bytes_after_parquet - initial_bytes
    )


def test_text_files_are_compressed(long_log, out):
    write_exports(long_log, out, ["csv", "json"])
    for file_format in ("csv", "json"):
        assert (
            0
            < sum(
                path.stat().st_size for path in Path(out, file_format).rglob("part-*")
            )
            < 20 * 10_000
        )


def test_large_partition_is_split_into_multiple_text_files(
    spark, long_log, out, monkeypatch
):
    monkeypatch.setattr("gatewright.sources.exports.ROWS_PER_TEXT_FILE", 1000)
    write_exports(long_log, out, ["json"])
    files = Path(out, "json", LOGIN_LOG.name).glob("day=*/part-*")
    assert (
        max(gzip.decompress(path.read_bytes()).count(b"\n") for path in files) == 1000
    )
    assert rows(read_export(spark, out, "json").log) == rows(long_log.log)
