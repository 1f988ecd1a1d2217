"""Tests that exiting a scratch_tables context deletes only the tables created inside it."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from barwright.session import materialize_frame, scratch_tables


def create_scratch_folder(spark) -> Path:
    return Path(
        urlparse(materialize_frame(spark.range(3), "numbers").inputFiles()[0]).path
    ).parent


def test_context_deletes_only_its_own_tables(spark):
    preexisting_dir = create_scratch_folder(spark)
    with scratch_tables(spark):
        outer_dir = create_scratch_folder(spark)
        with scratch_tables(spark):
            inner_dir = create_scratch_folder(spark)
        assert outer_dir.exists() and not inner_dir.exists()
    assert (
        preexisting_dir.exists()
        and create_scratch_folder(spark).exists()
        and not outer_dir.exists()
    )


def test_context_deletes_its_tables_on_exception(spark):
    with pytest.raises(RuntimeError), scratch_tables(spark):
        scratch_dir = create_scratch_folder(spark)
        raise RuntimeError
    assert not scratch_dir.exists()
