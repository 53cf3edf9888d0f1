"""Helpers for injecting job failures and detecting which files a job wrote."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tickerlake.sources.table import Table


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_while_publishing():
    """Inject and expect a failure after a rewrite deletes old rows but before it adds new ones."""

    def truncate_and_fail(table, partitions):
        if partitions is None:
            table.spark.createDataFrame([], table.schema).write.parquet(
                table.location, "overwrite"
            )
        for partition in partitions or ():
            table._empty_partition(partition)
        raise SimulatedJobFailure("stopped on purpose")

    with stop_at(Table, "_publish", truncate_and_fail):
        yield


@contextmanager
def stop_at(owner, name, replacement=None):
    """Patch the named function of a module or class to fail, and expect the block to raise."""

    def raise_failure(*_):
        raise SimulatedJobFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, replacement or raise_failure)
        yield


def list_data_files(location) -> set[str]:
    """Return relative data file paths under ``location``. Each Spark write uses new file names."""
    return {str(path.relative_to(location)) for path in Path(location).rglob("part-*")}
