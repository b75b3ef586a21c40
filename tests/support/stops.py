"""Fault injection for interrupting a run at a chosen table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from lendflow.sources.warehouse import Warehouse


@contextmanager
def stop_before_writing(*table_names: str, after_writes: int = 0) -> Iterator[None]:
    """Fail writes to these tables after the first ``after_writes`` and assert the block raises."""
    original_write = Warehouse._write
    allowed_writes = iter(range(after_writes))
    failed_tables = []

    def failing_write(warehouse, table, *args, **kwargs):
        if table.name in table_names and next(allowed_writes, None) is None:
            failed_tables.append(table.name)
            raise OSError("stopped by the test")
        return original_write(warehouse, table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception):
        patch.setattr(Warehouse, "_write", failing_write)
        yield
    assert set(failed_tables) == set(table_names)
