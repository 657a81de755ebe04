"""Inject a job failure during a table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from courtflow.sources.keyed_table import KeyedTable


@contextmanager
def stopped_while_writing(*tables: KeyedTable, version: int) -> Iterator[None]:
    """Fail any write of ``version`` to the tables, leaving partial output, and assert that the enclosed job raises."""

    def failing_write(table, df, write_version, kind):
        if write_version != version:
            return KeyedTable._write(table, df, write_version, kind)
        incomplete_dir = Path(table.path) / f"{write_version:010d}-{kind}-deadbeef"
        incomplete_dir.mkdir(parents=True, exist_ok=True)
        # Deliberately corrupt, to simulate a partially written file.
        (incomplete_dir / "part-00000.parquet").write_bytes(b"PAR1")
        raise RuntimeError("stopped on purpose")

    for table in tables:
        table._write = partial(failing_write, table)
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
    finally:
        for table in tables:
            del table._write
