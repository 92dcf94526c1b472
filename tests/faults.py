"""Inject a failure after a chosen write to simulate losing a node."""

from contextlib import contextmanager

import pytest

from tillwatch.sources.stored_table import StoredTable


@contextmanager
def stop_after_write(table_name: str, label: str):
    """Raise right after ``label`` is committed to the named table and expect the block to fail."""

    def inject_failure(write):
        def write_then_fail(table, df, written_label):
            write(table, df, written_label)
            if table.path.endswith(f"/{table_name}") and written_label == label:
                raise RuntimeError("stopped for the test")

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        for method in ("replace", "merge"):
            patch.setattr(
                StoredTable, method, inject_failure(getattr(StoredTable, method))
            )
        with pytest.raises(Exception, match="stopped for the test"):
            yield
