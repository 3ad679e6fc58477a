"""Every valid record is either counted or late, however deliveries are grouped."""

from datetime import datetime

import pytest

from cosim.session import fresh_dir

START = datetime(2026, 3, 1, 12)


def test_a_marker_is_never_replaced(spark):
    from cosim.sources import storage

    root = fresh_dir(spark, "markers")
    assert storage.read_marker(spark, f"{root}/_CURRENT") is None
    for text in ("first", "second"):
        storage.write_marker(spark, f"{root}/_CURRENT", text)
        assert storage.read_marker(spark, f"{root}/_CURRENT").strip() == text
    assert len([n for n in storage.list_names(spark, root) if n.startswith("_CURRENT-")]) == 2
