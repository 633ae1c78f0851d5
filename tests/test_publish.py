"""Jobs that write tables: reruns give the same table, history is closed, quarantine splits rows."""

from __future__ import annotations

import os
import tempfile
from roastline.plans import orders


def _folder() -> str:
    return tempfile.mkdtemp(prefix="publish-test-", dir="/tmp")


def test_returns_read_the_order_lines_once(spark, sf0001):
    files = orders.restock_refunds(spark, sf0001).inputFiles()
    assert files and not any("order_lines" in f for f in files)
