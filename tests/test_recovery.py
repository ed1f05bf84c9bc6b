"""Renamed columns and repeated regional deliveries."""

import os
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from wattlake.operators.renamed import _best_assignment


def test_each_header_serves_one_column():
    pairs = pd.DataFrame(
        [("f", "h1", "a", 0.95), ("f", "h1", "b", 0.9), ("f", "h2", "a", 0.94), ("f", "h3", "c", 0.8)],
        columns=["file_name", "header", "column_name", "confidence"],
    )
    assert set(zip(*_best_assignment(pairs)[["column_name", "header"]].T.values)) == {("a", "h2"), ("b", "h1"), ("c", "h3")}
