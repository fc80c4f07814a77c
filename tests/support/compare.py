"""Helpers to load tables as plain Python objects and compare results regardless of row order."""

import math
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq


class Tables:
    """Expose each Parquet table in a folder as a list of row objects, e.g. ``Tables(folder).map_place[0].names``."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        return _load(f"{self.folder}/{name}.parquet")


@cache
def _load(path):
    rows = pq.read_table(path).to_pylist()
    for row in rows:
        row["name"], row["category"] = (
            (row.get(column) or {}).get("primary") for column in ("names", "categories")
        )
        bounds = [
            (row.get("bbox") or {}).get(bound)
            for bound in ("xmin", "ymin", "xmax", "ymax")
        ]
        row["box"] = None if None in bounds else tuple(bounds)
    return [SimpleNamespace(**row) for row in rows]


def collect_rows(result):
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        utc = pa.timestamp("us", "UTC")
        result = zip(
            *(
                (c.cast(utc) if pa.types.is_timestamp(c.type) else c).to_pylist()
                for c in result.columns
            )
        )
    return [tuple(row) for row in result]


def _row_sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance=1e-7):
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )

    def is_equal(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
        return a == b

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df):
    """Return the formatted physical plan, with pushed filters and read schemas untruncated."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts every row read, including re-reads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_scanned_rows(df):
    """Return the number of rows the Parquet scan produced when ``df`` was collected."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
