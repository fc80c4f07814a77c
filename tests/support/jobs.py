"""Run a job and validate its output against equivalent SQL, a reference implementation or property checks."""

import sys
from pathlib import Path

import duckdb

from mapweave.plans.index import discover_jobs
from tests.support import expected, properties
from tests.support.columns import EXPECTED_SCHEMAS
from tests.support.compare import (
    Tables,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

JOBS = discover_jobs()

# Physical plan operators for all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def check_job(name, spark, data_dir, jts):
    result_df = JOBS[name](spark, str(data_dir))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    rows = collect_rows(result_df)
    if query := getattr(
        sys.modules[JOBS[name].__module__], f"{name.upper()}_SQL", None
    ):
        assert_same_rows(rows, run_sql(query, data_dir))
    elif hasattr(properties, name):
        getattr(properties, name)(rows, Tables(data_dir), jts)
    else:
        assert_same_rows(rows, getattr(expected, name)(Tables(data_dir), jts))
    return rows
