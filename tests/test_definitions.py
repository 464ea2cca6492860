"""Test that every query with a reference SQL definition returns the same result as that SQL."""

import inspect
import re

import pytest

from deskpulse.analysis import queries as analysis
from deskpulse.definitions import get_query_sql, statements
from deskpulse.explore import (
    aggregates,
    cells,
    filters,
    joins,
    ordering,
    tables,
    values,
)
from deskpulse.helpdesk import Helpdesk
from deskpulse.models import queries as models
from deskpulse.plans import queries as jobs
from deskpulse.quality import queries as quality
from deskpulse.reports import queries as reports
from tests.comparison import assert_matches_sql, run_sql

EXPLORE_MODULES = (tables, filters, joins, aggregates, ordering, cells, values)
# These queries raise if a record's latest version is malformed, as some are in the messy dataset.
STRICT_QUERIES = (models.stg_conversations, models.stg_parts, cells.timestamp_strict)


def get_defined_queries(*modules):
    return [
        query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and name in statements()
        and query not in STRICT_QUERIES
    ]


@pytest.mark.parametrize(
    "query",
    get_defined_queries(models, reports, quality, analysis, jobs, *EXPLORE_MODULES),
)
def test_query_matches_sql_on_messy_data(spark, messy, query, capsys):
    result_df = query(spark, messy)
    assert_matches_sql(result_df, messy, get_query_sql(query.__name__))
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("model", ["stg_conversations", "stg_parts"])
def test_lenient_staging_matches_sql_on_messy_data(spark, messy, model):
    assert_matches_sql(Helpdesk(spark, messy).model(model), messy, get_query_sql(model))


@pytest.mark.parametrize(
    "query", [*STRICT_QUERIES, *get_defined_queries(models), quality.quality_suite]
)
def test_query_matches_sql_on_sample_data(spark, samples, query):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(query(spark, data_dir), data_dir, get_query_sql(query.__name__))


@pytest.mark.parametrize(
    "query",
    [
        ordering.multi_key_sort,
        ordering.sort_nulls_last,
        ordering.categorical_sort,
        ordering.top_k,
        reports.top_tags,
        reports.worst_rated,
    ],
)
def test_row_order_matches_sql(spark, messy, query):
    assert [tuple(row) for row in query(spark, messy).collect()] == run_sql(
        messy, statements()[query.__name__]
    )
