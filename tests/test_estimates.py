"""Test that sketches, bootstrap intervals and samples stay within their stated error bounds."""

from collections import Counter, defaultdict
from math import ceil, floor
from statistics import fmean

import numpy as np
import pytest

from deskpulse.analysis import agents, queries
from deskpulse.helpdesk import Helpdesk
from deskpulse.sources.scratch import materialize
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["messy", "sf0.1"])
def data_dir(request, messy, samples):
    return messy if request.param == "messy" else str(samples / request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_values = {}
    for metric in ("frt_seconds", "resolution_minutes"):
        sql = f"""
            SELECT conversation_created_week AS week, list({metric} ORDER BY {metric})
            FROM support_conversations WHERE week IS NOT NULL AND {metric} IS NOT NULL GROUP BY week"""
        exact_values |= {
            (week, metric): values for week, values in run_sql(data_dir, sql)
        }
    estimates = queries.approx_duration_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in exact_values.items()],
    )
    for week, metric, n, *quantiles in estimates:
        values = exact_values[week, metric]
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                values[max(floor((p - 0.005) * n), 1) - 1]
                <= estimate
                <= values[min(ceil((p + 0.005) * n), n) - 1]
            )


def test_customer_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT created_at::DATE, list(author_id) FROM stg_parts
        WHERE is_message AND is_customer AND author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    authors_by_day = dict(run_sql(data_dir, sql))
    estimates = queries.approx_active_customers(spark, data_dir).collect()
    assert {row.date_day: row.nb_messages for row in estimates} == {
        day: len(authors) for day, authors in authors_by_day.items()
    }
    for row in estimates:
        authors_28d = {
            author
            for day, authors in authors_by_day.items()
            if 0 <= (row.date_day - day).days < 28
            for author in authors
        }
        assert row.customers_day == pytest.approx(
            len(set(authors_by_day[row.date_day])), rel=0.05, abs=2
        )
        assert row.customers_28d == pytest.approx(len(authors_28d), rel=0.05, abs=2)


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    spark, data_dir
):
    sql = "SELECT conversation_id::VARCHAR, try_cast(author AS JSON) ->> 'id' FROM raw_conversation_events"
    heavy_hitters = queries.approx_heavy_hitters(spark, data_dir).collect()
    for dimension, items in zip(
        ("conversation", "author"), zip(*run_sql(data_dir, sql))
    ):
        counts = Counter(item for item in items if item is not None)
        total = counts.total()
        dimension_rows = [row for row in heavy_hitters if row.dimension == dimension]
        assert {row.item for row in dimension_rows} >= {
            item for item, n in counts.items() if n >= total / 100
        }
        for row in dimension_rows:
            assert row.n_total == total and counts[row.item] >= total / 200
            assert abs(row.approx_rows - counts[row.item]) <= total / 200


def test_bootstrap_intervals_match_exact_resampling_distribution(spark, data_dir):
    sql = """
        SELECT admin_id, list(csat_rating) FROM stg_conversations
        JOIN support_agents ON admin_id = csat_rated_teammate_id WHERE csat_rating BETWEEN 1 AND 5 GROUP BY ALL"""
    ratings = dict(run_sql(data_dir, sql))
    intervals = queries.csat_bootstrap_intervals(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in intervals],
        [(agent, len(r), fmean(r)) for agent, r in ratings.items()],
    )
    assert_same_rows(
        queries.csat_bootstrap_intervals(spark, data_dir).collect(), intervals
    )
    for admin_id, n, _, low, high in intervals:
        if n < 10:
            assert (low, high) == (None, None)
            continue
        sum_pmf = np.polynomial.polynomial.polypow(
            np.bincount(ratings[admin_id]) / n, n, maxpower=n
        )
        bounds = np.searchsorted(sum_pmf.cumsum(), [0.01, 0.05, 0.95, 0.99]) / n
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_review_sample_covers_all_strata_and_is_uniform_and_deterministic(
    spark, samples
):
    data_dir = str(samples / "sf0.1")
    sql = """
        SELECT last_support_assignee_id AS agent, conversation_created_week AS week,
            list(conversation_id ORDER BY conversation_id)
        FROM support_conversations WHERE agent IS NOT NULL AND week IS NOT NULL GROUP BY ALL"""
    strata = {(agent, week): members for agent, week, members in run_sql(data_dir, sql)}
    fact_df = materialize(Helpdesk(spark, data_dir).fact)
    sample = agents.review_sample(fact_df).collect()
    assert_same_rows(agents.review_sample(fact_df.repartition(5)).collect(), sample)

    draws, relative_ranks = defaultdict(list), []
    for agent, week, draw_no, conversation_id, stratum_size in sorted(sample):
        assert stratum_size == len(strata[agent, week])
        draws[agent, week].append(draw_no)
        if stratum_size > 5:
            relative_ranks.append(
                (strata[agent, week].index(conversation_id) + 0.5) / stratum_size
            )
    assert draws == {
        key: list(range(1, min(len(members), 5) + 1)) for key, members in strata.items()
    }
    assert len({row.conversation_id for row in sample}) == len(sample)
    assert len(relative_ranks) > 500 and fmean(relative_ranks) == pytest.approx(
        0.5, abs=0.03
    )
