"""Check that the load freshness audit returns exact results with a bounded number of rows per task."""

from datetime import date

import pytest

from deskpulse.quality.audits import load_freshness
from deskpulse.sources.scratch import materialize
from tests.limits import recorded_stages
from tests.rows import collect_columns


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, n_rows):
    # Each id has four rows: two versions, each duplicated. One id is null.
    input_df = spark.range(n_rows).selectExpr(
        "nullif(id div 4, 0) AS id",
        "IF(id % 2 = 0, '2021-10-04 09:00:00.000 Z', NULL) AS updated_at",
        "TIMESTAMP_NTZ '2021-10-06 09:00:00' AS _sdc_batched_at",
    )
    raw_df = materialize(input_df)
    with recorded_stages(spark) as stages:
        daily_metrics = collect_columns(
            load_freshness({"raw": raw_df}, rows_per_task=1_000)
        )
    assert daily_metrics == [
        (
            "raw",
            date(2021, 10, 6),
            n_rows,
            n_rows // 2,
            4,
            n_rows // 4 - 1,
            n_rows // 2,
            172_800_000,
        )
    ]
    assert (
        max(
            stage.rows_received / stage.tasks for stage in stages if stage.rows_received
        )
        <= 1_000
    )
