"""Tests that streaming jobs match batch results regardless of arrival order, failures and restarts."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import count
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from deskpulse.definitions import get_query_sql, build_standalone_sql
from deskpulse.helpdesk import Helpdesk
from deskpulse.learning.ratings import RiskModel
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from deskpulse.streaming.events import (
    AgentSessions,
    HourlyVolume,
    StreamingParts,
    WaitingQueue,
)
from deskpulse.streaming.feeds import Feeds
from deskpulse.streaming.ratings import SlidingSatisfaction
from deskpulse.streaming.responses import StreamingFirstResponse, ResponseTargetAlerts
from deskpulse.streaming.risk import (
    AlertPolicy,
    RiskAlerts,
    get_top_rated_agents,
    get_senior_agents,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.limits import override_broadcast_threshold
from tests.messy import generate_messy_tables
from tests.rows import (
    ADA,
    IDLER,
    LEAVER,
    NAMESAKE,
    at,
    collect_columns,
    conversation,
    event,
    format_export_time,
    make_rating_payload,
    format_tags,
    write_parquet,
)

CUSTOMER = ("user", "u1")


class FeedLoader:
    """Writes Parquet files to the streaming source directories, one file per source per micro-batch."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.feeds = Feeds(spark, str(folder), files_per_batch=1)
        self._numbers = count()

    def deliver(self, conversations=(), events=()) -> Feeds:
        filename = f"{next(self._numbers)}.parquet"
        write_parquet(
            self.folder / RAW_CONVERSATIONS / filename, RAW_CONVERSATIONS, conversations
        )
        write_parquet(self.folder / RAW_EVENTS / filename, RAW_EVENTS, events)
        return self.feeds


@pytest.fixture
def loader(spark, tmp_path):
    return FeedLoader(spark, tmp_path / "feeds")


@pytest.fixture
def messy_feeds(loader):
    tables = generate_messy_tables(seed=1)
    for n in range(3):
        loader.deliver(tables[RAW_CONVERSATIONS][n::3], tables[RAW_EVENTS][n::3])
    return loader.feeds


def crash_and_resume(job_factory, feeds):
    """Fail a job after it writes its second micro-batch but before Spark commits it, then restart to replay it."""
    job = job_factory()
    original_apply = job.apply

    def apply_then_crash(batch, batch_id):
        original_apply(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("planned stop")

    job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="planned stop"):
        job.catch_up(feeds)
    return job_factory().catch_up(feeds)


def test_staged_events_match_batch_query(spark, tmp_path, messy, messy_feeds):
    result_df = crash_and_resume(
        lambda: StreamingParts(spark, tmp_path / "job"), messy_feeds
    )
    assert_matches_sql(result_df, messy, get_query_sql("stg_parts"))


def test_first_response_matches_batch_query(spark, tmp_path, messy, messy_feeds):
    with override_broadcast_threshold(spark, -1):
        result_df = crash_and_resume(
            lambda: StreamingFirstResponse(spark, tmp_path / "job"), messy_feeds
        )
    assert_matches_sql(
        result_df,
        messy,
        build_standalone_sql("SELECT * EXCLUDE (frt_minutes) FROM first_response"),
    )


def test_hourly_volume_counts_distinct_ids_per_hour_and_event_type(
    spark, tmp_path, loader
):
    loader.deliver(
        events=[event(1, 1, at(0)), event(2, 1, at(5), None), event(None, 1, at(0))]
    )
    loader.deliver(
        events=[
            event(1, 1, at(9)),
            event(3, 1, at(3_599.999)),
            event(4, 1, at(0), created_at="soon"),
        ]
    )
    feeds = loader.deliver(
        events=[event(1, 1, at(days=-400)), event(5, 1, at(7), None)]
    )
    result_df = crash_and_resume(lambda: HourlyVolume(spark, tmp_path / "job"), feeds)
    assert_same_rows(
        result_df.collect(),
        [(at(0), "Message", 2), (at(0), None, 2), (at(days=-400), "Message", 1)],
    )


def test_late_event_merges_two_sessions(spark, tmp_path, loader):
    loader.deliver(
        events=[event(1, 1, at(0)), event(2, 1, at(3_600)), event(3, 1, at(5_400.001))]
    )
    loader.deliver(
        events=[
            event(4, 1, at(0)),
            event(5, 1, at(-60)),
            event(6, 1, at(4_000), by=CUSTOMER),
        ]
    )
    feeds = loader.deliver(
        events=[event(7, 1, at(1_800)), event(8, 1, at(0), by=("admin", "other"))]
    )
    result_df = crash_and_resume(lambda: AgentSessions(spark, tmp_path / "job"), feeds)
    expected = [
        (ADA, at(-60), at(3_600), 4),
        (ADA, at(5_400.001), at(5_400.001), 1),
        ("other", at(0), at(0), 1),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_waiting_queue_adds_removes_and_restores_entries(spark, tmp_path, loader):
    def ingest_and_collect_queue(*events):
        return collect_columns(
            WaitingQueue(spark, tmp_path / "job").catch_up(
                loader.deliver(events=events)
            )
        )

    messages = [
        event(1, 1, at(0), by=CUSTOMER),
        event(2, 1, at(9), by=CUSTOMER),
        event(3, 1, at(10), by=("bot", "b")),
    ]
    assert ingest_and_collect_queue(*messages) == [(1, at(0), at(9), 2)]
    assert ingest_and_collect_queue(event(4, 1, at(9))) == []
    assert ingest_and_collect_queue(
        event(4, 2, at(9), _sdc_sequence=2), event(5, 1, at(1), "Close")
    ) == [(1, at(9), at(9), 1)]


def test_waiting_queue_counts_messages_across_id_ranges(
    spark, tmp_path, messy, messy_feeds
):
    pending_sql = """
        SELECT conversation_id, min(created_at), max(created_at), count(*)
        FROM stg_parts asked
        WHERE is_message AND is_customer AND conversation_id IS NOT NULL AND created_at IS NOT NULL AND NOT EXISTS (
            FROM stg_parts later
            WHERE later.conversation_id = asked.conversation_id AND later.created_at >= asked.created_at
                AND (later.is_close OR later.is_message AND later.is_admin))
        GROUP BY conversation_id"""
    with override_broadcast_threshold(spark, -1):
        result_df = crash_and_resume(
            lambda: WaitingQueue(spark, tmp_path / "job", ids_per_range=512),
            messy_feeds,
        )
    assert_same_rows(result_df.collect(), run_sql(messy, pending_sql))


def test_sliding_satisfaction_retracts_superseded_ratings(
    spark, tmp_path, messy, messy_feeds
):
    ratings_sql = """
        SELECT admin_id, csat_created_at::DATE, csat_rating
        FROM stg_conversations JOIN support_agents ON admin_id = csat_rated_teammate_id
        WHERE csat_rating IS NOT NULL AND csat_created_at IS NOT NULL"""
    windows = defaultdict(list)
    for admin_id, day, rating in run_sql(messy, ratings_sql):
        for days_back in range(7):
            windows[admin_id, day - timedelta(days_back)].append(rating)
    expected = [
        (*key, len(ratings), fmean(ratings), 100 * fmean(r >= 4 for r in ratings))
        for key, ratings in windows.items()
    ]
    roster_df = Helpdesk(spark, messy).roster
    result_df = crash_and_resume(
        lambda: SlidingSatisfaction(spark, tmp_path / "job", roster_df), messy_feeds
    )
    assert_same_rows(result_df.collect(), expected)


def test_response_target_alerts_once_per_day_and_updates_metrics_on_late_data(
    spark, tmp_path, loader, desk_of
):
    def create_job():
        return ResponseTargetAlerts(spark, tmp_path / "job", desk_of().roster)

    assignments = [event(n, n, at(0), "Assignment", to=ADA) for n in (1, 2, 3)]
    loader.deliver([conversation(1)], assignments)
    loader.deliver(
        [conversation(2, at(days=1)), conversation(3, at(days=7))],
        [event(12, 2, at(5, days=1))],
    )
    feeds = loader.deliver(events=[event(11, 1, at(5))])
    assert collect_columns(crash_and_resume(create_job, feeds).orderBy("date_day")) == [
        (date(2021, 10, 4), date(2021, 10, 4), 1, 1, 100.0, False),
        (date(2021, 10, 5), date(2021, 10, 4), 2, 2, 100.0, False),
        (date(2021, 10, 11), date(2021, 10, 11), 1, 0, 0.0, True),
    ]
    alerts_per_day = Counter(
        day.day
        for day in collect_columns(create_job().outbox.changes(after=0), "date_day")
    )
    assert alerts_per_day == {4: 1, 5: 1, 11: 1}


@pytest.fixture
def new_risk_job(spark, tmp_path, desk_of):
    """Return a factory for jobs whose model predicts high risk for outages and response times of two hours or more."""
    train_rows = [
        (30, ["outage"], None, True),
        (30, ["howto"], None, False),
        (7_200, ["howto"], None, True),
    ] * 200
    train_rows += [(3_000, ["howto"], None, False)] * 200
    schema = "frt_seconds long, tag_names array<string>, segment string, is_csat_negative boolean"
    model = RiskModel.train(spark.createDataFrame(train_rows, schema))
    desk = desk_of()
    return lambda: RiskAlerts(
        spark,
        tmp_path / "job",
        model,
        desk.roster,
        desk.users,
        AlertPolicy([ADA, NAMESAKE]),
    )


def test_risk_alerts_fire_once_and_only_for_open_conversations(loader, new_risk_job):
    outage = {"tags": format_tags("outage")}
    howto = {"tags": format_tags("howto")}
    assignments = [event(n, n, at(1), "Assignment", to=ADA) for n in range(1, 6)]
    loader.deliver(
        [
            conversation(1, at(days=-400), **outage),
            conversation(2, **howto),
            conversation(3, **outage),
            conversation(4, **howto),
            conversation(5, **outage, state="closed"),
        ],
        [*assignments, event(6, 2, at(9)), event(7, 3, at(9), "Close")],
    )
    loader.deliver(events=[event(8, 1, at(90), "Close", _sdc_batched_at=at(hours=3))])
    feeds = loader.deliver(
        [conversation(2, **outage, _sdc_sequence=2, _sdc_batched_at=at(60))]
    )
    result_df = crash_and_resume(new_risk_job, feeds).orderBy("conversation_id")
    assert collect_columns(
        result_df, "conversation_id", "is_running", "alerted_at", "senior_admin_id"
    ) == [
        (1, False, at(9), NAMESAKE),
        (2, True, at(hours=3), NAMESAKE),
        (4, True, at(hours=3), NAMESAKE),
    ]
    assert new_risk_job().outbox.changes(after=0).count() == 3


def test_hourly_batches_alert_on_negative_csat_risk_well_before_close(
    loader, new_risk_job
):
    versions, events, negative_csat_close_times = [], [], {}
    for n in range(30):
        opened_at = at(minutes=2 * n)
        topic = "outage" if n % 3 == 0 else "howto"
        replied_at = opened_at + timedelta(minutes=220 if n % 3 == 1 else 3)
        closed_at = max(replied_at, opened_at + timedelta(minutes=100))
        rating = 5 if n % 3 == 2 else 1
        close_fields = {
            "state": "closed",
            "updated_at": format_export_time(closed_at),
            "conversation_rating": make_rating_payload(rating),
        }
        initial_version = conversation(n, opened_at, tags=format_tags(topic))
        versions += [
            (opened_at, initial_version),
            (closed_at, initial_version | close_fields),
        ]
        events += [
            (opened_at, event(3 * n, n, opened_at, "Assignment", to=ADA)),
            (replied_at, event(3 * n + 1, n, replied_at)),
        ]
        events += [(closed_at, event(3 * n + 2, n, closed_at, "Close"))]
        if rating == 1:
            negative_csat_close_times[n] = closed_at
    for hour in range(5):
        start, end = at(hours=hour), at(hours=hour + 1)
        metadata = {"_sdc_batched_at": end}
        loader.deliver(
            *(
                [row | metadata for time, row in rows if start <= time < end]
                for rows in (versions, events)
            )
        )

    alert_times = dict(
        collect_columns(
            new_risk_job().catch_up(loader.feeds), "conversation_id", "alerted_at"
        )
    )
    assert alert_times.keys() == negative_csat_close_times.keys()
    assert min(
        negative_csat_close_times[n] - alert_times[n] for n in alert_times
    ) >= timedelta(minutes=40)


def test_senior_agents_are_selected_by_seniority_flag_or_top_ratings(desk_of):
    desk = desk_of(
        raw_conversations=[
            conversation(
                1,
                datetime(2021, 1, 1),
                conversation_rating=make_rating_payload(5, IDLER),
            )
        ],
        agent_seniority=[
            {"admin_id": admin_id, "is_senior": is_senior}
            for admin_id, is_senior in {
                ADA: None,
                NAMESAKE: True,
                LEAVER: True,
                "outsider": True,
            }.items()
        ],
    )
    assert get_senior_agents(desk.roster, desk.table("agent_seniority")) == [NAMESAKE]
    assert get_top_rated_agents(desk.conversations, desk.roster, k=2) == [IDLER, ADA]
