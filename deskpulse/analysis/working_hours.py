"""Response times measured in business hours."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from deskpulse.functions.sql import is_one_of, literal
from deskpulse.functions.times import day_of, iso_weekday, whole_seconds
from deskpulse.models.intermediate import RESPONSE_TARGET_SECONDS
from deskpulse.operators.spines import build_date_spine_from_rows
from deskpulse.sources.scratch import materialize


@dataclass(frozen=True)
class WorkingHours:
    """The team's business hours in local time.

    Attributes:
        zone: The team's time zone; daylight saving time is observed.
        opens: Start of the working day as an offset from local midnight, inclusive.
        closes: End of the working day as an offset from local midnight, exclusive; at most 24 hours.
        weekdays: Working days as ISO weekdays, Monday 1 to Sunday 7.
        holidays: Non-working local dates.
    """

    zone: str = "Europe/Paris"
    opens: timedelta = timedelta(hours=9)
    closes: timedelta = timedelta(hours=18)
    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)
    holidays: tuple[date, ...] = ()

    def __post_init__(self):
        if not timedelta() <= self.opens < self.closes <= timedelta(hours=24):
            raise ValueError(
                "working hours must open before they close, within one day"
            )


def _build_work_calendar(date_spine: DataFrame, hours: WorkingHours) -> DataFrame:
    """Return each local ``date_day`` with its ``shift``: start, duration and cumulative prior business seconds."""

    def to_epoch_seconds(time_of_day: timedelta) -> str:
        local_timestamp = f"CAST(date_day AS TIMESTAMP_NTZ) + INTERVAL {time_of_day.total_seconds():.0f} SECONDS"
        return whole_seconds(
            f"convert_timezone({literal(hours.zone)}, 'UTC', {local_timestamp})"
        )

    is_holiday = is_one_of("date_day", hours.holidays)
    is_workday = (
        f"{is_one_of(iso_weekday('date_day'), hours.weekdays)} AND NOT {is_holiday}"
    )
    shifts = date_spine.selectExpr(
        "date_day",
        f"{to_epoch_seconds(hours.opens)} AS starts",
        f"IF({is_workday}, {to_epoch_seconds(hours.closes)} - {to_epoch_seconds(hours.opens)}, 0) AS lasts",
    )
    worked_before = "sum(lasts) OVER (ORDER BY date_day) - lasts"
    return shifts.selectExpr(
        "date_day", f"struct(starts, lasts, {worked_before} AS worked_before) AS shift"
    )


def business_hours_response(
    responses: DataFrame, hours: WorkingHours = WorkingHours()
) -> DataFrame:
    """Convert each first-response time to business seconds, across any number of days.

    A calendar table stores cumulative business time, so the response time is the difference between
    the cumulative values at the first reply and at conversation creation.
    """

    def to_local_date(timestamp: str) -> str:
        return day_of(f"convert_timezone('UTC', {literal(hours.zone)}, {timestamp})")

    def cumulative_seconds(epoch_seconds: str, shift: str) -> str:
        return f"({shift}.worked_before + least(greatest({epoch_seconds} - {shift}.starts, 0), {shift}.lasts))"

    response_times = responses.where("frt_seconds IS NOT NULL").selectExpr(
        "conversation_id",
        "frt_seconds",
        f"{whole_seconds('conversation_created_at')} AS asked",
        f"{to_local_date('conversation_created_at')} AS asked_on",
        f"{to_local_date('first_admin_reply_at')} AS answered_on",
    )
    response_times = materialize(response_times)
    # Safe to broadcast at any data volume: one small row per day, bounded by the exports' four-digit years.
    calendar = broadcast(
        _build_work_calendar(
            build_date_spine_from_rows(response_times, "asked_on", "answered_on"), hours
        )
    )
    with_shifts = response_times.join(
        calendar.toDF("asked_on", "first_shift"), "asked_on", "left"
    ).join(calendar.toDF("answered_on", "last_shift"), "answered_on", "left")
    business_seconds = f"{cumulative_seconds('asked + frt_seconds', 'last_shift')} - {cumulative_seconds('asked', 'first_shift')}"
    return with_shifts.selectExpr(
        "conversation_id",
        "frt_seconds",
        f"{business_seconds} AS business_seconds",
        "asked - first_shift.starts BETWEEN 0 AND first_shift.lasts - 1 AS created_in_hours",
        f"{business_seconds} < {RESPONSE_TARGET_SECONDS} AS is_under_5_business_min",
    )
