"""Tests for response times measured in business hours, using hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from deskpulse.analysis.working_hours import WorkingHours, business_hours_response
from tests.rows import collect_columns, conversation, event

ALWAYS_OPEN = WorkingHours(
    opens=timedelta(), closes=timedelta(hours=24), weekdays=tuple(range(1, 8))
)


@pytest.mark.parametrize(
    ("hours", "asked", "answered", "expected"),
    [
        # In Paris, daylight saving time ends on 2021-10-31 and starts on 2022-03-27.
        (WorkingHours(), "2021-10-29 15:58", "2021-11-01 08:02", (240, True)),
        (WorkingHours(), "2022-03-25 17:00", "2022-03-28 07:00", (0, False)),
        (
            WorkingHours(holidays=(date(2021, 11, 1),)),
            "2021-10-29 15:58",
            "2021-11-02 08:02",
            (240, True),
        ),
        (ALWAYS_OPEN, "2021-10-30 12:00", "2021-11-01 12:00", (2 * 86_400, True)),
        (
            WorkingHours(zone="Pacific/Auckland"),
            "2021-10-03 20:00",
            "2021-10-04 20:00",
            (9 * 3_600, True),
        ),
    ],
)
def test_computes_response_time_in_business_seconds(
    desk_of, hours, asked, answered, expected
):
    desk = desk_of(
        raw_conversations=[conversation(1, datetime.fromisoformat(asked))],
        raw_conversation_events=[event(1, 1, datetime.fromisoformat(answered))],
    )
    assert collect_columns(
        business_hours_response(desk.responses, hours),
        "business_seconds",
        "created_in_hours",
    ) == [expected]


def test_rejects_opening_time_after_closing_time():
    with pytest.raises(ValueError):
        WorkingHours(opens=timedelta(hours=22), closes=timedelta(hours=6))
