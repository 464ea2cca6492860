"""Business settings shared by the builds, checks and analyses."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Settings:
    """Build configuration that cannot be derived from the exports.

    Attributes:
        first_day: First day of the dense daily tables.
        as_of: Last day of the dense daily tables; defaults to today in UTC.
        calendar_start: First day of the date dimension.
        calendar_end: Last day of the date dimension.
        core_agents: Admin ids that the roster must contain for a build to pass its checks.
        min_conversations: Minimum expected conversation count; fewer suggests a truncated export.
    """

    first_day: date = date(2021, 10, 1)
    as_of: date = field(default_factory=lambda: datetime.now(UTC).date())
    calendar_start: date = date(2021, 1, 1)
    calendar_end: date = date(2027, 12, 31)
    core_agents: tuple[str, ...] = ("8100000", "8100137", "8100274", "8100411")
    min_conversations: int = 1000


# The six-month reporting period used by the predefined queries.
STUDY_SETTINGS = Settings(as_of=date(2022, 3, 31))
