"""Generate random helpdesk data with far more quality issues than real data. All values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.rows import ADA, LEAVER, NAMESAKE, format_export_time

# Period, day and ISO year boundaries, plus DST transitions in Paris and Los Angeles.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2021-09-30 23:55",
        "2021-10-04 00:00",
        "2021-10-29 15:58",
        "2021-11-07 01:30",
        "2022-01-02 23:59",
        "2022-01-31 08:00",
        "2022-02-21 23:30",
        "2022-02-28 07:55",
        "2022-03-13 02:30",
        "2022-03-25 17:00",
        "2022-03-31 23:00",
    )
]
# Time gaps, in seconds, at and around each threshold.
_GAP_SECONDS = [
    0,
    0,
    0.1,
    0.9,
    59,
    60,
    299.2,
    300,
    1_799.999,
    1_800,
    1_800.001,
    3_600,
    7_200,
    86_400,
    604_800,
]
_ADMINS = [ADA, ADA, NAMESAKE, LEAVER, "8109999"]
_USERS = ["u1", "u1", "u1", "u2", "u3", "u4", "U4", "u5", "u6", ""]
_TAGS = [
    "billing",
    "billing",
    "Billing",
    "billing ",
    "login",
    "défaut",
    "de\u0301faut",
    "😀",
    "\uff5e",
    "",
    None,
]
_REMARKS = [
    None,
    "",
    "Très bien, merci",
    'tre\u0300s LENT\n"lent"',
    "slow \\ 2 times",
    "助かりました 👍",
    "...",
    "null",
]
_MALFORMED_TIMESTAMPS = [
    "",
    "soon",
    "2021-02-30 09:00:00.000 Z",
    "2021-10-04 09:00:00 Z",
    "2021-10-04 09:00:00.000 Z\n",
]
_EDGE_CASE_JSON = [
    "",
    "null",
    " null ",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"id": "1"} x',
    '{"id": "1',
    "{'id': '1'}",
]


class _RandomRowGenerator(random.Random):
    def time_near(self, start: datetime) -> datetime:
        return start + timedelta(
            seconds=self.choice(_GAP_SECONDS) * self.choice([1] * 14 + [-1])
        )

    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def person(self, person_type: str) -> str:
        person_id = self.mostly(
            self.choice(_USERS if person_type == "user" else _ADMINS), [None, 8100000]
        )
        payload = json.dumps(
            {"type": person_type, "id": person_id}, sort_keys=self.random() < 0.3
        )
        return self.mostly(payload, _EDGE_CASE_JSON)

    def with_holes(self, rows: list[dict], keep: tuple[str, ...] = ()) -> list[dict]:
        return [
            {
                name: v if name in keep or self.random() > 0.03 else None
                for name, v in row.items()
            }
            for row in rows
        ]

    def delivered(self, rows: list[dict], keep: tuple[str, ...] = ()) -> list[dict]:
        rows = self.with_holes(rows, keep)
        rows += self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def version(self, record_id: int, created_at: datetime) -> dict:
        updated_at = created_at + timedelta(days=self.choice([0, 0, 1, 9]))
        return {
            "id": record_id,
            "created_at": self.mostly(
                format_export_time(created_at),
                [
                    *_MALFORMED_TIMESTAMPS,
                    format_export_time(created_at + timedelta(days=7)),
                ],
            ),
            "updated_at": self.mostly(
                format_export_time(updated_at), _MALFORMED_TIMESTAMPS
            ),
            "_sdc_sequence": self.choice([9, 10]),
            "_sdc_batched_at": updated_at
            + timedelta(hours=self.choice([0, 0, 0, 1, 24, 25, 800, -1.00001])),
        }

    def conversation(self, conversation_id: int, created_at: datetime) -> dict:
        rating = {
            "rating": self.choice(
                [1, 1, 2, 3, 4, 5, 5, "4", 4.5, 2.49, -0.5, 6, "n/a", None, 1e12, True]
            ),
            "remark": self.choice(_REMARKS),
            "created_at": self.mostly(
                f"{created_at:%Y-%m-%dT%H:%M:%S}{self.choice(['+02', '-0800', '+05:30'])}",
                [7, ""],
            ),
            "teammate": self.mostly(
                {"type": "admin", "id": self.choice(_ADMINS)},
                [None, "x", {"id": 8100137}],
            ),
        }
        tags = [
            self.mostly({"name": self.choice(_TAGS)}, [{}, "login", None])
            for _ in range(self.randrange(5))
        ]
        return {
            **self.version(conversation_id, created_at),
            "waiting_since": self.choice(
                [format_export_time(created_at), *_MALFORMED_TIMESTAMPS]
            ),
            "snoozed_until": None,
            "state": self.choice(["open", "closed", "closed", "snoozed", "Closed"]),
            "is_open": self.random() < 0.5,
            "is_read": self.random() < 0.5,
            "priority": self.choice(
                ["priority", "not_priority", "not_priority", "Priority"]
            ),
            "assignee": self.person("admin"),
            "conversation_rating": self.mostly(json.dumps(rating), _EDGE_CASE_JSON),
            "tags": self.mostly(
                json.dumps(tags, ensure_ascii=self.random() < 0.5), _EDGE_CASE_JSON
            ),
        }

    def event(
        self,
        event_id: int,
        conversation_id: int,
        opened_at: datetime,
        created_at: datetime,
    ) -> dict:
        assignee = {
            "type": self.choice(["admin", "admin", "team", None]),
            "id": self.choice([*_ADMINS, "92", None]),
        }
        return {
            **self.version(event_id, created_at),
            "conversation_id": self.mostly(conversation_id, [conversation_id + 1, 999]),
            "notified_at": self.choice(
                [format_export_time(created_at), *_MALFORMED_TIMESTAMPS]
            ),
            "conversation_created_at": format_export_time(
                self.mostly(opened_at, [created_at])
            ),
            "part_group": self.choice(
                ["Message"] * 6
                + ["Assignment"] * 4
                + ["Close", "Close", "Snooze", "message"]
            ),
            "author": self.person(
                self.choice(["admin"] * 3 + ["user"] * 3 + ["bot", "Admin"])
            ),
            "assigned_to": self.mostly(
                repr(assignee),
                [json.dumps(assignee), "{'id': '', 'id':'92'}", "{'id': 92}"],
            ),
        }


def generate_messy_tables(
    seed: int, n_conversations: int = 150
) -> dict[str, list[dict]]:
    """Generate rows for every input table except the file drops. Conversation 0 is a hot key with a third of the events."""
    rng = _RandomRowGenerator(seed)
    open_times = [
        rng.time_near(rng.choice(_BASE_TIMESTAMPS)) for _ in range(n_conversations)
    ]
    conversations = [
        rng.conversation(n, opened_at)
        for n, opened_at in enumerate(open_times)
        for _ in range(rng.randint(1, 4))
    ]
    events = []
    for event_id in range(14 * n_conversations):
        conversation_id = (
            0 if rng.random() < 1 / 3 else rng.randrange(n_conversations - 3)
        )
        created_at = rng.time_near(open_times[conversation_id])
        events += [
            rng.event(
                event_id, conversation_id, open_times[conversation_id], created_at
            )
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]
    accounts = [
        {
            "account_id": n,
            "parent_account_id": rng.choice(
                [n + 1, n + 1, rng.randrange(30), rng.randrange(30), n, None]
            ),
            "segment": rng.choice(["smb", "SMB", "enterprise", None]),
            "mrr_cents": rng.choice([0, 500, 500, 12_000, None]),
            "signed_on": rng.choice(
                [date(2019, 1, 1), date(2021, 1, 31), date(2022, 3, 1)]
            ),
        }
        for n in range(25)
    ]
    contacts = [
        {
            "contact_id": n,
            "user_id": rng.choice([*_USERS[2:], *(f"x{n}" for _ in range(20))]),
            "account_id": rng.randrange(27),
            "email": rng.choice(
                [" A{}@x", "a{}@x", "É{}@x", "é{}@x", "unknown"]
            ).format(rng.randrange(15)),
            "phone": rng.choice(
                ["+00 0000-{:02}", "000000{:02}", "00000{:02}", ""]
            ).format(rng.randrange(25)),
            "updated_at": rng.choice(_BASE_TIMESTAMPS[:2]),
        }
        for n in range(60)
    ]
    usage = [
        {
            "usage_id": n,
            "user_id": rng.choice(_USERS),
            "occurred_at": rng.choice(open_times)
            - timedelta(
                seconds=rng.choice(_GAP_SECONDS), microseconds=rng.randrange(2)
            ),
            "feature": rng.choice(["export", "Export", "rota"]),
            "outcome": rng.choice(["ok", "error", "Error"]),
        }
        for n in range(4 * n_conversations)
    ]
    labels = [
        {
            "conversation_id": rng.randrange(n_conversations + 5),
            "theme": rng.choice(["bug", "other", "ux_question"]),
            "labeled_at": rng.choice(_BASE_TIMESTAMPS[:2]),
        }
        for _ in range(n_conversations)
    ]
    return {
        "raw_conversations": rng.delivered(conversations),
        "raw_conversation_events": rng.delivered(events),
        "crm_accounts": rng.with_holes(accounts, keep=("account_id",)),
        "crm_contacts": rng.with_holes(contacts, keep=("contact_id",)),
        "product_usage": rng.delivered(usage, keep=("usage_id", "occurred_at")),
        "remark_labels": rng.delivered(labels, keep=("conversation_id",)),
    }
