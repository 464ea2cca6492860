"""Test turns, assignment intervals and handoffs for one conversation against hand-computed results."""

import pytest

from deskpulse.analysis import agents, flow
from tests.rows import ADA, at, collect_columns, event

CUSTOMER, BOT = ("user", "u1"), ("bot", "b1")


def test_only_a_human_reply_ends_a_turn(desk_of):
    authors = [
        ("admin", ADA),
        CUSTOMER,
        BOT,
        CUSTOMER,
        ("admin", None),
        ("admin", ADA),
        CUSTOMER,
    ]
    helpdesk = desk_of(
        raw_conversation_events=[
            event(n, 1, at(10 * n), by=author) for n, author in enumerate(authors)
        ]
    )
    assert collect_columns(flow.reply_waits(helpdesk.parts).orderBy("turn_no")) == [
        (1, 1, at(10), 2, at(40), None, 30),
        (1, 2, at(60), 1, None, None, None),
    ]


@pytest.fixture
def spells(desk_of):
    steps = ["a", "a", "b", None, "b", "close", "a"]
    events = [
        event(n, 1, at(n), "Close" if step == "close" else "Assignment", to=step)
        for n, step in enumerate(steps)
    ]
    return flow.assignment_spells(desk_of(raw_conversation_events=events).parts)


def test_assignment_interval_end_reasons(spells):
    assert collect_columns(
        spells.orderBy("spell_no"),
        "assignee_id",
        "end_reason",
        "held_seconds",
        "next_assignee_id",
    ) == [
        ("a", "reassigned", 2, "b"),
        ("b", "unassigned", 1, None),
        ("b", "closed", 1, None),
        ("a", "open", None, None),
    ]


def test_handoff_receiver_ranks_higher_than_sender(spells):
    assert collect_columns(agents.handoff_rank(spells).orderBy("assignee_id")) == [
        ("a", 0, 1, pytest.approx(1 / 2.85, abs=1e-8)),
        ("b", 1, 0, pytest.approx(1.85 / 2.85, abs=1e-8)),
    ]
