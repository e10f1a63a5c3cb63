"""Versions of tickets against a line-by-line reading, and the laws of history and backlog."""

import datetime as dt

from caseflow.plans import ticket_history
from caseflow.plans.cleaning import cleaned_tickets

START = dt.datetime(2024, 1, 1)


def test_backlog_ends_with_the_open_tickets(spark, tiny):
    days = ticket_history.daily_ticket_backlog(spark, tiny).orderBy("day").collect()
    assert min(row.open_at_end for row in days) >= 0
    assert days[-1].open_at_end == sum(row.opened - row.closed for row in days)
