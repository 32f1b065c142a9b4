"""Configuration options for a run."""

import calendar
from dataclasses import dataclass
from datetime import date

# The default reporting date for queries. It is fixed so that results are reproducible.
DEFAULT_AS_OF = date(2025, 7, 1)


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class SegmentRules:
    """Rules for assigning businesses to segments.

    ``ignored_domains`` lists email domains, typically public ones, whose users are not treated as a VIP's staff.
    """

    as_of: date = DEFAULT_AS_OF
    lookback_months: int = 12
    vip_count: int = 25
    ignored_domains: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.lookback_months < 0 or self.vip_count < 0:
            raise ValueError("lookback_months and vip_count must not be negative")

    @property
    def recent_since(self) -> date:
        """The inclusive start date of the lookback window for recent orders."""
        return months_before(self.as_of, self.lookback_months)


@dataclass(frozen=True)
class LinkPrefixes:
    """URL prefixes for a report's ticket and business links."""

    ticket: str = "https://helpdesk.example/tickets/"
    business: str = "https://admin.example/businesses/"


@dataclass(frozen=True)
class CallPolicy:
    """Rate limiting and retry policy for language model calls.

    Rate limits, transport errors and unparseable replies all count toward ``max_attempts``. At most ``concurrency``
    requests are in flight, so the provider receives at most ``concurrency / pause_seconds`` requests per second.
    Requests are I/O-bound, so with a thread-safe client ``threads_per_task`` lets one core run many at once.
    Replies are committed every ``requests_per_commit`` requests, so an interrupted run loses at most that many.
    """

    max_attempts: int = 5
    pause_seconds: float = 1
    retry_wait_seconds: float = 10
    concurrency: int = 8
    threads_per_task: int = 1
    requests_per_commit: int = 2000

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.requests_per_commit < 1:
            raise ValueError("max_attempts and requests_per_commit must be at least 1")
        if not 1 <= self.threads_per_task <= self.concurrency:
            raise ValueError("threads_per_task must lie between 1 and concurrency")
        if self.pause_seconds < 0 or self.retry_wait_seconds < 0:
            raise ValueError("waits must not be negative")


DEFAULT_RULES = SegmentRules()
DEFAULT_LINKS = LinkPrefixes()
DEFAULT_POLICY = CallPolicy()
