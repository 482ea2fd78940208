"""Rate limiting and retries for calling remote services from Spark tasks."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrency, rate limit and retry settings. The rate limit is job-wide and split evenly across ``tasks``."""

    tasks: int = 8
    requests_per_second: float = 10.0
    attempts: int = 4
    backoff_seconds: float = 0.5

    def __post_init__(self) -> None:
        if min(self.tasks, self.requests_per_second, self.attempts) <= 0:
            raise ValueError(
                f"The tasks, rate and attempts must all be positive: {self}"
            )


class RateLimiter:
    """Throttles a single task to its share of the policy's rate limit."""

    def __init__(self, policy: RequestPolicy):
        self._policy = policy
        self._next_turn = time.monotonic()

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers for one request, waiting for the rate limit and backing off exponentially on retries."""
        for attempt in range(self._policy.attempts):
            backoff = (
                self._policy.backoff_seconds * 2 ** (attempt - 1) if attempt else 0.0
            )
            delay = max(backoff, self._next_turn - time.monotonic())
            if delay > 0:
                time.sleep(delay)
            self._next_turn = (
                time.monotonic() + self._policy.tasks / self._policy.requests_per_second
            )
            yield attempt


def http_get(url: str, timeout_seconds: float = 60.0) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. Both are None if no readable response was received."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None
