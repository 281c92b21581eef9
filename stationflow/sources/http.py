"""Fetching current conditions from the weather provider.

One HTTP GET per station request row, run on executors with
``mapInPandas``: ``concurrency`` partitions fetch in parallel, each request
has a timeout, and a failed attempt is retried once after ``delay_s``.  Each
task paces its requests, and waits longer when the provider turns it away.
The transport is injected, so the access key travels with it and never becomes
a column, and tests can supply their own.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_LOG_SCHEMA = (
    "station_id BIGINT, city STRING, country STRING, requested_at TIMESTAMP, fetched_at TIMESTAMP, "
    "attempt INT, status_code INT, body STRING, error STRING"
)

# HTTP status of a provider that limits its callers.
TOO_MANY_REQUESTS = 429

PARAM_COLUMNS = ["q", "format", "num_of_days", "tp", "date"]

# A transport takes the request parameters and returns (HTTP status, body text).
Transport = Callable[[Mapping[str, object]], tuple[int, str]]


class HttpTransport:
    """GET ``url`` with the parameters plus the access key, with a timeout."""

    def __init__(self, url: str, api_key: str | None = None, timeout_s: float = 30.0):
        self.url = url
        self.api_key = api_key
        self.timeout_s = timeout_s

    def __call__(self, params: Mapping[str, object]) -> tuple[int, str]:
        query = dict(params)
        if self.api_key:
            query["key"] = self.api_key
        full = f"{self.url}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout_s) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


class TokenBucket:
    """Lets at most ``per_second`` requests a second through, after ``burst`` at once."""

    def __init__(self, per_second: float, burst: int, sleep: Callable[[float], None], clock: Callable[[], dt.datetime]):
        self._rate, self._burst, self._sleep, self._clock = per_second, burst, sleep, clock
        self._tokens, self._filled = float(burst), clock()

    def _fill(self) -> None:
        now = self._clock()
        self._tokens = min(self._burst, self._tokens + (now - self._filled).total_seconds() * self._rate)
        self._filled = now

    def take(self) -> None:
        """Wait until a request may go out."""
        self._fill()
        # The sleep can end a little early, so the clock decides.
        while self._tokens < 1 - 1e-6:
            self._sleep((1 - self._tokens) / self._rate)
            self._fill()
        self._tokens -= 1


def has_observation(status: int | None, body: str | None) -> bool:
    """True when a response can be collected: status 200 and a non-empty current condition list."""
    if status != 200 or body is None:
        return False
    try:
        data = json.loads(body).get("data", {})
        conditions = data.get("current_condition")
    except (ValueError, AttributeError):
        return False
    return isinstance(conditions, list) and len(conditions) > 0 and isinstance(conditions[0], dict)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def fetch_responses(
    requests: DataFrame,
    transport: Transport,
    retries: int = 1,
    delay_s: float = 60.0,
    concurrency: int = 32,
    per_second: float | None = None,
    limited_delay_s: float = 300.0,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] = _now,
) -> DataFrame:
    """A fetch log: one row per attempt, with body, fetch time, status and error.

    ``requests`` is the output of ``build_requests``; they are dealt to
    ``concurrency`` tasks.  An attempt fails on a transport error (timeout,
    refused connection), a non-200 status or a body without a current
    condition.  Each task retries its failed requests together, up to
    ``retries`` times, after one wait of ``delay_s`` seconds.  An answer with
    status 429 (too many requests) ends the round early: what the task has not
    sent yet waits with the failed requests, and for ``limited_delay_s``.
    ``per_second`` limits the requests of all tasks together: each task gets
    an equal share of it.  The result is lazy and side-effecting: write it
    once and read the written log, never act on it twice.
    """

    def attempt(request: dict, number: int) -> dict:
        requested_at = clock()
        try:
            status, body = transport({k: request[k] for k in PARAM_COLUMNS})
            error = None if status == 200 else f"HTTP {status}"
            fetched_at = clock()
        except Exception as failure:  # recorded in the log, not raised
            status, body, error, fetched_at = None, None, f"{type(failure).__name__}: {failure}", None
        if error is None and not has_observation(status, body):
            error = "no current condition"
        return dict(station_id=request["station_id"], city=request["city"], country=request["country"],
                    requested_at=requested_at, fetched_at=fetched_at, attempt=number,
                    status_code=status, body=body, error=error)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket = TokenBucket(per_second / concurrency, 1, sleep, clock) if per_second else None
        for batch in batches:
            waiting, rows = [(request, 1) for request in batch.to_dict("records")], []
            for last in [False] * retries + [True]:
                failed, limited = [], False
                for place, (request, number) in enumerate(waiting, 1):
                    if bucket:
                        bucket.take()
                    row = attempt(request, number)
                    rows.append(row)
                    if row["error"] is not None:
                        failed.append((request, number + 1))
                    limited = row["status_code"] == TOO_MANY_REQUESTS and not last
                    if limited:
                        failed += waiting[place:]
                        break
                waiting = failed
                if last or not waiting:
                    break
                sleep(limited_delay_s if limited else delay_s)
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_LOG_SCHEMA.split(", ")])
            out["status_code"] = out["status_code"].astype("Int32")
            yield out

    log = requests.repartition(concurrency).mapInPandas(fetch, FETCH_LOG_SCHEMA)
    response_id = F.abs(F.xxhash64("station_id", "requested_at", "attempt"))
    return log.select(response_id.alias("response_id"), *[c.split()[0] for c in FETCH_LOG_SCHEMA.split(", ")])
