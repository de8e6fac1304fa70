"""Fetching film documents from the film-metadata web service.

Keys are spread over Spark partitions and fetched inside ``mapInPandas``
tasks, one key at a time per task, under the retry policy below.  The global
request ceiling is shared evenly between the partitions, so ``p`` partitions
each pace themselves at ``rate / p`` requests per second.  Every response is
returned as a row, ready to be landed; nothing is collected on the driver.

The transport, the sleep and the clock are injectable, so the policy is
tested without a network, a server or real waiting.  The service credential
is supplied by the caller and never appears in a result column.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FetchTimeout(Exception):
    """No response within the timeout."""


class FetchConnectionError(Exception):
    """The connection failed before a response arrived."""


@dataclass(frozen=True)
class Response:
    status: int
    headers: dict = field(default_factory=dict)
    body: str | None = None


# A transport sends one GET and returns the response, or raises FetchTimeout or
# FetchConnectionError.
Transport = Callable[[int], Response]


# Attempt ids are derived from the request id; a request makes fewer attempts than this.
ATTEMPT_SLOTS = 16


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and pacing policy of the fetch."""

    max_attempts: int = 4
    timeout_s: float = 10.0
    backoff_base_s: float = 2.0
    backoff_cap_s: float = 30.0
    throttle_default_s: float = 2.0
    requests_per_second: float = 40.0

    def __post_init__(self):
        if not 0 < self.max_attempts < ATTEMPT_SLOTS:
            raise ValueError(f"max_attempts must be from 1 to {ATTEMPT_SLOTS - 1}")

    def backoff(self, attempt_no: int) -> float:
        """Wait after failed attempt ``attempt_no`` (1-based): 2, 4, 8, ... seconds, capped."""
        return min(self.backoff_base_s * 2 ** (attempt_no - 1), self.backoff_cap_s)


def retry_after_seconds(header: str | None, default: float) -> float:
    """Seconds named by a Retry-After header; a date or anything unreadable gives ``default``."""
    if header is None:
        return default
    text = header.strip()
    if text.isdigit():
        return float(int(text))
    return default


@dataclass(frozen=True)
class Attempt:
    """One HTTP attempt as it goes into the attempt log."""

    attempt_no: int
    sent_at: float
    http_status: int | None
    error: str | None
    retry_after: str | None
    elapsed_ms: int | None


@dataclass
class FetchResult:
    outcome: str
    http_status: int | None
    attempts: int
    body: str | None
    error: str | None = None
    trail: list = field(default_factory=list)


def fetch_one(
    movie_id: int,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.time,
    first_attempt: int = 1,
) -> FetchResult:
    """Fetch one key under the policy.

    ok: a 200 with a non-empty JSON object; empty: a 200 whose body is empty
    or not an object; not_found: a 404 (never retried); invalid_id: a key <= 0
    (never sent); exhausted: no 200 or 404 in ``max_attempts`` attempts.
    429 waits Retry-After seconds (or the default); other errors, timeouts
    and connection errors back off; no wait follows the last attempt.
    Every attempt is recorded in ``trail``.  A request that was stopped before
    goes on at ``first_attempt``.
    """
    if movie_id is None or movie_id <= 0:
        return FetchResult("invalid_id", None, 0, None)
    status: int | None = None
    error: str | None = None
    trail: list[Attempt] = []
    for attempt_no in range(first_attempt, policy.max_attempts + 1):
        wait = 0.0
        sent = clock()
        retry_after = None
        try:
            response = transport(movie_id)
            status, error = response.status, None
            retry_after = response.headers.get("Retry-After") if status == 429 else None
            elapsed = int((clock() - sent) * 1000)
            trail.append(Attempt(attempt_no, sent, status, None, retry_after, elapsed))
            if status == 200:
                return FetchResult(_classify_body(response.body), 200, attempt_no, response.body, None, trail)
            if status == 404:
                return FetchResult("not_found", 404, attempt_no, None, None, trail)
            if status == 429:
                wait = retry_after_seconds(retry_after, policy.throttle_default_s)
            elif status >= 400:
                wait = policy.backoff(attempt_no)
        except FetchTimeout:
            status, error = None, "timeout"
            trail.append(Attempt(attempt_no, sent, None, error, None, int(policy.timeout_s * 1000)))
            wait = policy.backoff(attempt_no)
        except FetchConnectionError:
            status, error = None, "connection_error"
            trail.append(Attempt(attempt_no, sent, None, error, None, None))
            wait = policy.backoff(attempt_no)
        if attempt_no < policy.max_attempts and wait > 0:
            sleep(wait)
    return FetchResult("exhausted", status, policy.max_attempts, None, error, trail)


def _classify_body(body: str | None) -> str:
    if not body:
        return "empty"
    try:
        doc = json.loads(body)
    except ValueError:
        return "empty"
    return "ok" if isinstance(doc, dict) and doc else "empty"


def http_transport(base_url: str, api_key: str, timeout_s: float = 10.0) -> Transport:
    """GET {base_url}/movie/{id}?api_key=...&append_to_response=credits over HTTPS."""

    def send(movie_id: int) -> Response:
        url = f"{base_url.rstrip('/')}/movie/{movie_id}?api_key={api_key}&append_to_response=credits"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as r:
                return Response(r.status, dict(r.headers), r.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            return Response(e.code, dict(e.headers or {}), None)
        except TimeoutError as e:
            raise FetchTimeout(str(e)) from None
        except urllib.error.URLError as e:
            if isinstance(e.reason, TimeoutError):
                raise FetchTimeout(str(e)) from None
            raise FetchConnectionError(type(e.reason).__name__) from None
        except (OSError, http.client.HTTPException) as e:  # dropped while answering
            raise FetchConnectionError(type(e).__name__) from None

    return send


TRAIL = T.ArrayType(
    T.StructType(
        [
            T.StructField("attempt_no", T.IntegerType()),
            T.StructField("sent_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("error", T.StringType()),
            T.StructField("retry_after", T.StringType()),
            T.StructField("elapsed_ms", T.IntegerType()),
        ]
    )
)

FETCHED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("trail", TRAIL),
    ]
)


def _utc(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def fetch_documents(
    keys: DataFrame,
    transport_factory: Callable[[pd.DataFrame], Transport],
    partitions: int,
    policy: FetchPolicy = FetchPolicy(),
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.time,
) -> DataFrame:
    """Fetch every (request_id, movie_id) row of ``keys``; one output row per request.

    ``transport_factory`` is called once per Arrow batch inside the task, with
    the batch, and returns the transport to use (an HTTP session, or a test
    double).  Each of the ``partitions`` tasks paces itself at
    ``requests_per_second / partitions``.  A column ``next_attempt_no`` names the
    attempt at which a stopped request goes on.
    """
    interval = partitions / policy.requests_per_second

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_sent = None
        for batch in batches:
            transport = transport_factory(batch)
            rows = []
            firsts = batch["next_attempt_no"] if "next_attempt_no" in batch else [1] * len(batch)
            for request_id, movie_id, first in zip(batch["request_id"], batch["movie_id"], firsts):
                if last_sent is not None:
                    pause = interval - (clock() - last_sent)
                    if pause > 0:
                        sleep(pause)
                last_sent = clock()
                result = fetch_one(int(movie_id), transport, policy, sleep, clock, int(first))
                rows.append(
                    (
                        int(request_id),
                        int(movie_id),
                        result.outcome,
                        result.http_status,
                        result.attempts,
                        _utc(clock()),
                        result.body,
                        [
                            {
                                "attempt_no": a.attempt_no,
                                "sent_at": _utc(a.sent_at),
                                "http_status": a.http_status,
                                "error": a.error,
                                "retry_after": a.retry_after,
                                "elapsed_ms": a.elapsed_ms,
                            }
                            for a in result.trail
                        ],
                    )
                )
            out = pd.DataFrame(rows, columns=FETCHED.fieldNames())
            out["http_status"] = out["http_status"].astype("Int32")
            out["attempts"] = out["attempts"].astype("int32")
            yield out

    extra = [c for c in keys.columns if c not in ("request_id", "movie_id")]
    return keys.select("request_id", "movie_id", *extra).repartition(partitions).mapInPandas(run, FETCHED)


def attempt_log(fetched: DataFrame) -> DataFrame:
    """The attempt log of a fetch, shaped like fetch_attempts (one row per attempt)."""
    return fetched.select("request_id", "movie_id", F.explode("trail").alias("a")).select(
        (F.col("request_id") * ATTEMPT_SLOTS + F.col("a.attempt_no")).alias("attempt_id"),
        "request_id",
        "movie_id",
        F.col("a.attempt_no").alias("attempt_no"),
        F.col("a.sent_at").alias("sent_at"),
        F.col("a.http_status").alias("http_status"),
        F.col("a.error").alias("error"),
        F.col("a.retry_after").alias("retry_after"),
        F.col("a.elapsed_ms").alias("elapsed_ms"),
    )


def landed_bodies(fetched: DataFrame) -> DataFrame:
    """The bodies returned with a 200, shaped like movie_docs, ready to land."""
    attempt_id = F.col("request_id") * ATTEMPT_SLOTS + F.col("attempts")
    return fetched.where(F.col("http_status") == 200).select(
        attempt_id.alias("doc_id"),
        attempt_id.alias("attempt_id"),
        "movie_id",
        "fetched_at",
        F.current_timestamp().alias("landed_at"),
        "body",
    )
