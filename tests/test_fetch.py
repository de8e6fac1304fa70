"""The fetch policy, driven by a scripted transport and a recorded sleep (no network)."""

from __future__ import annotations

import pytest

from filmgrid.sources import fetch
from filmgrid.sources.fetch import FetchConnectionError, FetchTimeout, Response


def scripted(*steps):
    queue = list(steps)
    calls = []

    def send(movie_id):
        calls.append(movie_id)
        step = queue.pop(0)
        if isinstance(step, Exception):
            raise step
        return step

    send.calls = calls
    return send


def run(movie_id, *steps):
    sleeps = []
    transport = scripted(*steps)
    result = fetch.fetch_one(movie_id, transport, sleep=sleeps.append)
    return result, sleeps, transport.calls


GOOD = Response(200, {}, '{"id": 1, "title": "A made-up film"}')


@pytest.mark.parametrize(
    "steps, outcome, attempts, sleeps",
    [
        ((GOOD,), "ok", 1, []),
        ((Response(200, {}, "{}"),), "empty", 1, []),
        ((Response(404),), "not_found", 1, []),
        ((Response(429, {"Retry-After": "7"}), GOOD), "ok", 2, [7.0]),
        ((Response(429, {}), GOOD), "ok", 2, [2.0]),
        ((Response(429, {"Retry-After": "Wed, 21 Oct 2026 07:28:00 GMT"}), GOOD), "ok", 2, [2.0]),
        ((Response(500), Response(503), GOOD), "ok", 3, [2.0, 4.0]),
        ((Response(401),) * 4, "exhausted", 4, [2.0, 4.0, 8.0]),
        ((FetchTimeout(),) * 4, "exhausted", 4, [2.0, 4.0, 8.0]),
        ((FetchConnectionError(), GOOD), "ok", 2, [2.0]),
        ((Response(204), GOOD), "ok", 2, []),
    ],
)
def test_policy(steps, outcome, attempts, sleeps):
    result, slept, calls = run(1, *steps)
    assert (result.outcome, result.attempts, slept) == (outcome, attempts, sleeps)
    assert len(calls) == attempts


def test_invalid_keys_are_never_sent():
    for key in (0, -1, -42):
        result, slept, calls = run(key)
        assert (result.outcome, result.attempts, calls, slept) == ("invalid_id", 0, [], [])


def test_fetch_documents_in_spark(spark):
    keys = spark.createDataFrame([(i, k) for i, k in enumerate([0, 5, 404, 7, 5])], "request_id long, movie_id long")

    def factory(batch):
        def send(movie_id):
            if movie_id == 404:
                return Response(404)
            return Response(200, {}, f'{{"id": {movie_id}}}')

        return send

    out = {r.request_id: r for r in fetch.fetch_documents(keys, factory, partitions=2, sleep=lambda s: None).collect()}
    assert [out[i].outcome for i in range(5)] == ["invalid_id", "ok", "not_found", "ok", "ok"]
    assert out[1].body == '{"id": 5}' and out[2].body is None and out[0].attempts == 0


def test_pacing_holds_the_request_ceiling(spark):
    keys = spark.createDataFrame([(i, 10 + i) for i in range(5)], "request_id long, movie_id long")

    def factory(batch):
        return lambda movie_id: GOOD

    # One partition at 20 requests per second: sends at least 0.05 s apart.
    policy = fetch.FetchPolicy(requests_per_second=20.0)
    rows = fetch.fetch_documents(keys, factory, partitions=1, policy=policy).collect()
    sent = sorted(r.trail[0].sent_at for r in rows)
    gaps = [(b - a).total_seconds() for a, b in zip(sent, sent[1:])]
    assert all(g >= 0.049 for g in gaps), gaps


def test_http_transport_maps_responses_and_hides_the_key(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    seen = []

    class Reply(io.BytesIO):
        status = 200
        headers = {"Content-Type": "application/json"}

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen.append((url, timeout))
        movie = int(url.split("/movie/")[1].split("?")[0])
        if movie == 1:
            return Reply(b'{"id": 1}')
        if movie == 2:
            raise urllib.error.HTTPError(url, 429, "Too Many", {"Retry-After": "5"}, None)
        if movie == 3:
            raise urllib.error.URLError(TimeoutError("timed out"))
        raise urllib.error.URLError(ConnectionRefusedError("refused"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    key = "made-up-key-for-the-test"
    send = fetch.http_transport("https://films.example/3", key, timeout_s=10)
    assert send(1) == Response(200, {"Content-Type": "application/json"}, '{"id": 1}')
    assert send(2).status == 429 and send(2).headers["Retry-After"] == "5"
    with pytest.raises(FetchTimeout):
        send(3)
    with pytest.raises(FetchConnectionError) as err:
        send(4)
    assert key not in str(err.value)
    assert seen[0] == (f"https://films.example/3/movie/1?api_key={key}&append_to_response=credits", 10)


def test_policy_limits_attempts():
    with pytest.raises(ValueError):
        fetch.FetchPolicy(max_attempts=16)
