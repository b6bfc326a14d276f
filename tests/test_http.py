"""Test HTTP fetching with ``file:`` URLs and a stub handler, so no server is needed."""

import io
import json
import time
import urllib.error
import urllib.request
from collections import Counter
from unittest.mock import Mock
from urllib.response import addinfourl

import pytest

from martloom.jobs import service as service_jobs
from martloom.session import pickle_module_by_value
from martloom.sources import http
from martloom.sources.http import HttpServiceConfig, fetch
from tests.building import document, make_df
from tests.comparing import collect_sorted

pickle_module_by_value(__name__)

# Dummy credential for these tests.
ACCESS_KEY = "not/a+real key"


class ScriptedHandler(urllib.request.BaseHandler):
    def __init__(self):
        self.calls = Counter()

    def scripted_open(self, request):
        url, scenario = request.full_url, request.host
        self.calls[url] += 1
        if scenario == "silent":
            raise TimeoutError(url)
        if scenario in ("busy", "missing") and self.calls[url] < 3:
            raise urllib.error.HTTPError(
                url, 429 if scenario == "busy" else 404, url, None, None
            )
        return addinfourl(io.BytesIO(url.encode()), None, url, 200)


def test_fetch_strips_only_one_trailing_newline(spark, tmp_path):
    bodies = {"a b": "Ж\r\n", "c?#%": " x\n\n", "d": "", "e": "x\r"}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    (tmp_path / "f").write_bytes(b"\xff")
    requests = make_df(spark, "inn string", [(name,) for name in (*bodies, "f", "g")])
    responses = fetch(
        requests, HttpServiceConfig(tmp_path.as_uri() + "/{inn}", attempts=1)
    )
    (tmp_path / "d").write_text("changed after the fetch")
    assert collect_sorted(responses, "inn", "ok", "body") == [
        ("a b", True, "Ж"),
        ("c?#%", True, " x\n"),
        ("d", True, ""),
        ("e", True, "x\r"),
        ("f", False, None),
        ("g", False, None),
    ]


def test_fetch_retries_only_transient_errors_and_redacts_access_key(spark):
    config = HttpServiceConfig(
        "scripted://{case}/?key={key}",
        ACCESS_KEY,
        backoff_seconds=0,
        handlers=[ScriptedHandler()],
    )
    requests = make_df(spark, "case string", [("busy",), ("missing",), ("silent",)])
    assert collect_sorted(fetch(requests, config).drop("fetched_at")) == [
        ("busy", True, 200, "scripted://busy/?key=***", None),
        ("missing", False, 404, None, "HTTPError"),
        ("silent", False, None, None, "TimeoutError"),
    ]
    assert ACCESS_KEY not in repr(config)


def test_url_placeholders_must_match_request_columns(spark):
    with pytest.raises(ValueError, match="endpoint"):
        fetch(
            make_df(spark, "inn string", []),
            HttpServiceConfig("file:///{endpoint}/{inn}"),
        )


def test_rerun_fetches_only_pending_requests(spark, tmp_path, database):
    source = {
        "companies": make_df(
            spark, "inn string", [("1",), (" 1",), ("2",), ("",), (None,)]
        )
    }
    config = HttpServiceConfig(tmp_path.as_uri() + "/{endpoint}-{inn}", attempts=1)
    for inn in "12":
        (tmp_path / f"req-{inn}").write_text(json.dumps([document(inn)]))
        log = service_jobs.fetch_pending(
            spark, source, config, f"{database}.log", ["req"]
        )
    assert collect_sorted(log, "inn", "http_status") == [
        ("1", 200),
        ("2", None),
        ("2", 200),
    ]
    assert len(set(collect_sorted(log, "response_id"))) == 3
    profiles = service_jobs.publish_profiles(
        spark, {"api_responses": f"{database}.log"}
    )
    assert collect_sorted(profiles, "ogrn") == [("o1",), ("o2",)]


@pytest.mark.parametrize(
    ("header", "waits"),
    [
        ("7", [7, 7]),
        ("Tue, 13 Sep 2016 00:00:00 GMT", [1, 2]),
        ("soon", [1, 2]),
        ("3600", []),
    ],
)
def test_retries_respect_retry_after_header(monkeypatch, header, waits):
    class RateLimitedHandler(urllib.request.BaseHandler):
        def busy_open(self, request):
            raise urllib.error.HTTPError(
                request.full_url, 429, "", {"Retry-After": header}, None
            )

    sleep_calls = []
    monkeypatch.setattr(http, "time", Mock(wraps=time, sleep=sleep_calls.append))
    result = http._fetch_with_retries(
        HttpServiceConfig("busy://service"),
        urllib.request.build_opener(RateLimitedHandler()),
        {},
    )
    assert (result[:2], sleep_calls) == ((False, 429), waits)


def test_profiles_are_fetched_joined_and_saved_in_one_run(spark, database, tmp_path):
    bodies = {
        "req-1": json.dumps(document(updated="a", heads=[1, 2], echo=ACCESS_KEY)),
        "contacts-1": json.dumps(
            [document(updated="b", phones=["x", "y", None]), document(phones="z")]
        ),
        "req-2": json.dumps(document("2")),
        "req-3": "<html>",
        "contacts-3": "[]",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    source = {
        "companies": make_df(
            spark, "inn string", list(zip(["1", " 1", "2", "3", "", None]))
        )
    }
    config = HttpServiceConfig(
        tmp_path.as_uri() + "/{endpoint}-{inn}", ACCESS_KEY, attempts=1
    )
    table = f"{database}.t"
    summary = service_jobs.fetch_profiles(
        spark, source, config, table, endpoints=["req", "contacts"]
    )
    assert collect_sorted(summary, "inn", "phones", "flat_rows") == [
        ("1", None, 2),
        ("1", 3, 6),
    ]
    saved = collect_sorted(
        spark.table(table), "req_updated", "contacts_updated", "echo"
    )
    assert saved == [("a", None, "***"), ("a", "b", "***")]
    assert spark.table(f"{table}_flat").count() == 8
    failures = collect_sorted(
        spark.table(f"{table}_failures"), "endpoint", "inn", "body"
    )
    assert failures == [("contacts", "2", None), ("req", "3", "<html>")]
