"""Tests for HTTP requests and retries with the network mocked. All URLs and responses are synthetic."""

from __future__ import annotations

import urllib.request
from email.message import Message
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from chargemart.sources import web
from chargemart.sources.web import HttpTransport, PageClient, HttpResponse

PAGE = {
    "source_url": "https://charges.example/data?year=2026",
    "page_offset": 10,
    "page_size": 5,
}


def test_request_sets_pagination_user_agent_and_timeout(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.full_url, request.get_header("User-agent"), timeout)
        )
        return addinfourl(BytesIO('["é"]'.encode()), Message(), request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpTransport()(PAGE) == HttpResponse(200, '["é"]')
    assert sent_requests == [
        (
            "https://charges.example/data?year=2026&offset=10&size=5",
            "chargemart/1.0",
            60,
        )
    ]


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (TimeoutError(), HttpResponse()),
        (ConnectionResetError(), HttpResponse()),
        (
            HTTPError("", 429, "Slow down", {"Retry-After": "7"}, None),
            HttpResponse(429, "Slow down", 7),
        ),
        (HTTPError("", 404, "Not Found", {}, None), HttpResponse(404, "Not Found")),
    ],
)
def test_transport_converts_errors_to_responses(monkeypatch, error, reply):
    def fake_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpTransport()(PAGE) == reply


def test_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        HttpTransport()(PAGE | {"source_url": "file:///pages.json"})


@pytest.mark.parametrize(
    ("replies", "statuses", "waits"),
    [
        ([HttpResponse(200)], [200], []),
        ([HttpResponse(403), HttpResponse(200)], [403], []),
        (
            [
                HttpResponse(),
                HttpResponse(429, None, 30),
                HttpResponse(429, None, 9000),
                HttpResponse(200),
            ],
            [None, 429, 429, 200],
            [1, 30, 120],
        ),
        ([HttpResponse(503)] * 9, [503] * 6, [1, 2, 4, 8, 16]),
    ],
)
def test_retries_transient_errors_with_backoff(monkeypatch, replies, statuses, waits):
    actual_waits, pending_replies = [], iter(replies)
    monkeypatch.setattr(web, "sleep", actual_waits.append)
    attempts = list(
        PageClient(transport=lambda page: next(pending_replies)).attempts(PAGE)
    )
    assert [(entry["attempt"], entry["http_status"]) for entry in attempts] == list(
        enumerate(statuses, start=1)
    )
    assert actual_waits == waits
