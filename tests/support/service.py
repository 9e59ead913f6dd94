"""An in-memory fake of a paginated API, for testing without network access."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from chargemart.sources.web import PageClient, HttpResponse
from tests.support.rows import page_body


def make_fake_client(rows_by_url: Mapping[str, Sequence[Mapping]]) -> PageClient:
    """Create a client that serves each URL's raw rows but returns HTTP 429 on the first request for every page."""
    records = {url: json.loads(page_body(rows)) for url, rows in rows_by_url.items()}
    requested_pages = set()

    def transport(request: Mapping) -> HttpResponse:
        url = request["source_url"]
        offset = request["page_offset"]
        if url not in records:
            return HttpResponse(404)
        if (url, offset) not in requested_pages:
            requested_pages.add((url, offset))
            return HttpResponse(429)
        return HttpResponse(
            200,
            json.dumps(
                {"results": records[url][offset : offset + request["page_size"]]}
            ),
        )

    return PageClient(transport, backoff_seconds=0, connections=2)
