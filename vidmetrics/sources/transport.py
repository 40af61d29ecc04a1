"""HTTP transport for the video service."""

from __future__ import annotations

import sys
import urllib.request
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlencode

from pyspark import cloudpickle

from vidmetrics.sources.paging import PageRequest

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each endpoint to (name of the request key parameter, fixed query parameters).
QUERY_PARAMETERS = {
    "channels": ("id", {"part": "snippet,contentDetails"}),
    "playlists": ("channelId", {"part": "snippet", "maxResults": 50}),
    "playlistItems": ("playlistId", {"part": "contentDetails", "maxResults": 50}),
    "search": (
        "channelId",
        {"part": "id", "type": "video", "order": "date", "maxResults": 50},
    ),
    "videos": ("id", {"part": "snippet,contentDetails,statistics"}),
}


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request as `GET <base_url>/<endpoint>`."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30

    def url(self, request: PageRequest) -> str:
        key_parameter, fixed_parameters = QUERY_PARAMETERS[request.endpoint]
        if request.endpoint == "channels" and request.request_key.startswith("@"):
            key_parameter = "forHandle"
        parameters = {
            **fixed_parameters,
            key_parameter: request.request_key,
            "publishedAfter": request.published_after,
            "pageToken": request.page_token,
            "key": self.api_key,
        }
        query = urlencode(
            {name: value for name, value in parameters.items() if value is not None}
        )
        return f"{self.base_url.rstrip('/')}/{request.endpoint}?{query}"

    def __call__(self, request: PageRequest) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(
                self.url(request), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            with error:
                return error.code, error.read().decode(errors="replace")
