"""HTTP client for fetching a range of pages inside a Spark task.

This module has no hearthlake imports, so it can be pickled by value and shipped to the executors.
"""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

NO_RESPONSE = 0

# Takes the URL, headers and a timeout in seconds. Returns the status code and response body.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request. On a timeout or connection error, return status `NO_RESPONSE` instead of raising."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Avoid leaking the token to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, ""
    except (OSError, http.client.HTTPException):
        return NO_RESPONSE, ""


@dataclass(frozen=True)
class PageClient:
    """Client for a paginated API. Retries use exponential backoff, which resets for each page."""

    token: str = field(repr=False)
    page_size: int = 1000
    timeout: float = 30.0
    attempts: int = 3
    first_wait: float = 1.0
    transport: Transport = http_get

    def fetch(
        self, url: str, pages: range
    ) -> Iterator[tuple[int, int, int, str, bool]]:
        """Yield (page, attempt, status, body, is_terminal) for every request made.

        A response is terminal, and stops pagination, if it is the last page or a page's retries are exhausted.
        """
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Accept": "application/json",
        }
        for page in pages:
            query = urllib.parse.urlencode({"page": page, "size": self.page_size})
            page_url = f"{url}{'&' if '?' in url else '?'}{query}"
            for attempt in range(1, self.attempts + 1):
                status, body = self.transport(page_url, headers, self.timeout)
                has_next = _has_next(body) if status == 200 else None
                is_terminal = has_next is False or (
                    has_next is None and attempt == self.attempts
                )
                yield page, attempt, status, body, is_terminal
                if is_terminal:
                    return
                if has_next:
                    break
                time.sleep(self.first_wait * 2 ** (attempt - 1))


def _has_next(body: str) -> bool | None:
    """Return whether there is a next page, or None if the body is not a valid JSON object."""
    try:
        envelope = json.loads(body)
    except ValueError:
        return None
    if not isinstance(envelope, dict):
        return None
    next_link = envelope.get("next")
    return next_link is not False and next_link not in (None, "", [], {})
