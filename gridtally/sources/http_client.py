"""One HTTP request with its retries, as made inside a task."""

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote_plus, urlencode, urlsplit

from gridtally.execution import register_pickle_by_value

register_pickle_by_value(__name__)

API_KEY_ENV_VAR = "GRIDTALLY_API_KEY"

# The only client error that may pass with time.
_HTTP_TOO_MANY_REQUESTS = 429


class HttpResponse(NamedTuple):
    """What came back. The status is ``None`` if nothing did, and ``retry_after`` is the wait that was asked for."""

    status: int | None
    body: str | None = None
    retry_after: float = 0.0


# Makes one request, given its URL and a time-out in seconds.
Transport = Callable[[str, float], HttpResponse]


def urllib_transport(url: str, timeout: float) -> HttpResponse:
    """Fetch an HTTP or HTTPS URL, verifying certificates. Other schemes could read an executor's own files."""
    if urlsplit(url).scheme not in ("http", "https"):
        return HttpResponse(
            http.HTTPStatus.BAD_REQUEST.value, "only http and https URLs are fetched"
        )
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            wait = response.headers.get("Retry-After", "")
            return HttpResponse(
                response.status,
                _decode_body(response.read()),
                float(wait) if wait.isdecimal() else 0.0,
            )
    except (OSError, ValueError, http.client.HTTPException):
        # The message may quote the URL with its key, so it is not passed on.
        return HttpResponse(None)


def _is_successful(reply: HttpResponse, wants_json: bool) -> bool:
    if reply.status != http.HTTPStatus.OK or reply.body is None:
        return False
    try:
        # Python accepts NaN and Infinity, which JSON does not have; ``int`` refuses them.
        if wants_json:
            json.loads(reply.body, parse_constant=int, parse_int=str)
    except (ValueError, RecursionError):
        return False
    return True


def _decode_body(content: bytes) -> str:
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("cp1252", "replace")


@dataclass(frozen=True)
class HttpClient:
    """How requests are made.

    Attributes:
        api_url: Requests below this URL carry the key; no other host ever sees it.
        key_variable: The executors' environment variable that holds the key. The key is read inside each
            task, so it is in no plan or log, and it is blanked out of bodies that echo the request.
        timeout: Seconds to wait for the server.
        attempts: Tries per request. Every failure is tried again but a client error other than throttling.
        backoff: Seconds before the second try, doubled for each further one.
        longest_wait: The most seconds between two tries, whatever the server asks for.
        transport: What makes the request.
    """

    api_url: str | None = None
    key_variable: str = API_KEY_ENV_VAR
    timeout: float = 60.0
    attempts: int = 4
    backoff: float = 1.0
    longest_wait: float = 120.0
    transport: Transport = urllib_transport

    def fetch(
        self, url: str, parameters: Mapping[str, object], wants_json: bool = False
    ) -> Iterator[HttpResponse]:
        """Yield the reply to each attempt, until one succeeds, fails for good, or none is left.

        Success takes a body, and with ``wants_json`` one that is valid JSON, which a cut-off one is not.
        """
        key = self._key_for(url)
        query = urlencode({**parameters, "api_key": key} if key else parameters)
        target = f"{url}{'&' if '?' in url else '?'}{query}" if query else url
        wait = self.backoff
        for attempt in range(1, self.attempts + 1):
            reply = self.transport(target, self.timeout)
            if key and reply.body:
                reply = reply._replace(
                    body=reply.body.replace(key, "").replace(quote_plus(key), "")
                )
            yield reply
            is_refused = (
                reply.status in range(400, 500)
                and reply.status != _HTTP_TOO_MANY_REQUESTS
            )
            if (
                is_refused
                or attempt == self.attempts
                or _is_successful(reply, wants_json)
            ):
                return
            time.sleep(min(max(wait, reply.retry_after), self.longest_wait))
            wait = min(2 * wait, self.longest_wait)

    def _key_for(self, url: str) -> str | None:
        if self.api_url is None or not url.startswith(f"{self.api_url.rstrip('/')}/"):
            return None
        if key := os.environ.get(self.key_variable):
            return key
        raise RuntimeError(
            f"the API key is missing: set {self.key_variable} on the executors"
        )
