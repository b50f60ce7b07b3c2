"""Connection settings and the per-task HTTP client used on executors."""

from __future__ import annotations

import base64
import logging
import math
import os
import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from itertools import count
from typing import Any, NamedTuple
from urllib.parse import urlencode, urljoin

from pageloom.functions.json_scanner import INVALID, JsonScanner
from pageloom.functions.urls import LINK_ENTRY, ORIGIN
from pageloom.operators.pages import MANIFEST_TOTALS, PAGE_COUNTERS
from pageloom.sources.service import MAX_RETRIES, RESET_WAIT_SECONDS, RETRY_WAIT_SECONDS

# Media type headers for the report service and its token endpoint.
REPORT_HEADERS = {"Accept": "application/hal+json", "Content-Type": "application/json"}
FORM_HEADERS = {"Content-Type": "application/x-www-form-urlencoded"}

_TOKEN_REFRESH_RATIO = 0.9
_SAME_METHOD_REDIRECTS = (307, 308)
_REDIRECTS = (301, 302, 303, *_SAME_METHOD_REDIRECTS)
_MAX_REDIRECTS = 30
_log = logging.getLogger(__name__)


class Call(NamedTuple):
    method: str
    url: str
    headers: Mapping[str, str]
    body: str | None = None


class Reply(NamedTuple):
    """The response to a single attempt. If `status` is None, `raises` names the transport error."""

    status: int | None = None
    body: str | None = None
    link_header: str | None = None
    raises: str | None = None
    location: str | None = None


class CallResult(NamedTuple):
    """A call's outcome, its final attempt and, if the outcome is 'ok', the decoded body."""

    outcome: str
    attempt: int | None = None
    reply: Reply = Reply()
    document: Any = None


Transport = Callable[[Call], Reply]


@contextmanager
def http_transport(timeout_seconds: float) -> Iterator[Transport]:
    """Yield a transport backed by one pooled session. Requires the optional `requests` package on the executors."""
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "live calls need the 'requests' package on every executor"
        ) from error

    def send(call: Call) -> Reply:
        data = None if call.body is None else call.body.encode()
        try:
            response = session.request(
                call.method,
                call.url,
                headers=call.headers,
                data=data,
                timeout=timeout_seconds,
                allow_redirects=False,
            )
        except requests.Timeout:
            return Reply(raises="timeout")
        except (requests.ConnectionError, requests.exceptions.ChunkedEncodingError):
            return Reply(raises="connection")
        except (requests.RequestException, ValueError):
            return Reply(raises="invalid_call")
        body = response.content.decode("utf-8-sig", "replace")
        return Reply(
            response.status_code,
            body,
            response.headers.get("Link"),
            location=response.headers.get("Location"),
        )

    with requests.Session() as session:
        yield send


@dataclass(frozen=True)
class Connection:
    """Connection, authentication and retry settings for the service.

    Secrets are given as the names of environment variables on the executors, so they never appear in a
    query plan, an event log or a table. Reports use the OAuth2 client; feeds use `headers` and the bearer token.
    With `max_resets=None`, feed calls are retried indefinitely on connection errors.
    """

    auth_url: str | None = None
    client_id: str | None = None
    client_secret_env: str | None = None
    bearer_token_env: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_concurrent_calls: int = 8
    timeout_seconds: float = 60
    max_retries: int = MAX_RETRIES
    retry_wait_seconds: float = RETRY_WAIT_SECONDS
    retry_client_errors: tuple[int, ...] = ()
    max_resets: int | None = 10
    reset_wait_seconds: float = RESET_WAIT_SECONDS
    transport: Callable[[float], AbstractContextManager[Transport]] = field(
        default=http_transport, repr=False
    )

    @contextmanager
    def client(self) -> Iterator[Client]:
        with self.transport(self.timeout_seconds) as send:
            yield Client(self, send)


class Client:
    """HTTP client with retries. Caches the task's access token and refreshes it when it expires or is rejected."""

    def __init__(self, connection: Connection, send: Transport):
        self._connection = connection
        self._send = send
        self._token: str | None = None
        self._renew_at = -math.inf

    def sign_in(self) -> CallResult:
        settings = self._connection
        if not (
            settings.auth_url and settings.client_id and settings.client_secret_env
        ):
            raise ValueError(
                "signing in needs auth_url, client_id and client_secret_env"
            )
        credentials = base64.b64encode(
            f"{settings.client_id}:{_get_secret(settings.client_secret_env)}".encode()
        ).decode()
        form_body = urlencode(
            {"grant_type": "client_credentials", "client_id": settings.client_id}
        )
        call = Call(
            "POST",
            settings.auth_url,
            {**FORM_HEADERS, "Authorization": f"Basic {credentials}"},
            form_body,
        )
        result = self._with_retries(
            call,
            lambda document: _get_typed_field(document, str, "access_token")
            is not None,
        )
        if result.outcome == "ok":
            expires_in = _get_typed_field(result.document, int, "expires_in")
            refresh_in = (
                math.inf if expires_in is None else expires_in * _TOKEN_REFRESH_RATIO
            )
            self._token, self._renew_at = (
                result.document["access_token"],
                time.monotonic() + refresh_in,
            )
        return CallResult(result.outcome, result.attempt, Reply(result.reply.status))

    def open_report(self, url: str, body: str) -> CallResult:
        return self._with_token(
            Call("POST", url, REPORT_HEADERS, body), _is_manifest, may_be_empty=True
        )

    def fetch_page(self, url: str, home: str | None) -> CallResult:
        call = Call("GET", url, REPORT_HEADERS)
        return (
            self._with_token(call, _is_page)
            if _same_origin(url, home)
            else self._with_retries(call, _is_page)
        )

    def fetch_link_page(self, url: str, home: str | None) -> CallResult:
        settings = self._connection
        headers = dict(settings.headers)
        if settings.bearer_token_env:
            headers["Authorization"] = (
                f"Bearer {_get_secret(settings.bearer_token_env)}"
            )
        call = Call("GET", url, headers if _same_origin(url, home) else {})
        for attempt, response in self._attempts(
            call, settings.max_resets, settings.reset_wait_seconds
        ):
            if response.status is not None or response.raises != "connection":
                document = _decode(response)
                return CallResult(
                    "failed" if document is INVALID else "ok",
                    attempt,
                    response,
                    document,
                )
        return CallResult("unreachable")

    def _with_token(
        self, call: Call, is_valid: Callable[[Any], bool], may_be_empty: bool = False
    ) -> CallResult:
        def with_auth_header() -> Call:
            return call._replace(
                headers={**call.headers, "Authorization": f"Bearer {self._token}"}
            )

        if (
            time.monotonic() >= self._renew_at
            and (auth_result := self.sign_in()).outcome != "ok"
        ):
            return CallResult(auth_result.outcome)
        result = self._with_retries(with_auth_header(), is_valid, may_be_empty)
        previous_token = self._token
        if (
            result.reply.status == 401
            and self.sign_in().outcome == "ok"
            and self._token != previous_token
        ):
            return self._with_retries(with_auth_header(), is_valid, may_be_empty)
        return result

    def _with_retries(
        self, call: Call, is_valid: Callable[[Any], bool], may_be_empty: bool = False
    ) -> CallResult:
        settings = self._connection
        for attempt, response in self._attempts(
            call, settings.max_retries, settings.retry_wait_seconds
        ):
            if may_be_empty and response.status == 204:
                return CallResult("empty", attempt, response)
            if (
                response.status in range(400, 500)
                and response.status not in settings.retry_client_errors
            ):
                return CallResult("refused", attempt, response)
            if is_valid(document := _decode(response)):
                return CallResult("ok", attempt, response, document)
        return CallResult("failed")

    def _attempts(
        self, call: Call, max_retries: int | None, wait_seconds: float
    ) -> Iterator[tuple[int, Reply]]:
        for attempt in count(1) if max_retries is None else range(1, max_retries + 2):
            if attempt > 1:
                time.sleep(wait_seconds)
            response = self._follow_redirects(call)
            if response.status is None or response.status >= 400:
                # Redact the URL, since its user info or query string may contain secrets.
                redacted_url = re.sub(r"(?<=://)[^/]*@|[?#].*", "", call.url)
                _log.warning(
                    "%s %s, attempt %d: %s",
                    call.method,
                    redacted_url,
                    attempt,
                    response.status or response.raises,
                )
            yield attempt, response

    def _follow_redirects(self, call: Call) -> Reply:
        """Follow redirects. After any cross-origin hop, stop sending the body and all but the media type headers."""
        for _ in range(_MAX_REDIRECTS):
            response = self._send(call)
            if response.status not in _REDIRECTS or response.location is None:
                return response
            try:
                url = urljoin(call.url, response.location)
            except ValueError:
                break
            if not _same_origin(url, call.url):
                safe_headers = {
                    name: value
                    for name, value in call.headers.items()
                    if name in REPORT_HEADERS
                }
                call = call._replace(headers=safe_headers, body=None)
            call = (
                call._replace(url=url)
                if response.status in _SAME_METHOD_REDIRECTS
                else Call("GET", url, call.headers)
            )
        return Reply(raises="invalid_call")


def get_body_link(page: Any, relation: str) -> str | None:
    return _get_typed_field(page, str, "_links", relation, "href")


def parse_next_link(link_header: str | None) -> str | None:
    bracketed_urls = [url for url in re.findall(LINK_ENTRY, link_header or "") if url]
    return bracketed_urls[-1][1:-1] if bracketed_urls else None


def _get_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise LookupError(
            f"the environment variable {env_var} is not set on this executor"
        )
    return os.environ[env_var]


def _decode(response: Reply) -> Any:
    if response.status is None or response.status >= 400:
        return INVALID
    # No counter exceeds 20 characters. Parse longer integers as floats to avoid Python's int conversion limit.
    return JsonScanner(
        lambda digits: int(digits) if len(digits) <= 20 else float(digits), float
    ).decode(response.body)


def _get_typed_field(document: Any, expected_type: type, *path: str) -> Any:
    for key in path:
        document = document.get(key) if type(document) is dict else None
    return document if type(document) is expected_type else None


def _has_counters(document: Any, *names: str) -> bool:
    counters = (_get_typed_field(document, int, "metadata", name) for name in names)
    return all(
        counter is not None and -(2**63) <= counter < 2**63 for counter in counters
    )


def _is_manifest(document: Any) -> bool:
    return _get_typed_field(document, str, "report_id") is not None and _has_counters(
        document, *MANIFEST_TOTALS
    )


def _is_page(document: Any) -> bool:
    return _get_typed_field(
        document, list, "transactions"
    ) is not None and _has_counters(document, *PAGE_COUNTERS)


def _same_origin(url: str, home: str | None) -> bool:
    url_origin = re.match(ORIGIN, url)
    trusted_origin = re.match(ORIGIN, home or "")
    return (
        bool(url_origin and trusted_origin)
        and url_origin[0].lower() == trusted_origin[0].lower()
    )
