"""A transport that plays back scripted replies inside the task, with no server. All credentials are made up."""

import json
import os
import sys
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from pyspark import cloudpickle

from pageloom.sources.client import Call, Connection, Reply
from tests.odd_tables import API_URL, make_manifest_body, make_page_body

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AUTH_URL = "https://auth.invalid/token"
SECRETS = {
    "TEST_CLIENT_SECRET": "made-up-secret",
    "TEST_FEED_TOKEN": "made-up-feed-token",
}
CONNECTION_RESET = Reply(raises="connection")


def make_token_reply(token="made-up-token", **more):
    return Reply(200, json.dumps({"access_token": token, **more}))


def page_url(number):
    return f"{API_URL}/pages/{number}"


def page(number, current=None, records=None):
    texts = [json.dumps({"id": f"T{number}"})] if records is None else records
    return Reply(
        200,
        make_page_body(
            texts, current or number, 3, next=page_url(number + 1), last=page_url(3)
        ),
    )


def make_feed_page_reply(number, next_number=None):
    return Reply(
        200,
        f'[{{"id":"E{number}"}}]',
        next_number and f'<{page_url(next_number)}>; rel="next"',
    )


def make_three_page_report():
    manifest = Reply(200, make_manifest_body(3, 3, next=page_url(1), last=page_url(3)))
    return {
        AUTH_URL: [make_token_reply()],
        API_URL: [manifest],
        **{page_url(number): [page(number)] for number in (1, 2, 3)},
    }


class ScriptedService:
    """Each URL gives its replies in turn within a task, and then repeats the last. Calls are logged to `folder`."""

    def __init__(self, folder, replies):
        self.folder, self.replies = Path(folder), replies

    def connection(self, **settings):
        login = {
            "auth_url": AUTH_URL,
            "client_id": "client",
            "client_secret_env": "TEST_CLIENT_SECRET",
        }
        no_waits = {"retry_wait_seconds": 0, "reset_wait_seconds": 0}
        return Connection(
            **login
            | no_waits
            | {"max_concurrent_calls": 2, "transport": self.transport}
            | settings
        )

    @contextmanager
    def transport(self, timeout_seconds):
        os.environ.update(SECRETS)
        tries = Counter()

        def send(call):
            print(json.dumps(call), file=log, flush=True)
            tries[call.url] += 1
            return self.replies.get(call.url, [Reply(raises="timeout")])[
                : tries[call.url]
            ][-1]

        with open(self.folder / f"{uuid.uuid4().hex}.calls", "w") as log:
            yield send

    def calls(self):
        return [
            Call(*json.loads(line))
            for log in self.folder.glob("*.calls")
            for line in log.read_text().splitlines()
        ]
