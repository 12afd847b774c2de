"""Sender adapters with stand-in transports: no network is used."""

from __future__ import annotations

import os
import smtplib
import tempfile
import urllib.error

import pytest

from billrun.operators import delivery as D
from billrun.operators.delivery import SendError
from billrun.operators.senders import HttpJsonSender, SmtpSender
from billrun.plans import jobs
from tests.conftest import store


class FakeSmtp:
    """A made-up SMTP session for the test; it refuses one address."""

    opened = 0

    def __init__(self, host, port, timeout):
        FakeSmtp.opened += 1
        self.sent, self.steps = [], ["connect"]

    def starttls(self):
        self.steps.append("starttls")

    def login(self, user, password):
        self.steps.append("login")

    def sendmail(self, sender, to, data):
        if to == ["refused@example.com"]:
            raise smtplib.SMTPResponseException(550, b"no such user")
        self.sent.append((sender, to, data))
        return {}

    def quit(self):
        self.steps.append("quit")


def test_smtp_sender_reuses_one_session():
    FakeSmtp.opened = 0
    sender = SmtpSender("smtp.example.com", "statements@example.com", username="u",
                        password="secret (made up for the test)", connect=FakeSmtp)
    for i in range(3):
        assert sender.send({"recipient": f"c{i}@example.com", "payload": "To: x\r\n\r\nhi"}) == 250
    with pytest.raises(SendError) as err:
        sender.send({"recipient": "refused@example.com", "payload": "x"})
    assert err.value.status_code == 550 and "secret" not in str(err.value)
    session = sender._session
    sender.close()
    assert FakeSmtp.opened == 1 and len(session.sent) == 3
    assert session.steps == ["connect", "starttls", "login", "quit"]


class FakeResponse:
    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_sender_posts_payload_with_idempotency_key():
    seen = []

    def opener(request, timeout):
        seen.append(request)
        if b"bad" in request.data:
            raise urllib.error.HTTPError(request.full_url, 400, "Bad Request", {}, None)
        return FakeResponse(202)

    sender = HttpJsonSender("https://api.example.com/send", {"Authorization": "Bearer t"}, opener=opener)
    assert sender.send({"message_id": "m1", "payload": '{"raw": "x"}'}) == 202
    with pytest.raises(SendError) as err:
        sender.send({"message_id": "m2", "payload": '{"bad": 1}'})
    assert err.value.status_code == 400
    assert seen[0].get_header("Idempotency-key") == "m1"
    assert seen[0].data == b'{"raw": "x"}' and seen[0].get_method() == "POST"


def test_dispatch_through_smtp_sender_opens_one_session_per_partition(spark):
    record = tempfile.mkdtemp(prefix="billrun-smtp-")

    def factory():
        class Session:
            """A made-up SMTP session that notes each open and each message."""

            def __init__(self, host, port, timeout):
                self.tag = f"{os.getpid()}-{id(self)}"
                with open(os.path.join(record, f"open-{self.tag}"), "w"):
                    pass

            def sendmail(self, sender, to, data):
                with open(os.path.join(record, f"msg-{self.tag}"), "a") as fh:
                    fh.write(to[0] + "\n")
                return {}

            def quit(self):
                pass

        return SmtpSender("smtp.example.com", "statements@example.com", starttls=False,
                          connect=Session)

    outbox = jobs.build_outbox_mime(spark, store("sf0.001"))
    out = D.dispatch(outbox, factory, 3, tempfile.mkdtemp() + "/o").collect()
    opens = [n for n in os.listdir(record) if n.startswith("open-")]
    assert 1 <= len(opens) <= 3
    assert all(r.status == "sent" and r.status_code == 250 for r in out)
    lines = sum(len(open(os.path.join(record, n)).read().splitlines()) for n in os.listdir(record)
                if n.startswith("msg-"))
    assert lines == len(out) == outbox.count()


def test_smtp_sender_reconnects_after_the_server_drops_the_session():
    class Flaky:
        """A made-up SMTP session that drops the connection on its second message."""

        opened = 0

        def __init__(self, host, port, timeout):
            Flaky.opened += 1
            self.count = 0

        def sendmail(self, sender, to, data):
            self.count += 1
            if Flaky.opened == 1 and self.count == 2:
                raise smtplib.SMTPServerDisconnected("connection closed")
            return {}

        def quit(self):
            pass

        def close(self):
            pass

    sender = SmtpSender("smtp.example.com", "s@example.com", starttls=False, connect=Flaky)
    msg = {"recipient": "c@example.com", "payload": "x"}
    assert sender.send(msg) == 250
    with pytest.raises(SendError):
        sender.send(msg)
    assert sender.send(msg) == 250 and Flaky.opened == 2
    sender.close()


def test_smtp_sender_drops_a_session_that_timed_out():
    class Slow:
        """A made-up SMTP session whose first message times out."""

        opened = 0

        def __init__(self, host, port, timeout):
            Slow.opened += 1

        def sendmail(self, sender, to, data):
            if Slow.opened == 1:
                raise TimeoutError("timed out waiting for the DATA reply")
            return {}

        def quit(self):
            pass

        def close(self):
            pass

    sender = SmtpSender("smtp.example.com", "s@example.com", starttls=False, connect=Slow)
    msg = {"recipient": "c@example.com", "payload": "x"}
    with pytest.raises(SendError):
        sender.send(msg)
    assert sender.send(msg) == 250 and Slow.opened == 2


def test_headers_are_asked_for_with_every_message():
    from contextlib import nullcontext
    from types import SimpleNamespace

    from billrun.operators.senders import HttpJsonSender

    tokens, seen = iter("ab"), []

    def opener(request, timeout):
        seen.append(request.get_header("Authorization"))
        return nullcontext(SimpleNamespace(status=202))

    sender = HttpJsonSender("https://api.example.com/", lambda: {"Authorization": next(tokens)}, opener=opener)
    assert [sender.send({"message_id": i, "payload": "{}"}) for i in "12"] == [202, 202]
    assert seen == ["a", "b"]
