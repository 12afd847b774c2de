"""Senders for dispatch: one SMTP session, or HTTP calls to a mail API, per worker.

Dispatch calls the factory once per partition and ``send`` once per message,
so a session or connection pool is opened once per worker task and reused for
all of its messages.  Credentials stay inside the sender; errors never echo
them.  Make these importable on the executors (ship the package with the job).
"""

from __future__ import annotations

import datetime as dt
import email.utils
import smtplib
import urllib.error
import urllib.request
from collections.abc import Callable

from billrun.operators.delivery import SendError


class SmtpSender:
    """Sends the outbox's stored MIME text over one SMTP session.

    The envelope sender is ``envelope_from``; the envelope recipient is the
    outbox row's recipient.  The session opens on the first message.
    """

    def __init__(
        self,
        host: str,
        envelope_from: str,
        port: int = 587,
        username: str | None = None,
        password: str | None = None,
        starttls: bool = True,
        timeout: float = 60.0,
        connect: Callable = smtplib.SMTP,
    ):
        self.host, self.port, self.timeout = host, port, timeout
        self.envelope_from = envelope_from
        self._username, self._password = username, password
        self.starttls = starttls
        self._connect = connect
        self._session = None

    def _open(self):
        session = self._connect(self.host, self.port, timeout=self.timeout)
        if self.starttls:
            session.starttls()
        if self._username:
            session.login(self._username, self._password)
        return session

    def send(self, message: dict) -> int:
        if self._session is None:
            self._session = self._open()
        try:
            refused = self._session.sendmail(
                self.envelope_from, [message["recipient"]], message["payload"].encode("utf-8")
            )
        except smtplib.SMTPServerDisconnected as exc:
            self._session = None  # reconnect for the next message
            raise SendError(f"SMTP connection lost: {exc}") from None
        except smtplib.SMTPResponseException as exc:
            if exc.smtp_code == 421:  # the server is closing the session
                self._drop_session()
            raise SendError(f"SMTP {exc.smtp_code}: {exc.smtp_error!r}", exc.smtp_code) from None
        except smtplib.SMTPRecipientsRefused as exc:
            raise SendError(f"recipient refused: {list(exc.recipients)}") from None
        except (OSError, smtplib.SMTPException) as exc:
            # a timeout or protocol error leaves the session in an unknown state
            self._drop_session()
            raise SendError(f"SMTP error: {type(exc).__name__}: {exc}") from None
        if refused:
            raise SendError(f"recipient refused: {sorted(refused)}")
        return 250

    def _drop_session(self) -> None:
        session, self._session = self._session, None
        try:
            session.close()
        except (OSError, smtplib.SMTPException):
            pass

    def close(self) -> None:
        if self._session is not None:
            try:
                self._session.quit()
            except (OSError, smtplib.SMTPException):
                pass
            finally:
                self._session = None


def _seconds(headers) -> float | None:
    """The wait that a ``Retry-After`` header asks for: a number of seconds or a date."""
    value = (headers.get("Retry-After") if headers else None) or ""
    if value.strip().isdecimal():
        return float(value)
    try:
        until = email.utils.parsedate_to_datetime(value)
    except ValueError:
        return None
    if until.tzinfo is None:
        until = until.replace(tzinfo=dt.timezone.utc)
    return max(0.0, (until - dt.datetime.now(dt.timezone.utc)).total_seconds())


class HttpJsonSender:
    """POSTs each stored payload, a JSON request body, to one API endpoint.

    The message id goes in an ``Idempotency-Key`` header, so a receiver that
    honours it drops a repeat sent after a task retry.  ``headers`` may be a
    function, called for every message, so that an expired token can be renewed.
    """

    def __init__(
        self,
        url: str,
        headers: dict[str, str] | Callable[[], dict[str, str]] | None = None,
        timeout: float = 30.0,
        opener: Callable = urllib.request.urlopen,
    ):
        self.url = url
        self._headers = headers if callable(headers) else dict(headers or {})
        self.timeout = timeout
        self._open = opener

    def send(self, message: dict) -> int:
        headers = {"Content-Type": "application/json", "Idempotency-Key": message["message_id"]}
        headers.update(self._headers() if callable(self._headers) else self._headers)
        request = urllib.request.Request(
            self.url, data=message["payload"].encode("utf-8"), headers=headers, method="POST"
        )
        try:
            with self._open(request, timeout=self.timeout) as response:
                status = int(getattr(response, "status", 200))
        except urllib.error.HTTPError as exc:
            raise SendError(f"HTTP {exc.code} {exc.reason}", exc.code, _seconds(exc.headers)) from None
        except urllib.error.URLError as exc:
            raise SendError(f"connection failed: {exc.reason}") from None
        if status >= 400:
            raise SendError(f"HTTP {status}", status)
        return status

    def close(self) -> None:
        pass
