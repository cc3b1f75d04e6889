"""At-least-once delivery of alert messages to a receiver. Delivery failures never stop a job."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.schemas import TEXT

log = logging.getLogger(__name__)

_MAX_REASON_BYTES = 2048

# Called on the executors with the text of one alert; raises an exception on failure.
Receiver = Callable[[str], None]


def deliver_messages(text: str, receiver: Receiver | None) -> Column:
    """Send each message and return ``sent``, ``failed``, or ``suppressed`` (no receiver)."""
    if receiver is None:
        return F.lit("suppressed")

    def try_send(alert_text: str) -> str:
        try:
            receiver(alert_text)
        except Exception as exc:
            log.error("an alert was not delivered: %s", exc)
            return "failed"
        return "sent"

    @F.pandas_udf(TEXT)
    def deliver(texts: pd.Series) -> pd.Series:
        return texts.map(try_send)

    # Mark the UDF as nondeterministic so the optimizer never evaluates it twice for one row.
    return deliver.asNondeterministic()(text)


@dataclass(frozen=True)
class ChatReceiver:
    """Posts alerts as Markdown to a chat bot's send-message endpoint."""

    url: str = field(repr=False)
    chat_id: str
    timeout_s: float = 10.0

    def __call__(self, text: str) -> None:
        body = json.dumps(
            {"chat_id": self.chat_id, "text": text, "parse_mode": "Markdown"}
        )
        request = Request(self.url, body.encode(), {"Content-Type": "application/json"})
        try:
            urlopen(request, timeout=self.timeout_s).close()
        except HTTPError as exc:
            with exc:
                reason = exc.read(_MAX_REASON_BYTES).decode(errors="replace")
            raise ConnectionError(
                f"the chat service answered {exc.code}: {reason}"
            ) from None


@dataclass(frozen=True)
class DryRunReceiver:
    """Validates messages against a channel's length limit without sending them."""

    max_characters: int = 500

    def __call__(self, text: str) -> None:
        if len(text) > self.max_characters:
            raise ValueError(
                f"{len(text)} characters exceed the limit of {self.max_characters}"
            )
