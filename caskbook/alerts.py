"""Send run failure alerts to a chat webhook."""

from __future__ import annotations

import json
import logging
from http.client import HTTPException
from urllib.request import Request, urlopen

log = logging.getLogger(__name__)


def post_alert(webhook_url: str, text: str) -> None:
    """Post a message to a webhook. Delivery failures are only logged, so they cannot mask the original error."""
    try:
        request = Request(
            webhook_url,
            json.dumps({"text": text}).encode(),
            {"Content-Type": "application/json"},
        )
        urlopen(request, timeout=10).close()
    except (OSError, HTTPException, ValueError) as error:
        # Log only the exception type: the URL is a secret, and some error messages include it.
        log.warning("the alert was not delivered: %s", type(error).__name__)
