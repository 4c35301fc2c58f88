"""Client for an HTTP embedding service."""

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib import request

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServiceModel:
    """Posts ``{"model": ..., "prompt": ...}`` per text and reads ``embedding`` from the response.

    Up to ``calls_per_task`` requests per batch run concurrently, each with its own ``timeout``.
    """

    url: str
    name: str
    vector_length: int
    calls_per_task: int = 50
    timeout: float = 30.0

    def embed(self, texts: list[str]) -> list[list[float] | None]:
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            return list(pool.map(self._vector, texts))

    def post(self, body: bytes) -> bytes:
        """Send one POST request. Override to add authentication or use another HTTP client."""
        http_request = request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with request.urlopen(http_request, timeout=self.timeout) as response:
            return response.read()

    def _vector(self, text: str) -> list[float] | None:
        body = json.dumps({"model": self.name, "prompt": text}).encode()
        try:
            return json.loads(self.post(body))["embedding"]
        except (OSError, HTTPException, ValueError, LookupError, TypeError) as error:
            log.warning("embedding call failed: %r", error)
            return None
