"""Interface for text embedding models."""

from collections.abc import Sequence
from typing import Protocol


class TextModel(Protocol):
    """Embedding model protocol. Implementations must be picklable; each task gets its own copy.

    Open sessions and connections lazily, not in the constructor. Retries may call ``embed``
    concurrently from multiple threads.
    """

    name: str
    vector_length: int

    def embed(self, texts: list[str]) -> Sequence[Sequence[float] | None]:
        """Return one vector per text, or None for a failed text. Raising fails the whole batch."""
