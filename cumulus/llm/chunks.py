"""Encode texts through their distinct chunks between white space."""

from __future__ import annotations

from collections.abc import Callable

#: Distinct chunks remembered before the memory is emptied.
REMEMBERED = 600_000


class ChunkEncoder:
    """Encodes each distinct chunk once and joins the results for whole texts.

    Right for tokenizers that drop white space, so that no token depends on two chunks.
    Token ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        """Token ids of each text (UTF-8; null counts as empty)."""
        if len(self.known) > self.remembered:
            self.known.clear()
        chunks = [(text or b"").split() for text in texts]
        new = list(set().union(*chunks).difference(self.known))
        self.known.update(zip(new, self.encode([c.decode() for c in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]
