"""Cutting batches of texts into stretches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

CHARACTERS_AT_ONCE = 2_000_000


def stretches(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices that cover ``texts``, each ending with the text that takes it to CHARACTERS_AT_ONCE."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
