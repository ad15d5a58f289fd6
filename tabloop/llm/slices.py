"""Working through Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

TEXT_AT_ONCE = 1 << 22


def slices(texts: Iterable[str | None], characters: int = TEXT_AT_ONCE) -> Iterator[list[str]]:
    """The texts in order, nulls as empty ones, in lists of about so many characters; one longer text stays whole."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part
