"""Steps shared by the operators that work on texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_groups(texts: pa.Array | pa.ChunkedArray, characters: int) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``characters`` so that little is in memory at once."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
