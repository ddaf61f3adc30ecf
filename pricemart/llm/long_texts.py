"""Work through long texts in pieces, so that their words are never held all at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Pieces have about this many characters.
PIECE = 1 << 20
_SPACE = re.compile(r"[ \t\n\r]")


def pieces(text: str) -> Iterator[str]:
    """``text`` cut before white space, which no word spans; an empty text gives one empty piece."""
    first = 0
    while len(text) - first > PIECE and (space := _SPACE.search(text, first + PIECE)):
        yield text[first : space.start()]
        first = space.start()
    yield text[first:]
