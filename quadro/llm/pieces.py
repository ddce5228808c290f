"""Encoding of many whole texts piece by piece, with each distinct piece encoded once.

Byte-level tokenizers never join a space to what stands before it, so a text may be cut before
each space that follows something else than white space, and the parts encoded apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Pieces to remember at once.
REMEMBERED = 200_000
CUT = re.compile(r"(?<=\S)(?= )")


class PieceCache(dict):
    """Ids of pieces, as bytes.  A piece is kept without the space before it, and only if it doesn't end in
    white space: what follows would matter to it.

    ``encode_many`` turns texts into their ids.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        super().__init__()
        self.encode_many, self.remembered = encode_many, remembered

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > self.remembered:
            self.clear()
        new = [p for p in set(" ".join(texts).split(" ")).difference(self) if p and not p[-1].isspace()]
        self.update(zip(new, self.encode_many([" " + p for p in new]), strict=True))
        # Known ids, and strings that stand at a text's border or beside other white space.
        rows = [self._parts(text) for text in texts]
        rest = list({part for row in rows for part in row if isinstance(part, str)})
        ids = dict(zip(rest, self.encode_many(rest), strict=True))
        return [b"".join([part if isinstance(part, bytes) else ids[part] for part in row]) for row in rows]

    def _parts(self, text: str) -> list[str | bytes]:
        first, *pieces = text.split(" ")
        if not pieces:
            return [text]
        last = pieces.pop()
        if first and not first[-1].isspace() and last:
            try:
                return [first, b"".join(map(self.__getitem__, pieces)), self.get(last, " " + last)]
            except KeyError:
                pass
        return [self.get(part[1:], part) if part[:1] == " " else part for part in CUT.split(text)]
