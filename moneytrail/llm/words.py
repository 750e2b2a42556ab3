"""Words of a text, as the scans of this package compare them."""

from __future__ import annotations

import re

#: A word in the UTF-8 bytes of a text: ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Each byte in lower case if it belongs to a word (digits, letters, anything beyond ASCII), else a space.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A to Z in lower case; null has none."""
    return text.encode().translate(_WORD_BYTES).split() if text else []
