"""Words of a text as bytes: runs of letters, digits and characters beyond ASCII."""

from __future__ import annotations

import pandas as pd

# A-Z become a-z; every other ASCII character that is no letter or digit parts words.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, only A-Z lower-cased; a null has none."""
    if text is None or pd.isna(text):
        return []
    return text.encode("utf-8", "surrogatepass").translate(TABLE).split()
