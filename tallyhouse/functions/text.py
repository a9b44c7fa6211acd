"""Cast feed strings to typed values and convert between single-byte encodings and Unicode."""

from __future__ import annotations

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.sql import literal

_REPLACEMENT_CHAR = bytes(range(0x80, 0x100))
_UNDEFINED = "\N{REPLACEMENT CHARACTER}"


def try_cast_text(text: str, type_: str) -> str:
    """Cast ``text`` to the given SQL type, returning null if it is empty or invalid."""
    if type_ == "string":
        return f"nullif({text}, '')"
    if type_ == "date":
        return parse_date(text)
    if type_ in ("int", "bigint"):
        # Spreadsheets export integers as 643.0. Accept these, but reject nonzero fractional parts.
        integer_text = f"regexp_replace({text}, '[.]0+$', '')"
        return f"coalesce(try_cast({text} AS {type_}), try_cast({integer_text} AS {type_}))"
    return f"try_cast({text} AS {type_})"


def decode_single_byte(text: str, encoding: str) -> str:
    """Decode text that was read as Latin-1 (one character per byte) using its actual encoding.

    Spark supports only a few encodings by default, and Windows-1251 is not among them.
    """
    return _translate(
        text,
        _REPLACEMENT_CHAR.decode("latin-1"),
        _REPLACEMENT_CHAR.decode(encoding, "replace"),
    )


def encode_single_byte(text: str, encoding: str) -> str:
    """Remap text so writing it as Latin-1 produces ``encoding`` bytes. Unsupported characters become ``?``."""
    charset = _REPLACEMENT_CHAR.decode(encoding, "replace")
    unsupported_pattern = r"[^\x00-\x7f" + charset.replace(_UNDEFINED, "") + "]"
    encodable = f"regexp_replace({text}, {literal(unsupported_pattern)}, '?')"
    return _translate(encodable, charset, _REPLACEMENT_CHAR.decode("latin-1"))


def _translate(text: str, old: str, new: str) -> str:
    return text if old == new else f"translate({text}, {literal(old)}, {literal(new)})"
