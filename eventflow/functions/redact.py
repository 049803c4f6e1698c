"""Removing a key from JSON text while leaving all other text as it is."""

from __future__ import annotations

import json
import re

_SPACE = re.compile(r"[ \t\r\n]*")
# Values are only skipped over, so numbers need not be converted.
_VALUES = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _object_without(text: str, at: int, key: str) -> tuple[str, int, bool]:
    """The object that begins at ``at`` without ``key``, the place after the
    object, and whether it had the key."""
    kept, found = [], False
    at = _skip(text, at + 1)
    while text[at] != "}":
        start = at
        name, at = _VALUES.raw_decode(text, at)
        _, at = _VALUES.raw_decode(text, _skip(text, _skip(text, at) + 1))
        if name == key:
            found = True
        else:
            kept.append(text[start:at])
        at = _skip(text, at)
        if text[at] == ",":
            at = _skip(text, at + 1)
    return "{" + ", ".join(kept) + "}", at + 1, found


def without_key(text: str | None, key: str) -> str | None:
    """A valid JSON text with ``key`` removed from its object, or from every
    object that is an element of its array; None if no such object has it.

    Repeated keys all go, and those of other values stay."""
    if text is None:
        return None
    at = _skip(text, 0)
    if text[at] == "{":
        record, _, found = _object_without(text, at, key)
        return record if found else None
    if text[at] != "[":
        return None
    elements, any_found = [], False
    at = _skip(text, at + 1)
    while text[at] != "]":
        start = at
        if text[at] == "{":
            element, at, found = _object_without(text, at, key)
            any_found |= found
        else:
            _, at = _VALUES.raw_decode(text, at)
            found = False
        elements.append(element if found else text[start:at])
        at = _skip(text, at)
        if text[at] == ",":
            at = _skip(text, at + 1)
    return "[" + ", ".join(elements) + "]" if any_found else None
