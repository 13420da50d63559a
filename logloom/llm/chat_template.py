"""Chat template rendering and parsing. Content is escaped to prevent control string injection."""

from __future__ import annotations

import re

ASSISTANT, SYSTEM = "assistant", "system"

# Opening and closing markers for the standard roles. Other roles use the fallback markers, with
# the role name embedded in the turn.
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
BOS_TOKEN = "<s>"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *FALLBACK_ROLE_MARKERS,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)

HEADER = f"{BOS_TOKEN}\n"

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double each backslash and insert one into each control string, e.g. ``[\\INST]``."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as (prefix, escaped text, suffix)."""
    fallback_markers = (
        f"{FALLBACK_ROLE_MARKERS[0]}{escape(role)}{FALLBACK_ROLE_MARKERS[1]}",
        FALLBACK_ROLE_MARKERS[2],
    )
    opening, closing = ROLE_MARKERS.get(role, fallback_markers)
    return opening, escape(text), f"{closing}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, unescaped text) pairs."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == FALLBACK_ROLE_MARKERS[0]:
            custom_role = unescape(content)
        elif marker == FALLBACK_ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), unescape(content)))
    return turns
