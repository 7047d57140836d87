"""Column expressions for rendering and parsing a lossless chat template.

A turn consists of a start marker, the escaped text, an end marker and a newline. Escaping inserts an extra
backslash after the first character of any marker, even an already escaped one. This prevents text from
injecting a turn and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Start and end markers for each role. Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"

_CLOSING_MARKERS = [*(end_marker for _, end_marker in ROLE_MARKERS.values()), OTHER_END]
CONTROL_STRINGS = [
    *(start_marker for start_marker, _ in ROLE_MARKERS.values()),
    OTHER_ROLE,
    OTHER_TEXT,
    *_CLOSING_MARKERS,
]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "(" + _control_start_pattern(r"\\++") + r")\\", "$1")


def render_turn(role: Column, text: Column) -> Column:
    prefix = F.concat(F.lit(OTHER_ROLE), escape(role), F.lit(OTHER_TEXT))
    suffix = F.lit(OTHER_END)
    for role_name, (start_marker, end_marker) in ROLE_MARKERS.items():
        prefix = F.when(role == role_name, start_marker).otherwise(prefix)
        suffix = F.when(role == role_name, end_marker).otherwise(suffix)
    return F.concat(prefix, escape(text), suffix, F.lit("\n"))


def parse_turns(rendered: Column) -> Column:
    """Parse concatenated rendered turns into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(OTHER_ROLE) + 1)), re.escape(OTHER_TEXT)
        )
        role = unescape(F.get(parts, 0))
        text = F.get(parts, 1)
        for role_name, (start_marker, _) in ROLE_MARKERS.items():
            role = F.when(turn.startswith(start_marker), role_name).otherwise(role)
            text = F.when(
                turn.startswith(start_marker),
                F.substr(turn, F.lit(len(start_marker) + 1)),
            ).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    turns = F.split(rendered, f"(?:{'|'.join(map(re.escape, _CLOSING_MARKERS))})\n")
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def _control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex matching a control string's first character when `backslash_pattern` separates it from the rest."""
    first_chars = "".join(sorted({re.escape(marker[0]) for marker in CONTROL_STRINGS}))
    suffix_pattern = "|".join(
        f"(?<={re.escape(marker[0])}){backslash_pattern}{re.escape(marker[1:])}"
        for marker in CONTROL_STRINGS
    )
    return f"[{first_chars}](?={suffix_pattern})"
