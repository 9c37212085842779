"""Translate glob patterns to Java regular expressions so that matching runs in the JVM."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Matches a complete bracket expression (where a leading "]" is literal) or any single character.
_TOKEN = re.compile(r"\[(?P<negated>!?+)(?P<members>.[^\]]*)\]|.", re.DOTALL)
_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def escape_regex(text: str) -> str:
    """Escape ``text`` for literal matching in a Java regex, including inside a character class."""
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in text
    )


def _token_to_regex(token: re.Match) -> str:
    if token["members"] is None:
        return "." if token[0] == "?" else escape_regex(token[0])
    char_ranges = [
        (first, last or first) for first, last in _MEMBER.findall(token["members"])
    ]
    char_class = "".join(
        f"{escape_regex(low)}-{escape_regex(high)}"
        for low, high in char_ranges
        if low <= high
    )
    if token["negated"]:
        return f"[^{char_class}]" if char_class else "."
    return f"[{char_class}]" if char_class else "(?!)"


def glob_to_regex(glob: str) -> str:
    """Translate ``*``, ``?``, ``[a-c]`` and ``[!a-c]`` to a fully anchored regex. All other characters are literal."""
    segments = [""]
    for token in _TOKEN.finditer(glob):
        if token[0] == "*":
            segments.append("")
        else:
            segments[-1] += _token_to_regex(token)
    head, *rest = segments
    # Use atomic groups between wildcards to avoid catastrophic backtracking on patterns with many "*".
    middle = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    tail = f".*{rest[-1]}" if rest else ""
    return rf"\A(?s:{head}{middle}{tail})\z"


def matches_any_glob(name: Column, globs: Collection[str]) -> Column:
    return (
        name.rlike(rf"\A(?:{'|'.join(map(glob_to_regex, globs))})")
        if globs
        else lit(False)
    )
