"""Quoting and escaping for names from control rows, source queries or the command line."""

import re


def quoted(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier from `parts`, which may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_string_literal(value: object) -> str:
    """Format `value` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def path_segment(name: str) -> str:
    """Escape `name` as one path segment, preventing path traversal, globbing and hidden names.

    Safe names are unchanged, and distinct names never collide.
    """
    if not name:
        raise ValueError("a folder name cannot be empty")
    return re.sub(r"^[_.]|[^A-Za-z0-9_.-]", lambda match: f"~{ord(match[0]):x}~", name)


def metastore_name(*names: str) -> str:
    """Join `names` into one metastore-safe identifier. Names are case-insensitive, as in SQL.

    The separator is `__`, and `_x` starts an escape sequence. Underscores that could be mistaken
    for either are also escaped, so distinct names never collide.
    """

    def escape(name: str) -> str:
        unsafe_pattern = r"[^a-z0-9_]|_(?![a-wyz0-9])"
        return (
            re.sub(unsafe_pattern, lambda match: f"_x{ord(match[0]):x}_", name.lower())
            or "_x_"
        )

    return "__".join(map(escape, names))
