"""Concise error formatting for shared logs, with credentials redacted."""

import re
import traceback

_MASK = "***"
_JVM_FRAME = re.compile(r"\n\t(?:at |\.\.\. ).*")

# Secrets appear in connection strings as key=value properties or between the user and the host.
_SECRET_PATTERNS = [
    re.compile(
        r"""(?i)((?:password|pwd|secret|token)=)(?:\{[^}]*\}|"[^"]*"|[^;&\s]+)"""
    ),
    re.compile(r"(://[^/:@\s]+:)[^/\s]+(?=@)"),
    re.compile(r"(jdbc:\w+:\w+:[^/@\s]+/)\S+(?=@)"),
]


def redact_credentials(text: str) -> str:
    """Mask any connection string secrets in `text`."""
    for pattern in _SECRET_PATTERNS:
        text = pattern.sub(rf"\1{_MASK}", text)
    return text


def format_traceback(error: BaseException) -> str:
    """Format a redacted traceback, omitting the JVM stack frames that obscure the cause."""
    return redact_credentials(
        _JVM_FRAME.sub("", "".join(traceback.format_exception(error)))
    )


def root_cause(error: BaseException) -> str:
    """Return the redacted root cause message, without the Spark job failure that wraps it."""
    message = _JVM_FRAME.sub("", f"{type(error).__name__}: {error}")
    return redact_credentials(message.rpartition("\nCaused by: ")[2].strip())
