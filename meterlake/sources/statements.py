"""Helpers for wrapping a user-supplied SELECT without changing its semantics."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal

# Matches comments, string literals, quoted identifiers, words and parentheses.
_TOKEN_PATTERN = re.compile(
    r"""--.*|/\*[\s\S]*?\*/|'[^']*'|"[^"]*"|`[^`]*`|\[[^\]]*\]|[\w$#]+|[()]"""
)


@dataclass(frozen=True)
class Statement:
    """A SQL query split into its `select` and an optional leading WITH clause, `prelude`.

    Spark wraps the statement in a subquery, where some databases do not allow CTEs. The WITH clause
    is therefore kept ahead of any query built around the SELECT.
    """

    select: str
    prelude: str = ""

    @classmethod
    def of(cls, sql: str) -> "Statement":
        """Parse `sql`, splitting off any leading WITH clause at the first top-level SELECT."""
        sql, depth = sql.strip().removesuffix(";"), 0
        tokens = [
            token
            for token in _TOKEN_PATTERN.finditer(sql)
            if not token[0].startswith(("--", "/*"))
        ]
        if tokens and tokens[0][0].upper() == "WITH":
            for token in tokens:
                depth += (token[0] == "(") - (token[0] == ")")
                if depth == 0 and token[0].upper() == "SELECT":
                    return cls(sql[token.start() :], sql[: token.start()])
        return cls(sql)

    @property
    def as_table(self) -> str:
        """The SELECT as an aliased subquery, for use in a FROM clause after `prelude`."""
        return f"(\n{self.select}\n) extracted"

    def selecting(self, columns: str, clauses: str = "") -> "Statement":
        """Wrap this statement in an outer SELECT."""
        return replace(self, select=f"SELECT {columns} FROM {self.as_table} {clauses}")

    def where(self, conditions: Sequence[str]) -> "Statement":
        """Return a statement filtered to the rows that match all `conditions`."""
        return (
            self.selecting("*", "WHERE " + " AND ".join(conditions))
            if conditions
            else self
        )


def to_sql_literal(value: object) -> str | None:
    """Return `value` as a portable JDBC literal, or None if a database may compare it differently."""
    if isinstance(value, datetime):
        return (
            None if value.tzinfo else f"{{ts '{value.isoformat(' ', 'microseconds')}'}}"
        )
    if isinstance(value, date):
        return f"{{d '{value}'}}"
    return format(Decimal(value), "f") if type(value) in (int, Decimal) else None
