"""Regex patterns for quotes and comments in SQL scripts, and helpers to quote and unquote string literals.

The patterns behave the same in Python and on the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = r"/\*.*?\*/|(?:--|#(?!>))[^\r\n]*+[\r\n]"

# MySQL's escape sequences. A backslash before any other character is dropped.
ESCAPES = {
    r"\0": "\0",
    r"\b": "\b",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\Z": "\x1a",
    r"\%": r"\%",
    r"\_": r"\_",
}


@dataclass(frozen=True)
class Quoting:
    """SQL quoting rules. Quotes are escaped by doubling or, with ``backslash_escapes`` (MySQL), also by a backslash.

    The mode cannot be inferred from a script: a string literal ending in a backslash is terminated in one mode and
    unterminated in the other.
    """

    backslash_escapes: bool = False

    @property
    def text(self) -> str:
        """Regex matching a string literal."""
        return self._within("'")

    @property
    def quoted(self) -> str:
        """Regex matching a string literal, quoted identifier or dollar-quoted function body."""
        return "|".join([self.text, self._within('"'), "`[^`]*+`", r"\$\$.*?\$\$"])

    @property
    def uncommented(self) -> str:
        """Regex matching a fragment that neither terminates the statement nor starts a comment."""
        return rf"""[^;'"`$/#\\-]++|{self.quoted}|#>|(?!\$\$|/\*|--)[$/-]"""

    @property
    def closed_text(self) -> str:
        """Regex matching a statement up to its terminator, or up to an unterminated quote or comment."""
        return f"(?:{self.uncommented}|{COMMENT})*+"

    def quote(self, text: Column) -> Column:
        if self.backslash_escapes:
            text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.concat(
            F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'")
        )

    def unquote(self, literal: Column) -> Column:
        body = F.substring(literal, 2, F.length(literal) - 2)
        unescaped = F.replace(body, F.lit("''"), F.lit("'"))
        if not self.backslash_escapes:
            return unescaped
        escape_map = F.create_map(
            *(F.lit(part) for escape in ESCAPES.items() for part in escape)
        )

        def unescape_token(token: Column) -> Column:
            is_escape = token.startswith("\\") | token.startswith("'")
            return F.when(
                is_escape,
                F.coalesce(F.try_element_at(escape_map, token), token.substr(2, 1)),
            ).otherwise(token)

        tokens = F.regexp_extract_all(body, F.lit(r"[^'\\]++|''|\\[\s\S]"), 0)
        return F.when(
            body.contains("\\"), F.array_join(F.transform(tokens, unescape_token), "")
        ).otherwise(unescaped)

    def _within(self, quote: str) -> str:
        body_pattern = (
            rf"(?:[^{quote}\\]++|\\[\s\S])" if self.backslash_escapes else f"[^{quote}]"
        )
        return f"(?:{quote}{body_pattern}*+{quote})++"


STANDARD_QUOTING = Quoting()
