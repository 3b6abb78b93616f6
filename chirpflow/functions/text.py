"""Regular-expression search and text decoding."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Search patterns are Java regular expressions matched anywhere in the
# value, ignoring case with Unicode case folding (café finds CAFÉ), with
# "." matching everything but a newline.
SEARCH_FLAGS = "(?iud)"
# Characters up to which a value is matched directly.  A repeated group takes
# stack space for each character that it passes.
DIRECT_LENGTH = 1000

_PLAIN = re.compile(r"[A-Za-z0-9 ]+(\|[A-Za-z0-9 ]+)*")


def search_regex(pattern: str) -> str:
    """The full Java pattern used to search for a user-supplied pattern."""
    return SEARCH_FLAGS + pattern


def matches(column: str, pattern: str) -> Column:
    """True where the column contains a match of the search pattern; null stays null."""
    return F.expr(match_expression(column, pattern))


def match_expression(column: str, pattern: str) -> str:
    """The SQL text of ``matches``, for callers that put many patterns into one expression.

    On a long value, a pattern such as ``(?:a|.)*b`` can overflow the stack of
    its thread, which Spark answers by ending the executor.  Values above
    ``DIRECT_LENGTH`` are therefore matched by a call that gives null instead
    (it replaces the first match with something longer than the value), and
    the task fails with an error that names the cause.
    """
    regex = f"CAST(X'{search_regex(pattern).encode().hex()}' AS STRING)"
    replaced = f"try_reflect('org.apache.commons.lang3.RegExUtils', 'replaceFirst', `{column}`, {regex}, repeat('x', length(`{column}`) + 1))"
    too_deep = f"raise_error(concat('the search pattern needs too much stack for a text of ', length(`{column}`), ' characters'))"
    return (
        f"CASE WHEN length(`{column}`) > {DIRECT_LENGTH} THEN coalesce(length({replaced}) > length(`{column}`), CAST({too_deep} AS BOOLEAN)) "
        f"ELSE `{column}` RLIKE {regex} END"
    )


def folded(column: str) -> Column:
    """The value in lower case, with the four other characters that match an ASCII letter when case is ignored."""
    value = F.col(column)
    for special, letter in zip("\u212a\u017f\u0130\u0131", "ksii"):
        value = F.replace(value, F.lit(special), F.lit(letter))
    return F.lower(value)


def plain_words(pattern: str) -> list[str]:
    """The lower-case texts that a pattern of plain words, such as ``good`` or ``that|with``, looks for; else none.

    A value matches such a pattern exactly if its ``folded`` form contains
    one of them, which takes far less time than the regular expression.
    """
    return pattern.lower().split("|") if _PLAIN.fullmatch(pattern) else []


def is_valid_regex(pattern: Column) -> Column:
    """Per-row check that a pattern column compiles as a Java search pattern.

    ``java.util.regex.Pattern.matches`` compiles the pattern exactly as
    ``rlike`` does; ``try_reflect`` turns a syntax error into null.
    """
    return F.call_function(
        "try_reflect",
        F.lit("java.util.regex.Pattern"),
        F.lit("matches"),
        F.concat(F.lit(SEARCH_FLAGS), pattern),
        F.lit(""),
    ).isNotNull()


def validate_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise ``ValueError`` when a search pattern is not a valid Java regex.

    The check is a constant expression, so Spark evaluates it while planning
    and no job runs.
    """
    if pattern is None:
        raise ValueError("a search pattern is required")
    ok = spark.range(1).select(is_valid_regex(F.lit(pattern)).alias("ok")).first()["ok"]
    if not ok:
        raise ValueError(f"invalid search pattern: {pattern!r}")


def utf8_text(value: Column) -> Column:
    """Bytes (or a string) as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def strip_ws(value: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line ends)."""
    return F.regexp_replace(value, r"^\s+|\s+\z", "")
