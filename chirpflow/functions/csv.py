"""CSV record parsing in the JVM.

A record is split into fields with one regular expression: a field is
either a double-quoted run (a doubled quote inside stands for one quote,
commas and newlines are kept) possibly followed by stray characters, a
quoted run left open to the end of the record, or an unquoted run up to
the next comma.  The quantifiers are possessive so long
quoted texts do not grow the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'(?s),("[^"]*+(?:""[^"]*+)*+"[^,]*+|"[^"]*+(?:""[^"]*+)*+\z|[^,]*+)'
QUOTED_SPAN = r'^"[^"]*+(?:""[^"]*+)*+"'


def split_record(record: Column) -> Column:
    """Raw field tokens of a CSV record; an empty record has no fields."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.when(record == "", F.array().cast("array<string>")).otherwise(tokens)


def unquote(token: Column) -> Column:
    """The value of one field token: quotes removed, doubled quotes undone.

    The common token, quoted with no quote inside, is cut without a regular
    expression.  Otherwise a quoted token is a closed quoted span plus stray
    characters kept as they are; one extraction finds the span (empty when
    there is none) and its length locates the rest.  A quoted field still open at the end of
    the record keeps everything after its opening quote, as a CSV reader
    does at the end of its input.
    """
    n = F.length(token)
    span = F.regexp_extract(token, QUOTED_SPAN, 0)
    size = F.length(span)
    inner = F.replace(span.substr(F.lit(2), size - 2), F.lit('""'), F.lit('"'))
    rest = token.substr(size + 1, n)
    plain = F.locate('"', token, 2) == n
    return (
        F.when(~token.startswith('"'), token)
        .when(plain & (n > 1), token.substr(F.lit(2), n - 2))
        .when(size > 0, F.concat(inner, rest))
        .otherwise(F.replace(token.substr(F.lit(2), F.length(token)), F.lit('""'), F.lit('"')))
    )


def field_values(record: Column) -> Column:
    """The unquoted field values of a CSV record as an array of strings."""
    return F.transform(split_record(record), unquote)
