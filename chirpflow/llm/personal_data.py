"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Only built-in functions run here.  A text is split by a kind's pattern; the
lengths of the pieces and of the matches between them give every position.
Patterns that start with a run of characters only try the start of the run
and never give characters back, so long runs are read once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.stages import computed_once


class Kind(NamedTuple):
    """How one kind of personal data is found and scored."""

    name: str
    pattern: str
    hint: str  # a text without a match of this cheap pattern has no span
    score: float  # score of a confirmed span without context
    context: str  # words before a span that raise its score by CONTEXT_BONUS


CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40
THRESHOLD = 0.5

BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.9, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|call|mobile|fax"),
]
# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of the length of their country, so that no word after one is taken for a part of it; any length for other countries."""
    known = [rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, names in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


ADDED_KINDS = [
    Kind("iban", _iban_pattern(),
         "[A-Z][A-Z][0-9][0-9]", 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9][0-9]-[0-9]", 0.3, "ssn|social security"),
]
SPANS_AT_ONCE = 128
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _mod_97(iban: Column) -> Column:
    """Remainder of an account number by 97: the first four characters move to the end, letters count from 10."""
    compact = F.translate(iban, " ", "")
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return _mod_97(found) == 1
    if kind == "ssn":
        return ~found.rlike("^(?:000|666|9)|-00-|-0000$")
    return F.lit(True)


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind: start and end in characters, rank of the kind, name, score."""
    span_type = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))

    def merge(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        near = F.lower(F.right(part["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind_no"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")))
        counts = part["found"].isNotNull() & _confirmed(kind.name, part["found"]) & (score >= THRESHOLD)
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], span.cast(span_type))).otherwise(state["spans"]).alias("spans"))

    # Spans are gathered in blocks, since every addition copies the list that it extends.
    none = F.array().cast(span_type)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / SPANS_AT_ONCE).cast("int")), lambda i: F.slice(parts, i * SPANS_AT_ONCE + 1, SPANS_AT_ONCE))
    start = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))

    def merge_block(done: Column, block: Column) -> Column:
        return F.concat(done, F.array(F.aggregate(block, F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans")), merge)))

    spans = F.aggregate(blocks, start, merge_block, lambda done: F.flatten(F.transform(done, lambda block: block["spans"])))
    return F.when(text.rlike(kind.hint), spans).otherwise(none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card, phone, bank account and social security numbers.

    Returns one row per input row: ``doc_id``, ``base`` and ``added``, arrays
    of (start, kind_no, end, kind, score) in order of position; positions
    count characters and the end is exclusive.  A null text has no spans.
    Other columns of the input are not read.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = BASE_KINDS + ADDED_KINDS
    found = computed_once(source, {k.name: _spans(F.col("text"), k, i) for i, k in enumerate(kinds)})
    return found.select("doc_id", *[
        F.array_sort(F.concat(*[F.col(k.name) for k in group])).alias(name)
        for name, group in (("base", BASE_KINDS), ("added", ADDED_KINDS))
    ])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
