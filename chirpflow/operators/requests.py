"""Search requests: validating logged bodies, ranking searches and answering many at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chirpflow.functions import json as J
from chirpflow.functions.dates import parse_range_bound
from chirpflow.functions.text import folded, is_valid_regex, match_expression, plain_words, strip_ws
from chirpflow.operators.search import day_parts
from chirpflow.operators.stages import computed_once
from chirpflow.sources.tables import local_rows, spread

# Reasons a request body is refused, in the order they are tested.
BAD_BODY, BAD_TYPE, BAD_TEXT, BAD_RETWEETS, BAD_PATTERN, BAD_RANGE = (
    "bad_body", "bad_type", "bad_text", "bad_retweets", "bad_pattern", "bad_range",
)
SEARCH_ARGUMENTS = ["search_key", "by", "query", "start", "end"]
ANSWER_COLUMNS = ["request_id", "year", "month", "day", "count"]
ANSWER = "request_id bigint, year int, month int, day int, count bigint"
SEARCH_ANSWER = "search_key string, year int, month int, day int, count bigint"
# Different patterns that one pass over the tweets looks for.
PATTERNS_AT_ONCE = 256
DAY_MICROS = 86_400_000_000


def validate_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Check each request body and turn good ones into typed search arguments.

    A body must be a JSON object whose ``queryType`` is 1, 2 or 3 (a number,
    or a string after trimming), whose ``queryText`` is a string (for type 3
    an integer within 32 bits, for types 1 and 2 a valid Java pattern) and
    whose optional ``dateRange`` is an object with ISO ``startDate`` and
    ``endDate``.  The first failed check gives ``reason``; ``by``, ``query``,
    ``start`` and ``end`` are null for refused requests.  A JSON null range
    counts as no range.  ``keep`` names input columns to carry along, so
    callers never need to join the result back to the log.
    """
    staged = computed_once(requests, {"_json": J.parse(F.col("body"))})
    v = F.col("_json")
    obj = J.is_object(F.col("body"), v)
    qtype = J.field(v, "queryType")
    type_number = J.as_double(qtype)
    type_text = strip_ws(J.as_string(qtype))
    code = F.when(type_number.isin(1.0, 2.0, 3.0), type_number.cast("int")).when(
        type_text.isin("1", "2", "3"), type_text.cast("int")
    )
    text = J.as_string(J.field(v, "queryText"))
    digits = strip_ws(text)
    count = F.when(digits.rlike(r"^-?[0-9]+\z"), digits.try_cast("int"))
    rng = J.field(v, "dateRange")
    rng_present = rng.isNotNull() & (J.json_type(rng) != "VOID")
    start = parse_range_bound(J.as_string(J.field(rng, "startDate")))
    end = parse_range_bound(J.as_string(J.field(rng, "endDate")))
    rng_ok = J.json_type(rng).startswith("OBJECT") & start.isNotNull() & end.isNotNull()
    reason = (
        F.when(~obj, F.lit(BAD_BODY))
        .when(code.isNull(), F.lit(BAD_TYPE))
        .when(text.isNull(), F.lit(BAD_TEXT))
        .when((code == 3) & count.isNull(), F.lit(BAD_RETWEETS))
        .when((code != 3) & ~is_valid_regex(text), F.lit(BAD_PATTERN))
        .when(rng_present & ~rng_ok, F.lit(BAD_RANGE))
    )
    checked = computed_once(
        staged,
        {
            "reason": reason,
            "_by": F.when(code == 1, F.lit("text")).when(code == 2, F.lit("user")).when(code == 3, F.lit("retweets")),
            "_query": F.when(code == 3, count.cast("string")).otherwise(text),
            "_start": F.when(rng_present, start),
            "_end": F.when(rng_present, end),
        }
    )
    valid = F.col("reason").isNull()
    return checked.select(
        "request_id",
        *(keep or []),
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("_by")).alias("by"),
        F.when(valid, F.col("_query")).alias("query"),
        F.when(valid, F.col("_start")).alias("start"),
        F.when(valid, F.col("_end")).alias("end"),
    )


def validate_each_body_once(requests: DataFrame, keep: list[str]) -> DataFrame:
    """``validate_requests`` for a log of repeated polls: equal bodies are checked once and joined back."""
    bodies = requests.groupBy("body").agg(F.min("request_id").alias("request_id"))
    checked = validate_requests(spread(bodies), keep=["body"]).select(
        F.col("body").alias("_body"), "valid", "reason", "by", "query", "start", "end")
    return requests.select("request_id", *keep, "body").join(checked, F.col("body").eqNullSafe(F.col("_body"))).drop("_body")


def popular_searches(requests: DataFrame) -> DataFrame:
    """Valid searches ranked by requests, with distinct clients and first/last time.

    A search is ``(by, query)``; ranges are ignored.  Requests are grouped
    per client first, so a client polling the same search many times is
    collapsed map-side.
    """
    good = validate_requests(requests, keep=["client", "received_at"]).where("valid")
    per_client = good.groupBy("by", "query", "client").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    return (
        per_client.groupBy("by", "query")
        .agg(
            F.sum("_n").alias("requests"),
            F.count("client").alias("clients"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .orderBy(F.desc("requests"), F.asc("by"), F.asc("query"))
    )


def search_key() -> Column:
    """An exact, unambiguous key of a search's arguments."""
    instants = [F.unix_micros(end).alias(name) for name, end in (("start", F.col("start")), ("end", F.col("end")))]
    return F.to_json(F.struct("by", "query", *instants))


def _matched_ids(df: DataFrame, patterns: list[tuple[int, str, str]], keep: list) -> DataFrame:
    """Rows of ``df`` paired with the id of every pattern they match, in one pass.

    Each pattern is a literal predicate, so it is compiled once per task.
    The higher-order ``filter`` keeps the predicates out of the generated
    code of the stage, which would grow with their number.  All patterns are
    of one kind.
    """

    def test(by: str, query: str) -> str:
        words = plain_words(query)
        return " OR ".join(f"contains(_folded, '{word}')" for word in words) if words else match_expression(by, query)

    hits = ", ".join(f"CASE WHEN {test(by, query)} THEN {pid} END" for pid, by, query in patterns)
    values = computed_once(df, {"_folded": folded(patterns[0][1])})
    return values.select(*keep, F.expr(f"explode(filter(array({hits}), pid -> pid IS NOT NULL)) AS match_id"))


def count_matches(tweets: DataFrame, patterns: DataFrame, listed: list[Row], searches: DataFrame) -> DataFrame:
    """Matches of each pattern per day: match_id, day, count and the counts by time within the day.

    ``listed`` are the rows of ``patterns`` (match_id, by, query), a bounded
    list.  Each pattern becomes a literal, so that Spark compiles it once per
    task instead of once per row.

    * Text patterns are all tested in one pass over the tweets.
    * User patterns test each distinct user name once; the matching (name,
      pattern) pairs are joined back to the tweets.
    * Matches are counted per pattern and day before the shuffle.  Most ranges
      start and end at midnight, for which a day has two times: midnight and
      any later time.  The exact time is kept only on days on which a range
      of that pattern starts or ends at another time.
    """
    found = []
    by_kind = {kind: [(p.match_id, p.by, p.query) for p in listed if p.by == kind] for kind in ("text", "user", "retweets")}
    if by_kind["text"]:
        found.append(_matched_ids(spread(tweets.select("date", "text")), by_kind["text"], ["date"]))
    if by_kind["user"]:
        pairs = _matched_ids(tweets.select("user").where("user IS NOT NULL").distinct(), by_kind["user"], ["user"])
        found.append(tweets.select("user", "date").join(pairs, "user").select("date", "match_id"))
    if by_kind["retweets"]:
        numbers = patterns.where("by = 'retweets'").select("match_id", F.col("query").cast("int").alias("retweets"))
        found.append(tweets.select("retweets", "date").join(F.broadcast(numbers), "retweets").select("date", "match_id"))
    bounds = searches.select("match_id", F.explode(F.array("start", "end")).alias("bound")).where(F.col("bound") % DAY_MICROS != 0)
    # At most one row per listed pattern and day of the calendar.
    split = bounds.select("match_id", _day("bound").alias("day"), F.lit(True).alias("split")).distinct()
    dated = reduce(DataFrame.unionByName, found).select(
        "match_id", F.unix_date(F.to_date("date")).alias("day"), F.unix_micros("date").alias("time"))
    rounded = F.when(F.col("split"), F.col("time")).otherwise(F.least("time", F.col("day") * F.lit(DAY_MICROS) + 1))
    times = dated.join(F.broadcast(split), ["match_id", "day"], "left").groupBy(
        "match_id", "day", F.when(F.col("time").isNotNull(), rounded).alias("time")).agg(F.count(F.lit(1)).alias("n"))
    return times.groupBy("match_id", "day").agg(F.sum("n").alias("count"), F.collect_list(F.struct("time", "n")).alias("times"))


def _day(micros: str) -> Column:
    """Days since 1970 of a time in microseconds."""
    return F.expr(f"CAST(floor({micros} / {DAY_MICROS}BD) AS INT)")


def _answers(tweets: DataFrame, listed: list[Row], searches: DataFrame) -> DataFrame:
    """Daily match counts of all searches for the listed patterns (by, query): search_key, year, month, day, count."""
    numbered = [Row(match_id=i, by=p.by, query=p.query) for i, p in enumerate(listed)]
    patterns = local_rows(tweets.sparkSession, [p.asDict() for p in numbered], "match_id int, by string, query string")
    searches = searches.join(F.broadcast(patterns), ["by", "query"]).select("search_key", "match_id", "start", "end")
    whole = F.expr(f"(start IS NULL OR day * {DAY_MICROS}L >= start) AND (end IS NULL OR (day + 1) * {DAY_MICROS}L <= end)")
    within = F.expr("aggregate(times, 0L, (s, t) -> s + IF((start IS NULL OR t.time >= start) AND (end IS NULL OR t.time <= end), t.n, 0L))")
    near = F.expr(f"(start IS NULL OR (day + 1) * {DAY_MICROS}L > start) AND (end IS NULL OR day * {DAY_MICROS}L <= end)")
    counted = count_matches(tweets, patterns, numbered, searches).join(searches, "match_id").where(near).select(
        "search_key", F.date_from_unix_date("day").alias("date"), F.when(whole, F.col("count")).otherwise(within).alias("count"))
    return counted.where("count > 0").select("search_key", *day_parts(), "count")


def answer_searches(tweets: DataFrame, searches: list[Row]) -> DataFrame:
    """Daily match counts of a short list of different searches (rows of ``SEARCH_ARGUMENTS``) over the same tweets."""
    patterns = [Row(by=by, query=query) for by, query in sorted({(s.by, s.query) for s in searches})]
    return _answers(tweets, patterns, local_rows(
        tweets.sparkSession, [s.asDict() for s in searches], "search_key string, by string, query string, start bigint, end bigint"))


def keyed_requests(validated: DataFrame) -> DataFrame:
    """The valid requests with the arguments of their search and its key."""
    return validated.where("valid").select("request_id", search_key().alias("search_key"), "by", "query",
                                           *[F.unix_micros(F.col(bound)).alias(bound) for bound in ("start", "end")])


def answer_blocks(keyed: DataFrame, tweets: DataFrame, at_once: int = PATTERNS_AT_ONCE) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The keyed requests in blocks, each with the daily match counts of its searches.

    A block has all searches for ``at_once`` different patterns, taken in
    order, so the tweets are read once per block however many ranges are
    asked for.  The driver and each plan hold the patterns of one block.
    ``keyed`` is read for each block, so it should be a written table.
    """
    place = F.struct("by", "query")
    after = F.lit(True)
    while block := keyed.where(after).select("by", "query").distinct().orderBy("by", "query").limit(at_once).collect():
        last = F.struct(F.lit(block[-1].by).alias("by"), F.lit(block[-1].query).alias("query"))
        asked = keyed.where(after & (place <= last))
        yield asked, _answers(tweets, block, asked.select(*SEARCH_ARGUMENTS).distinct())
        after = place > last
        if len(block) < at_once:
            break


def replay_requests(keyed: DataFrame, tweets: DataFrame, write: Callable[[DataFrame, int], None],
                    at_once: int = PATTERNS_AT_ONCE) -> None:
    """Answer each keyed request with its daily match counts: request_id, year, month, day, count.

    ``write`` gets the answers of each of the ``answer_blocks`` with its
    number.  Repeated polls share one evaluation of their search; its counts
    are joined back to the requests (Spark broadcasts them at run time when
    small and splits hot searches under adaptive skew handling).
    """
    for block_no, (asked, answers) in enumerate(answer_blocks(keyed, tweets, at_once)):
        write(asked.select("request_id", "search_key").join(answers, "search_key").select(*ANSWER_COLUMNS), block_no)
