"""Classify web captures against the blocklists and allowlists in effect at fetch time.

A list is an event log of (list_name, pattern, action, effective_at, expires_at). `block` and `allow` add a pattern
to the list, and `remove` deletes it. A pattern is a host, which also matches its subdomains, optionally followed
by whole path segments, as in `example.org/forum`.

Events are converted to validity intervals, and each capture is exploded into its candidate patterns. The as-of
join between them runs as an equi-join. Each interval is bucketed into the one or two cells it overlaps on a time
grid sized to its duration, and a capture probes one cell in each grid its pattern uses. An entry's intervals don't
overlap, so each cell holds only a few of them and the cost is O(captures + intervals), not their product. No step
requires partitioning by host, so a hot host is spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.times import epoch_millis
from starwake.operators.history import History
from starwake.runtime.scratch import stage

# In ascending priority, which breaks ties between an entry's events with the same timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("verdict", "list_name", "pattern", "valid_from", "valid_to")

_ENTRY_KEY = ["pattern", "list_name"]
_VISIT_KEY = ["address", "fetched_at"]
# Cell width grows 8x per grid level. Open-ended intervals are bucketed with _NEVER_MS as a sentinel end time.
_GRID_STEP_BITS, _NEVER_MS = 3, 2**58
# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?(\[[0-9a-f:.]+\]|[^\s/?#:@]+)(?::\d*)?(/[^?#]*|)(?:[?#]|$)"
# A percent-encoded unreserved character (RFC 3986): a letter, a digit or one of - . _ ~
_UNRESERVED = "%(?:[46][1-9a-f]|[57][0-9a]|3[0-9]|2d|2e|5f|7e)"
# A percent-encoded non-ASCII character in well-formed UTF-8 (RFC 3629).
_UTF8_CONTINUATION = "%[89ab][0-9a-f]"
_NON_ASCII = (
    "(?!%c[01]|%e0%[89]|%ed%[ab]|%f0%8|%f4%[9ab])"
    f"(?:%[cd][0-9a-f]{_UTF8_CONTINUATION}|%e[0-9a-f]{_UTF8_CONTINUATION * 2}|%f[0-4]{_UTF8_CONTINUATION * 3})"
)
# Group 1 captures everything up to the next percent sign that is not part of either kind of escape.
_UP_TO_LITERAL_PERCENT = rf"\G((?:[^%]++|{_UNRESERVED}|{_NON_ASCII})*+)%"
# java.net.IDN.ALLOW_UNASSIGNED: accept code points newer than its Unicode tables.
_ALLOW_UNASSIGNED = 1


def build_validity_intervals(events: DataFrame) -> DataFrame:
    """Return (pattern, list_name, action, valid_from, valid_to) for each `block` or `allow` event.

    `valid_from` is inclusive. `valid_to` is exclusive, and is the earlier of the entry's next event and `expires_at`,
    or null if open-ended. Events without a list name, a valid pattern, a known action or a timestamp are ignored.
    Timestamp ties within an entry are broken by action (`block` > `allow` > `remove`), then by latest expiry.
    """
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    tiebreaker = F.struct(
        "strength", F.isnull("expires_at").alias("is_lasting"), "expires_at"
    )
    deduplicated = stage(
        events.select(
            normalize_url(F.regexp_replace("pattern", r"^\s*\*?\.", "")).alias(
                "pattern"
            ),
            "list_name",
            F.col("effective_at").alias("valid_from"),
            priority.cast("int").alias("strength"),
            "expires_at",
        )
        .where("strength > 0")
        .dropna(subset=[*_ENTRY_KEY, "valid_from"])
        .groupBy(*_ENTRY_KEY, "valid_from")
        .agg(F.max(tiebreaker).alias("claim"))
    )
    return (
        History.of(deduplicated, _ENTRY_KEY, ["valid_from"])
        .following("next", "valid_from")
        .rows.select(
            *_ENTRY_KEY,
            F.element_at(F.lit(list(ACTIONS)), F.col("claim.strength")).alias("action"),
            "valid_from",
            F.least("next.valid_from", "claim.expires_at").alias("valid_to"),
        )
        .where("action != 'remove' and (valid_to is null or valid_from < valid_to)")
    )


def classify_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Add `verdict` and the matching list, pattern and validity interval to each (url, fetched_at) row.

    Among the matching entries active at fetch time, the one with the longest host, then the longest path, determines
    `blocked` or `allowed`. Ties prefer `block`, then the first list by name. With no match the verdict is `unlisted`.
    It is `bad_url` if no host can be parsed, and otherwise `undated` if the fetch time is null.
    Returns exactly one row per input row, including duplicates.
    """
    intervals = stage(build_validity_intervals(events))
    # Hold the normalised URL in `verdict` and the match in `list_name` to avoid colliding with other input columns.
    normalized = captures.drop("list_name").withColumn(
        "verdict", normalize_url(F.col("url"))
    )
    join_keys = [F.col("verdict"), F.col("fetched_at")]
    match_col = F.col("list_name")
    active_entries = _join_active_entries(
        normalized.select(join_keys).toDF(*_VISIT_KEY).dropna(), intervals
    )

    host_length = F.length(F.substring_index("pattern", "/", 1))
    precedence = F.struct(
        -host_length, -F.length("pattern"), F.col("action") != "block", "list_name"
    )
    best_entry = F.min_by(F.struct("action", *VERDICT_COLUMNS[1:]), precedence)
    best_matches = active_entries.groupBy(*_VISIT_KEY).agg(
        F.struct(*_VISIT_KEY, best_entry.alias("entry")).alias("list_name")
    )
    best_matches = stage(best_matches.select(match_col))

    verdict = (
        F.when(join_keys[0].isNull(), "bad_url")
        .when(join_keys[1].isNull(), "undated")
        .otherwise(
            F.coalesce(
                F.concat(match_col["entry"]["action"], F.lit("ed")), F.lit("unlisted")
            )
        )
    )
    joined = normalized.join(
        best_matches,
        [key == match_col[name] for key, name in zip(join_keys, _VISIT_KEY)],
        "left",
    )
    return joined.withColumns(
        {
            "verdict": verdict,
            **{name: match_col["entry"][name] for name in VERDICT_COLUMNS[1:]},
        }
    )


def normalize_url(url: Column) -> Column:
    """Normalise a URL to lowercase `host/path`, or null if it has no host.

    Drops the scheme, userinfo, port, query, fragment and empty segments. To stop equivalent URLs from bypassing a
    list, parsing follows browser rules: backslashes become slashes, tabs and line breaks are removed, percent-encoded
    letters are decoded, `.` and `..` are resolved, and internationalised hosts are converted to Punycode (`xn--`).
    Spark rejects that last step in a join condition, so select the result as a column before joining.
    """
    cleaned = F.lower(F.trim(F.translate(url, "\\\t\r\n", "/")))
    host, path = (
        _percent_decode(F.regexp_extract(cleaned, _URL_PATTERN, group))
        for group in (1, 2)
    )
    path = F.regexp_replace(path, r"/\.?(?=/|$)", "")
    path = F.when(path.contains("/.."), _remove_dot_segments(path)).otherwise(path)
    return F.concat(F.nullif(F.btrim(_idna_encode(host), F.lit(".")), F.lit("")), path)


def _percent_decode(text: Column) -> Column:
    escaped = F.replace(
        F.regexp_replace(text, _UP_TO_LITERAL_PERCENT, "$1%25"),
        F.lit("+"),
        F.lit("%2b"),
    )
    return F.lower(F.url_decode(escaped))


def _idna_encode(host: Column) -> Column:
    """IDNA-encode a host (RFC 3490). Invalid hosts, such as those with an overlong label, are left unchanged."""
    ascii_host = F.try_reflect(
        F.lit("java.net.IDN"), F.lit("toASCII"), host, F.lit(_ALLOW_UNASSIGNED)
    )
    return F.coalesce(F.when(host.rlike(r"\P{ASCII}"), ascii_host), host)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve each `..` by removing the preceding path segment, if any."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    return F.aggregate(F.array_remove(F.split(path, "/"), ""), F.lit(""), apply_segment)


def _join_active_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to every interval that matches its address and contains its fetch time."""
    time_type = dict(visits.dtypes)["fetched_at"]

    def to_millis(col_name: str) -> Column:
        timestamp = F.col(col_name).cast(time_type)
        return (
            F.unix_millis(timestamp)
            if time_type == "timestamp"
            else epoch_millis(timestamp)
        )

    def to_cell(millis: Column) -> Column:
        return F.call_function("shiftright", millis, F.col("grid"))

    start_ms = to_millis("valid_from")
    end_ms = F.coalesce(to_millis("valid_to"), F.lit(_NEVER_MS))
    grid_bits = (
        F.ceil(F.length(F.bin(end_ms - start_ms)) / _GRID_STEP_BITS).cast("int")
        * _GRID_STEP_BITS
    )
    bucketed = intervals.withColumn("grid", grid_bits).withColumn(
        "cell", F.explode(F.sequence(to_cell(start_ms), to_cell(end_ms)))
    )
    pattern_grids = stage(bucketed.select("pattern", "grid").distinct())
    fetched_at = F.col("fetched_at")
    return (
        _explode_candidate_patterns(visits, intervals)
        .join(pattern_grids, "pattern")
        .withColumn("cell", to_cell(to_millis("fetched_at")))
        .join(bucketed, ["pattern", "grid", "cell"])
        .where(
            (F.col("valid_from") <= fetched_at)
            & (F.isnull("valid_to") | (fetched_at < F.col("valid_to")))
        )
    )


def _explode_candidate_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each address into one row per (host suffix, path prefix), up to the maximum listed pattern depth."""

    def split_labels(col_name: str) -> Column:
        return F.split(F.substring_index(col_name, "/", 1), r"\.")

    def split_segments(col_name: str) -> Column:
        return F.split(col_name, "/")

    def explode_range(count: Column, limit: int | None) -> Column:
        return F.explode(F.sequence(F.lit(1), F.least(count, F.lit(limit or 1))))

    max_depth_exprs = (
        F.max(F.size(split_fn("pattern")))
        for split_fn in (split_labels, split_segments)
    )
    max_labels, max_segments = intervals.agg(*max_depth_exprs).first()
    return (
        visits.withColumn("host", F.substring_index("address", "/", 1))
        .withColumn("labels", explode_range(F.size(split_labels("host")), max_labels))
        .withColumn(
            "segments", explode_range(F.size(split_segments("address")), max_segments)
        )
        .selectExpr(
            *_VISIT_KEY,
            "concat(substring_index(host, '.', -labels),"
            " substring(substring_index(address, '/', segments), length(host) + 1)) as pattern",
        )
    )
