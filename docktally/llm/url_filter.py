"""Filter web captures with a point-in-time join against the blocklists and allowlists at fetch time.

Each list is a change log with columns ``pattern``, ``category``, ``action`` (``block``, ``allow`` or
``remove``), ``effective_at`` and ``expires_at``. A pattern is a host, which also matches its subdomains,
and an optional path, which also matches its subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktally.llm.corpus import deduplicate_by_key
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import stage

# In ascending priority, to break ties between entries with the same pattern, category and effective time.
ACTIONS = ("remove", "allow", "block")

# The crawl's time range is split into this many buckets, which are part of the join key. A capture then
# joins only to intervals that overlap its bucket, and a skewed host is spread across this many tasks.
PERIODS = 16

# Matches scheme, user, host, port and path. Only the host (possibly an IPv6 address) and path are captured.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#]*)?"
)
_RULE_COLUMNS = ("pattern", "category", "action", "valid_from", "valid_to")


def _extract_host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(url_col: str) -> Column:
    path = F.btrim(F.regexp_extract(url_col, _URL_PATTERN, 2), F.lit(" \t\r\n"))
    return F.array_remove(F.split(F.coalesce(F.try_url_decode(path), path), "/"), "")


def _key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to rules valid over [``valid_from``, ``valid_to``), where null is unbounded.

    An entry is valid until it expires or the next entry for its pattern and category takes effect.
    Patterns are compared ignoring scheme, port, a leading ``*.`` and host case. A null ``effective_at``
    means no lower bound. Duplicates and entries without a host or a known action are dropped.
    """
    labels = F.array_remove(_extract_host_labels("pattern"), "*")
    segments = _extract_path_segments("pattern")
    parsed = entries.select(
        _key(labels, segments).alias("pattern"),
        F.size(labels).alias("n_labels"),
        F.size(segments).alias("n_steps"),
        "category",
        "action",
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
    )
    valid_entries = parsed.filter(
        (F.col("n_labels") > 0) & F.col("action").isin(*ACTIONS)
    ).distinct()
    action_priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    history_window = Window.partitionBy("pattern", "category").orderBy(
        F.asc_nulls_first("valid_from"), action_priority, F.asc_nulls_last("expires_at")
    )
    return (
        valid_entries.withColumn(
            "successor", F.lead(F.struct("valid_from")).over(history_window)
        )
        .filter("successor IS NULL OR NOT successor.valid_from <=> valid_from")
        .withColumn("valid_to", F.least("successor.valid_from", "expires_at"))
        .filter("action != 'remove' AND (valid_from < valid_to) IS NOT FALSE")
        .drop("successor", "expires_at")
    )


def _generate_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Generate every ``pattern`` that would match each capture, up to the longest rule host and path."""
    pattern = _key(
        F.expr("slice(labels, -suffix, suffix)"), F.expr("slice(steps, 1, prefix)")
    )
    return (
        captures.withColumns(
            {
                "labels": _extract_host_labels("url"),
                "steps": _extract_path_segments("url"),
            }
        )
        .filter("size(labels) > 0")
        .withColumn(
            "suffix", F.expr(f"explode(sequence(1, least(size(labels), {max_labels})))")
        )
        .withColumn(
            "prefix",
            F.expr(f"explode(sequence(0, least(size(steps), {max_segments})))"),
        )
        .select("page_id", "at", pattern.alias("pattern"))
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture (``page_id``, ``url``, ``fetched_at``) with a ``kept`` flag and the deciding rule.

    Among rules active at fetch time, the longest host takes precedence, then the longest path, then block
    over allow. If no rule matches or the URL has no host, the capture is kept and ``pattern``, ``category``,
    ``action``, ``valid_from`` and ``valid_to`` are null. A capture with a null ``fetched_at`` matches only
    open-ended rules. Captures are deduplicated by ``page_id``, keeping the greatest URL, and rows with a
    null ``page_id`` are dropped.
    """
    captures = deduplicate_by_key(
        captures.select("page_id", "url", "fetched_at"), "page_id", "url"
    )
    rules = stage(build_validity_intervals(entries), "url-rules")
    max_lengths = rules.selectExpr(
        "coalesce(max(n_labels), 1)", "coalesce(max(n_steps), 0)"
    ).first()
    timestamped = captures.withColumn("at", F.col("fetched_at").cast("timestamp"))
    min_ts, max_ts = (
        ts or 0
        for ts in timestamped.selectExpr(
            "unix_seconds(min(at))", "unix_seconds(max(at))"
        ).first()
    )

    def time_bucket(time_col: str, if_null: int) -> Column:
        bucket = F.floor(
            (F.unix_seconds(time_col) - min_ts) * PERIODS / (max_ts - min_ts + 1)
        )
        return F.least(
            F.greatest(F.coalesce(bucket, F.lit(if_null)), F.lit(0)), F.lit(PERIODS - 1)
        )

    active_buckets = F.sequence(
        time_bucket("valid_from", 0), time_bucket("valid_to", PERIODS)
    )
    # Force a sort-merge join: Spark would choose a broadcast based on the rules' size before the explode.
    bucketed_rules = rules.withColumn("period", F.explode(active_buckets)).hint("merge")
    # Filter before the shuffle: most patterns, including the skewed top-level domains, have no rule.
    candidates = BitmapKeyFilter(rules, "pattern").likely(
        _generate_candidate_patterns(timestamped, *max_lengths)
    )
    active_matches = (
        candidates.withColumn("period", time_bucket("at", PERIODS))
        .join(bucketed_rules, ["pattern", "period"])
        .filter(
            "(valid_from <= at) IS NOT FALSE AND (valid_to IS NULL OR at < valid_to)"
        )
    )
    precedence = F.struct(
        -F.col("n_labels"),
        -F.col("n_steps"),
        F.col("action") != "block",
        *_RULE_COLUMNS,
    )
    best_matches = active_matches.groupBy("page_id").agg(
        F.min(precedence).alias("rule")
    )
    is_allowed = ~F.col("rule.action").eqNullSafe("block")
    return captures.join(best_matches, "page_id", "left").select(
        *captures.columns,
        is_allowed.alias("kept"),
        *(f"rule.{name}" for name in _RULE_COLUMNS),
    )
