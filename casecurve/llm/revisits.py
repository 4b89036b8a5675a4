"""Resolve the not-modified revisit records of a web archive to their original responses.

A crawler that receives "304 Not Modified" stores a revisit record with no payload. The payload is that of the latest
earlier full response for the same URL, provided that both records identify the same version of the resource.

Only identifiers and validators go through the as-of join. It runs over equal-sized range partitions by URL and time,
so a skewed URL with a third of all captures is spread over many tasks. Payloads are joined in once, afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecurve.llm.urls import canonical_url
from casecurve.llm.warc import (
    evaluate_once,
    get_header,
    parse_header_fields,
    get_header_timestamp,
    parse_records,
)
from casecurve.operators.joins import Lookup, skew_join
from casecurve.operators.ranking import assign_range_partitions
from casecurve.scratch import materialize

# Headers that apply to a single connection and are never forwarded (RFC 9110, section 7.6.1).
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "upgrade",
)

# Headers that describe the stored payload, so a 304 must not update them (RFC 9111, section 3.2).
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "trailer",
    "transfer-encoding",
)

# On equal timestamps a revisit sorts first, so that it can only match strictly earlier responses.
_TIMELINE_SORT_COLUMNS = ("captured_at", "is_response", "record_id", "key")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (``record``: the bytes of one WARC record).

    The columns are the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the ``original_id``
    and ``original_captured_at`` of the latest complete 200 response strictly before it; and the ``outcome``:

    - ``resolved``: the validators match. The row has the original's ``payload``, and its ``headers`` updated with
      the revisit's. ETag takes precedence over Last-Modified; if neither record has either, they count as a match.
    - ``mismatch``: a validator differs, or the revisit refers to a different original or payload. There is no
      fallback to older responses.
    - ``unverified``: the two records have no validator type in common.
    - ``no_original``: there is no earlier full response, or the revisit has no valid URL or timestamp.

    Ties between responses with the same timestamp go to the greatest record id. Duplicate revisits are preserved,
    and duplicate responses count once. Null, empty and malformed records, other record types and extra columns are
    ignored. Payloads are returned in full, including empty ones. Empty input returns no rows.
    """
    all_headers = F.concat_ws("", "warc_headers", "http_headers")
    parsed = parse_records(records).withColumn(
        "key", evaluate_once(F.unhex(F.sha2(all_headers, 256)))
    )
    timeline = materialize(_build_timeline(parsed))
    revisits = materialize(
        _join_latest_response(timeline)
        .withColumn(
            "outcome", _revalidation_outcome(F.col("version"), F.col("original"))
        )
        .selectExpr(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "original.record_id AS original_id",
            "original.captured_at AS original_captured_at",
            "outcome",
            "fresh_headers",
            "if(outcome = 'resolved', original.key, NULL) AS key",
        )
    )
    with_payloads = skew_join(
        revisits, _get_original_responses(parsed, timeline, revisits), ["key"]
    )
    headers = merge_headers(F.col("http_headers"), F.col("fresh_headers"))
    return with_payloads.select(
        *revisits.drop("fresh_headers", "key").columns,
        headers.alias("headers"),
        "payload",
    )


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Parse the ``stored`` raw headers and apply the permitted updates from a 304's ``fresh`` headers.

    A fresh field replaces all stored fields with the same name. Fields the 304 lists in ``Connection`` are not copied.
    """
    fresh = F.coalesce(fresh, F.lit(""))
    connection_options = F.split(
        F.lower(F.coalesce(get_header(fresh, "Connection"), F.lit(""))), r"\s*,\s*"
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )

    def drop_fields(fields: Column, names: Column) -> Column:
        return _bind_once(
            names,
            lambda bound_names: F.filter(
                fields, lambda f: ~F.array_contains(bound_names, F.lower(f["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        names_to_drop = F.concat(
            F.transform(updates, lambda f: F.lower(f["name"])),
            F.lit(list(HOP_BY_HOP_HEADERS)),
        )
        return F.concat(
            drop_fields(parse_header_fields(stored), names_to_drop), updates
        )

    return _bind_once(
        drop_fields(parse_header_fields(fresh), excluded_names), apply_updates
    )


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), fn)[0]


def _build_timeline(parsed: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, without payloads, with their validators in ``version``."""
    warc = F.col("warc_headers")
    http = F.col("http_headers")
    is_revisit = (F.col("warc_type") == "revisit") & get_header(
        warc, "WARC-Profile"
    ).contains("/server-not-modified")
    version = F.struct(
        F.coalesce(get_header(http, "ETag"), get_header(warc, "WARC-Etag")).alias(
            "entity_tag"
        ),
        get_header(http, "Last-Modified").alias("last_modified"),
        get_header(warc, "WARC-Payload-Digest").alias("payload_digest"),
        get_header(warc, "WARC-Refers-To").alias("refers_to"),
        get_header_timestamp(warc, "WARC-Refers-To-Date").alias("refers_to_time"),
    )
    return (
        parsed.withColumn(
            "is_response",
            evaluate_once(F.when(_is_full_response(), True).when(is_revisit, False)),
        )
        .dropna(subset="is_response")
        .select(
            "url",
            canonical_url(F.col("url")).alias("canonical_url"),
            *_TIMELINE_SORT_COLUMNS,
            version.alias("version"),
            F.when(~F.col("is_response"), http).alias("fresh_headers"),
            F.monotonically_increasing_id().alias("repeat"),
        )
    )


def _is_full_response() -> Column:
    return F.expr(
        "warc_type = 'response' AND status = 200 AND complete AND captured_at IS NOT NULL"
    )


def _join_latest_response(timeline: DataFrame) -> DataFrame:
    """As-of join each revisit to its ``original``, found in its own partition or carried over from earlier ones."""
    partitioned = assign_range_partitions(
        timeline, ["canonical_url", *_TIMELINE_SORT_COLUMNS, "repeat"]
    )
    response = F.when(
        F.col("is_response"),
        F.struct("canonical_url", *_TIMELINE_SORT_COLUMNS, "version"),
    )
    preceding_rows = (Window.unboundedPreceding, -1)

    # This unpartitioned window only sees one row per shuffle partition.
    prev_response = F.max("last").over(
        Window.orderBy("_piece").rowsBetween(*preceding_rows)
    )
    carryover = (
        partitioned.groupBy("_piece")
        .agg(F.max(response).alias("last"))
        .select("_piece", prev_response.alias("carried"))
    )

    window = (
        Window.partitionBy("_piece", "canonical_url")
        .orderBy(*_TIMELINE_SORT_COLUMNS)
        .rowsBetween(*preceding_rows)
    )
    latest = F.coalesce(F.last(response, ignorenulls=True).over(window), "carried")
    revisits = (
        partitioned.join(F.broadcast(carryover), "_piece")
        .withColumn("latest", latest)
        .filter("NOT is_response")
    )
    return revisits.withColumn(
        "original", F.expr("if(latest.canonical_url = canonical_url, latest, NULL)")
    )


def _revalidation_outcome(revisit_version: Column, original: Column) -> Column:
    """Return the outcome of validating a revisit's version against the ``original`` (RFC 9111, section 4.3.4)."""
    stored_version = original["version"]
    # A weak ETag also validates a strong one with the same value. A strong ETag validates only an identical one.
    etags_match = revisit_version["entity_tag"].isin(
        stored_version["entity_tag"],
        F.concat(F.lit("W/"), stored_version["entity_tag"]),
    )
    validators_match = F.coalesce(
        etags_match, revisit_version["last_modified"] == stored_version["last_modified"]
    )
    validators = [
        version[name]
        for version in (revisit_version, stored_version)
        for name in ("entity_tag", "last_modified")
    ]
    digests = [
        F.upper(version["payload_digest"])
        for version in (revisit_version, stored_version)
    ]
    reference_mismatch = (
        (revisit_version["refers_to"] != original["record_id"])
        | (revisit_version["refers_to_time"] != original["captured_at"])
        | (F.length(digests[0]) == F.length(digests[1])) & (digests[0] != digests[1])
    )
    return (
        F.when(original.isNull(), "no_original")
        .when(reference_mismatch | ~validators_match, "mismatch")
        .when(validators_match | F.coalesce(*validators).isNull(), "resolved")
        .otherwise("unverified")
    )


def _get_original_responses(
    parsed: DataFrame, timeline: DataFrame, revisits: DataFrame
) -> DataFrame:
    """Return deduplicated ``key``, ``http_headers`` and ``payload`` rows for at least the keys in ``revisits``."""
    responses = parsed.filter(_is_full_response()).select(
        "key", "http_headers", "payload"
    )
    required_keys = Lookup.measure(revisits.select("key").dropna())
    if required_keys.is_small:
        responses = required_keys.join(responses, ["key"], "semi")
    duplicate_keys = Lookup.store(
        timeline.filter("is_response")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    if not duplicate_keys.count:
        return responses
    deduplicated = duplicate_keys.join(responses, ["key"], "semi").dropDuplicates(
        ["key"]
    )
    return duplicate_keys.join(responses, ["key"], "anti").union(deduplicated)
