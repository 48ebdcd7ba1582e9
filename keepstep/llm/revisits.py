"""Reconstruct pages for captures where the server returned "304 Not Modified". Runs entirely in the JVM.

These revisit records have no payload. Each refers to the latest earlier full response for the same page, provided
their validators match, and updates that response's headers as an HTTP cache would (RFC 9111, 3.2 and 4.3.4). The
as-of join shuffles only a small index, and payloads are fetched afterwards for the matched responses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    split,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.functions.sizes import estimate_row_bytes
from keepstep.llm.arrays import let
from keepstep.llm.as_of import as_of_join
from keepstep.llm.corpus import saved
from keepstep.llm.warc import canonical_url, header, parse_record
from keepstep.operators.joins import broadcast_if_small, look_up

RESOLVED = "resolved"
UNVERIFIED = "unverified"
MISMATCH = "mismatch"
NO_RESPONSE = "no_response"

# Headers that a 304 must not update: those that describe the stored payload, and hop-by-hop headers.
_NON_UPDATABLE_HEADERS = [
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the updatable headers of a 304 into the stored headers, replacing all values for each header name."""
    connection_options = array_join(
        F.filter(incoming, lambda field: field["name"] == "connection")["value"], ","
    )
    excluded = concat(
        split(lower(connection_options), r"[\s,]+"), lit(_NON_UPDATABLE_HEADERS)
    )
    updatable = let(
        excluded,
        lambda names: F.filter(
            incoming, lambda field: ~array_contains(names, field["name"])
        ),
    )

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                stored, lambda field: ~array_contains(updates["name"], field["name"])
            ),
            updates,
        )

    return let(updatable, apply_updates)


def _validators_match(response: Column, revisit: Column) -> Column:
    """Return whether the strongest validator present in both records matches, or null if they share none."""
    stored_digest, digest = (
        lower(record["payload_digest"]) for record in (response, revisit)
    )
    same_algorithm = substring_index(stored_digest, ":", 1) == substring_index(
        digest, ":", 1
    )
    stored_etag, etag = (
        header(record["headers"], "etag") for record in (response, revisit)
    )
    # A weak ETag also validates a stored strong ETag with the same value, but not vice versa.
    same_etag = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    same_last_modified = header(response["headers"], "last-modified") == header(
        revisit["headers"], "last-modified"
    )
    return coalesce(
        when(same_algorithm, stored_digest == digest), same_etag, same_last_modified
    )


def _extract_captures(records: DataFrame) -> DataFrame:
    """Return full responses and not-modified revisits, with their canonical URL (`page`) and a time-ordered `key`."""
    parsed = records.select(inline(array(let(col("record"), parse_record))))
    is_full_response = expr("type = 'response' AND http_status = 200 AND is_complete")
    is_revisit = expr("type = 'revisit' AND contains(profile, '/server-not-modified')")
    content_hash = xxhash64(
        "type", "url", "payload_digest", "headers", "payload"
    ).alias("content")
    key = struct(unix_micros("captured_at").alias("time"), "record_id", content_hash)
    return parsed.filter(is_full_response | is_revisit).withColumns(
        {"page": canonical_url(col("url")), "key": key}
    )


def _match_revisits(captures: DataFrame) -> Checkpoint:
    """Match each `revisit` to the `key` of the latest earlier full response for its page.

    An unmatched revisit keeps its own key, which joins to no response. Using null instead would create a hot key.
    """
    is_revisit = col("type") == "revisit"
    revisit = when(
        is_revisit,
        struct("record_id", "url", "page", "captured_at", "payload_digest", "headers"),
    )
    with saved(
        captures.select("page", "key", "key.time", revisit.alias("revisit"))
    ) as index:
        has_join_keys = isnotnull("page") & isnotnull("time")
        response_key = when(isnull("revisit"), col("key"))
        matched = as_of_join(
            index.rows.filter(has_join_keys), "page", "time", response_key, "key"
        )
        all_captures = matched.unionByName(
            index.rows.filter(~has_join_keys), allowMissingColumns=True
        )
        revisits = all_captures.filter(isnotnull("revisit")).selectExpr(
            "coalesce(latest, key) AS key", "revisit"
        )
        return saved(
            revisits, key_bytes=F.sum(estimate_row_bytes([revisits.schema["key"]]))
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for each not-modified revisit in the binary column `record`. Other columns are ignored.

    The columns are the revisit's `record_id`, `url`, `canonical_url` and `captured_at`; the `response_id` and
    `response_captured_at` of the latest strictly earlier complete response with status 200; the merged `headers` and
    that response's `payload`; and the `outcome`:

    - `resolved`: the strongest shared validator matches (payload digest, then ETag, then Last-Modified).
    - `unverified`: the records share no validator, so the match is based only on URL and timestamp.
    - `mismatch`: the page changed in a capture missing from the archive. Headers and payload are null.
    - `no_response`: no such response exists, or the revisit has no URL or timestamp. Headers and payload are null.

    Null and malformed records are skipped, and empty input gives empty output. Timestamp ties between responses are
    broken by the greatest record id. Responses are deduplicated, while each duplicate revisit produces its own row.
    Payloads may be empty or of any length, and are returned as sent, without decompression.
    """
    captures = _extract_captures(records)
    revisits = _match_revisits(captures)
    referenced_keys = broadcast_if_small(
        revisits.rows.select("key").distinct(), revisits.measures["key_bytes"]
    )
    response_struct = struct(
        "record_id", "captured_at", "payload_digest", "headers", "payload"
    ).alias("response")
    # Use exactly the same join key type on both sides so that deduplication and the join share one shuffle.
    all_responses = captures.filter("type = 'response'").select(
        col("key").cast(revisits.rows.schema["key"].dataType), response_struct
    )
    responses = all_responses.join(referenced_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    joined = look_up(revisits.rows, responses, ["key"], ["revisit"], "left")
    revisit = col("revisit")
    response = col("response")
    is_match = _validators_match(response, revisit)
    outcome = (
        when(response.isNull(), NO_RESPONSE)
        .when(is_match, RESOLVED)
        .when(~is_match, MISMATCH)
        .otherwise(UNVERIFIED)
    )
    is_usable = col("outcome").isin(RESOLVED, UNVERIFIED)
    return joined.withColumn("outcome", outcome).select(
        "revisit.record_id",
        "revisit.url",
        revisit["page"].alias("canonical_url"),
        "revisit.captured_at",
        "outcome",
        response["record_id"].alias("response_id"),
        response["captured_at"].alias("response_captured_at"),
        when(is_usable, merge_headers(response["headers"], revisit["headers"])).alias(
            "headers"
        ),
        when(is_usable, response["payload"]).alias("payload"),
    )
