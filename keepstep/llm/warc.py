"""Column expressions for parsing web archive (WARC, ISO 28500) records and the HTTP messages in them.

Casts between binary and string preserve every byte, so a record can be searched as text whatever its payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    col,
    concat,
    concat_ws,
    get,
    instr,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from keepstep.llm.arrays import let

_HEADER_SEPARATOR = "\r\n\r\n"
_WARC_VERSION_PREFIX = "WARC/1."

# Query parameters that track a campaign or click and never identify the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_URL_PATTERN = r"(?s)^\s*+(?:([A-Za-z][A-Za-z0-9+.-]*+)://)?(?:[^/?#@]*+@)?([^/?#\s]*+)([^?#]*+)\??([^#]*+)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a `record` column. Files are streamed, so they can be any size.

    Files are split at the blank line before each version line. A payload that is itself a web archive is also split;
    its record is then shorter than its Content-Length, and `parse_record` marks it incomplete.
    """
    raw_records = spark.read.text(
        path, lineSep=_HEADER_SEPARATOR + _WARC_VERSION_PREFIX
    )
    missing_prefix = when(col("value").startswith(_WARC_VERSION_PREFIX), "").otherwise(
        _WARC_VERSION_PREFIX
    )
    return raw_records.select(
        concat(missing_prefix, "value").cast("binary").alias("record")
    )


def _extract_header(message: Column) -> Column:
    return substring_index(message.cast("string"), _HEADER_SEPARATOR, 1)


def _extract_body(message: Column, header_text: Column) -> Column:
    return substr(message, octet_length(header_text) + len(_HEADER_SEPARATOR) + 1)


def _parse_header_fields(header_text: Column) -> Column:
    """Parse header lines, in order, into structs of lowercase `name` and `value`. Folded lines are joined."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(name).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    unfolded = regexp_replace(header_text, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]++:[^\r\n]*+)"), 1), parse_field
    )


def header(fields: Column, name: str) -> Column:
    """Return the first value of the header with the given lowercase name, or null."""
    return get(fields["value"], array_position(fields["name"], name).cast("int") - 1)


def parse_record(record: Column) -> Column:
    """Parse a binary WARC record into a struct. Missing or malformed fields are null.

    The fields are `type`, `record_id`, `url`, `captured_at`, `profile` and `payload_digest` from the WARC header;
    an `is_complete` flag; and the `http_status`, `headers` and `payload` of the HTTP response.
    """

    def build_struct(
        warc_headers: Column, block: Column, http_header_text: Column
    ) -> Column:
        fields = {
            "type": lower(header(warc_headers, "warc-type")),
            "record_id": header(warc_headers, "warc-record-id"),
            "url": btrim(header(warc_headers, "warc-target-uri"), lit("<>")),
            "captured_at": header(warc_headers, "warc-date").try_cast("timestamp"),
            "profile": header(warc_headers, "warc-profile"),
            "payload_digest": header(warc_headers, "warc-payload-digest"),
            "is_complete": (length(block) == get_content_length(warc_headers))
            & header(warc_headers, "warc-truncated").isNull(),
            "http_status": regexp_extract(
                http_header_text, r"^HTTP/[0-9.]+ +([0-9]{3})\b", 1
            ).try_cast("int"),
            "headers": _parse_header_fields(http_header_text),
            "payload": _extract_body(block, http_header_text),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def get_content_length(warc_headers: Column) -> Column:
        return header(warc_headers, "content-length").try_cast("int")

    def parse_content_block(warc_headers: Column) -> Column:
        block = left(
            _extract_body(record, _extract_header(record)),
            get_content_length(warc_headers),
        )
        return let(
            block,
            lambda content: let(
                _extract_header(content),
                lambda http_header_text: build_struct(
                    warc_headers, content, http_header_text
                ),
            ),
        )

    return let(_parse_header_fields(_extract_header(record)), parse_content_block)


def canonical_url(url: Column) -> Column:
    """Normalize URLs that archives treat as the same page to one form. Returns null if there is no host.

    Removes the HTTP(S) scheme, user info, `www.`, default port, trailing slash, tracking parameters and fragment.
    Lowercases the host and sorts the remaining query parameters.
    """
    scheme, authority, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = lower(concat(scheme, lit("://"), authority))
    without_port = regexp_replace(origin, r"^(?:(http:.*):80|(https:.*):443)$", "$1$2")
    host = regexp_replace(without_port, r"^(https?)?://(www\.)?", "")
    filtered_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical_query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(
        authority != "",
        concat_ws("?", concat(host, rtrim(path, lit("/ "))), canonical_query),
    )
