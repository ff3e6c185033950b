"""Resolve not-modified revisit records in a web archive into full responses.

A crawler that receives "304 Not Modified" stores a WARC revisit record without a payload. The
payload comes from the latest prior full response for the same URL, provided their validators match,
and the stored headers are updated with those of the 304 (RFC 9111, sections 3.2 and 4.3.4).

Implemented entirely in Spark SQL. Payloads are excluded from the as-of join and shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tasks import materialise_and_clean_shuffle

# Headers of a 304 that never update a stored response: hop-by-hop headers, and those that
# describe the bytes of the stored payload.
UNMERGED_HEADERS = (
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
    "content-encoding",
    "content-length",
    "content-range",
)

# Tracking query parameters, which don't affect the page that is served.
_TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"

# Captures the scheme (unless HTTP or HTTPS), host, path and query.
_URL = (
    r"(?is)^(?:https?://|([a-z][a-z0-9+.-]*://))?+(?:[^/?#@]*+@)?(?:www\.)?"
    r"([^/?#]*?)\.?(?::(?:80|443)?)?(?=[/?#]|$)([^?#]*)\??([^#]*).*"
)
_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each binary WARC `record` into the columns that `resolve_revisits` expects.

    Missing or malformed fields are null, as are all fields of a null record. Other input columns
    are dropped.
    """

    def extract_field(name: str) -> Column:
        pattern = F.lit(rf"\n(?i:{name}):[ \t]*<?([^\r\n>]*[^\s>])")
        return F.get(F.regexp_extract_all("head", pattern, 1), 0)

    head, body = _split_head_and_body(F.col("record"))
    content_length = F.coalesce(
        extract_field("Content-Length").try_cast("int"), F.length("rest")
    )
    warc_parts = raw_df.select(head.alias("head"), body.alias("rest"))
    http_head, payload = _split_head_and_body(F.col("block"))
    http_parts = _select_without_inlining(
        warc_parts.withColumn("block", F.substring("rest", F.lit(1), content_length)),
        F.col("head"),
        http_head.alias("http_head"),
        payload.alias("payload"),
        F.lower(extract_field("WARC-Type")).alias("warc_type"),
    )
    names, values = (
        F.regexp_extract_all(
            "http_head", F.lit(r"\r\n([^\s:]+):[ \t]*([^\r\n]*[^\s]|)"), group
        )
        for group in (1, 2)
    )
    return http_parts.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        "warc_type",
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Truncated|WARC-Segment-Number")
        .isNotNull()
        .alias("is_partial"),
        F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.arrays_zip(names.alias("name"), values.alias("value")).alias("headers"),
        "payload",
    )


def canonical_url(url: Column) -> Column:
    """Normalise a URL into a web archive lookup key, or return null if it has no host.

    Strips `http://` or `https://`, user info, a leading `www.`, default ports, trailing slashes,
    the fragment and tracking parameters. Lowercases the host and sorts the query parameters.
    """

    def build_url(parts: Column) -> Column:
        host, path, query = (F.get(parts, i) for i in range(3))
        params = F.filter(
            F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
        )
        query = F.rtrim(
            F.concat(F.lit("?"), F.array_join(F.sort_array(params), "&")), F.lit("?")
        )
        return F.when(
            host != "", F.concat(F.lower(host), F.rtrim(path, F.lit("/")), query)
        )

    return _bind_once(
        build_url, F.split(F.regexp_replace(F.trim(url), _URL, "$1$2#$3#$4"), "#")
    )


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Return one row per not-modified revisit in `records`, with its `outcome`:

    - `resolved`: `payload` comes from the response, and `headers` are merged from both;
    - `validator_mismatch`: the 304 validates a different version from the stored one;
    - `no_earlier_response`: no prior response exists, or the revisit has no URL or date.

    Unresolved rows keep their own headers and have a null payload. `response_id` and
    `response_date` identify the latest complete 200 response strictly before the revisit, with
    ties broken by the greatest ID. Duplicate revisits are preserved, responses are deduplicated,
    and other records and columns are ignored.

    `slice_seconds` limits how much of a URL's history one task handles, without changing results.
    """
    is_response = (F.col("warc_type") == "response") & (F.col("status") == 200)
    is_response &= ~F.coalesce("is_partial", F.lit(False))
    is_revisit = F.col("warc_type") == "revisit"
    is_revisit &= (F.col("status") == 304) | F.col("profile").endswith(
        "/server-not-modified"
    )
    version = F.xxhash64("target_uri", "warc_date", "headers", "payload").alias(
        "version"
    )
    response_key = F.struct(
        F.coalesce("record_id", F.lit("")).alias("record_id"), version
    )

    index = records.where(is_response | is_revisit).select(
        "record_id",
        "target_uri",
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        F.coalesce("headers", F.array()).alias("headers"),
        F.when(is_response, response_key).alias("identity"),
    )
    index = materialise_and_clean_shuffle(index, "warc-index")
    prior_responses = _latest_prior_responses(
        index.dropna(subset=["url", "warc_date"]), slice_seconds
    )
    revisits = index.where(F.col("identity").isNull()).join(
        prior_responses, ["url", "warc_date"], "left"
    )

    revisit_headers = F.col("headers")
    response_headers = F.col("response.headers")
    outcome = (
        F.when(F.col("response").isNull(), "no_earlier_response")
        .when(_validators_match(revisit_headers, response_headers), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    classified = revisits.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        "outcome",
        F.col("response.identity.record_id").alias("response_id"),
        F.col("response.warc_date").alias("response_date"),
        F.when(is_resolved, _merge_headers(response_headers, revisit_headers))
        .otherwise(revisit_headers)
        .alias("headers"),
        F.when(is_resolved, F.col("response.identity")).alias("identity"),
    )
    payloads = records.where(is_response).select(
        response_key.alias("identity"), "payload"
    )
    return _with_payloads(classified, payloads, index)


def _split_head_and_body(message: Column) -> tuple[Column, Column]:
    """Split a message at the first blank line into unfolded header text and body bytes."""
    head = F.substring_index(message.cast("string"), _BLANK_LINE, 1)
    body = F.substr(message.cast("binary"), F.octet_length(head) + len(_BLANK_LINE) + 1)
    return F.regexp_replace(head, r"\r\n[ \t]+", " "), body


def _latest_prior_responses(index: DataFrame, slice_seconds: int) -> DataFrame:
    """Return the latest prior `response` for each `url` and `warc_date` in `index`.

    Records with the same URL and timestamp are pre-aggregated before the shuffle. Each URL's
    history is partitioned into time slices, and the last response is carried forward from earlier
    slices, so no single task holds the full history of a hot URL.
    """
    response = F.when(
        F.col("identity").isNotNull(), F.struct("warc_date", "identity", "headers")
    )
    timeline = index.groupBy("url", "warc_date").agg(F.max(response).alias("latest"))
    timeline = timeline.withColumn(
        "slice", F.floor(F.unix_seconds("warc_date") / slice_seconds)
    )

    def get_previous(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("latest", ignorenulls=True).over(preceding_rows)

    slices = timeline.groupBy("url", "slice").agg(F.max("latest").alias("latest"))
    carryover = slices.select(
        "url", "slice", get_previous("slice", "url").alias("opening")
    )
    prior_response = F.coalesce(
        get_previous("warc_date", "url", "slice"), "opening"
    ).alias("response")
    return timeline.join(carryover, ["url", "slice"]).select(
        "url", "warc_date", prior_response
    )


def _with_payloads(
    revisits: DataFrame, payloads: DataFrame, index: DataFrame
) -> DataFrame:
    """Replace `identity` with the response payload, using a join that Spark can split on skew.

    Only responses with known duplicates are aggregated. Unresolved revisits get synthetic join
    keys that match nothing, which avoids skew on null keys.
    """
    key_counts = index.dropna(subset=["identity"]).groupBy("identity").count()
    duplicate_keys = materialise_and_clean_shuffle(
        key_counts.where(F.col("count") > 1).select("identity"), "repeated"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = payloads.join(duplicate_keys, "identity", "semi").distinct()
        payloads = payloads.join(duplicate_keys, "identity", "anti").unionByName(
            deduplicated
        )
    synthetic_key = F.struct(
        F.lit(None).cast("string").alias("record_id"),
        F.xxhash64("record_id", "target_uri", "warc_date").alias("version"),
    )
    salted = revisits.withColumn("identity", F.coalesce("identity", synthetic_key))
    return salted.join(payloads, "identity", "left").drop("identity")


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _validators_match(revisit: Column, response: Column) -> Column:
    """Check that the ETags match, falling back to Last-Modified if the revisit has no ETag.

    A strong ETag must match exactly; a weak one may differ by its `W/` prefix. Many servers send
    a 304 without any validator, which is treated as a match since nothing conflicts.
    """
    etag, stored_etag = (
        F.get(_header_values(headers, "etag"), 0) for headers in (revisit, response)
    )
    date, stored_date = (
        F.get(_header_values(headers, "last-modified"), 0)
        for headers in (revisit, response)
    )
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    return F.when(etag.isNotNull(), etags_match).otherwise(
        date.isNull() | (date == stored_date)
    )


def _merge_headers(response: Column, revisit: Column) -> Column:
    """Return the response headers that aren't overridden, followed by the revisit's updates."""
    hop_by_hop = F.split(
        F.lower(F.array_join(_header_values(revisit, "connection"), ",")), r"\s*,\s*"
    )
    excluded = F.concat(F.lit(list(UNMERGED_HEADERS)), hop_by_hop)
    updates = F.filter(
        revisit, lambda header: ~F.array_contains(excluded, F.lower(header["name"]))
    )

    def merge(overrides: Column) -> Column:
        def is_overridden(old: Column) -> Column:
            return F.exists(
                overrides, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(F.filter(response, lambda old: ~is_overridden(old)), overrides)

    return _bind_once(merge, updates)


def _bind_once(fn: Callable[[Column], Column], value: Column) -> Column:
    """Return `fn(value)`, evaluating `value` only once however often `fn` references it."""
    return F.transform(F.array(value), fn)[0]


def _select_without_inlining(df: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` through a generator so that downstream filters don't re-evaluate them."""
    return df.select(F.inline(F.array(F.struct(*columns))))
