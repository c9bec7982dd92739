"""Convert pages to WARC records and reassemble records into complete HTTP transactions.

A crawler stores the request, response and metadata of one fetch as separate records, often in different
archives, and links them with WARC-Concurrent-To. The direction of these links varies between crawlers.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.warc_files import conform_to_record_schema
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_COLUMNS = {"request": "requests", "metadata": "metadata"}

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Below this size, a revisit record would be larger than the payload it replaces.
MIN_REVISIT_BYTES = 100


def record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID, so record ids are stable across task retries and repeated exports."""
    digest = F.sha2(F.to_json(F.array([part.cast("string") for part in parts])), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per row of `pages` (page_id, url, html), with the UTF-8 html as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes the response, and
    the others become revisits with no payload. Null html gives an empty payload, a null url or id is omitted from the
    record, and null ids sort last. Duplicate rows produce duplicate records; other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    hashed = hashed.withColumn(
        "record_id", record_id(F.col("page_id"), F.col("url"), F.col("digest"))
    )

    original_id = F.min(
        F.struct(F.isnull("page_id").alias("last"), "page_id", "record_id")
    )["record_id"]
    by_digest = hashed.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        original_id.alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    with_original = join_dimension(
        hashed, materialize(duplicates.drop("copies")), "digest", "left"
    )

    is_revisit = F.col("original") != F.col("record_id")
    headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records = with_original.select(
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(http_head, F.octet_length("payload")).alias("http_head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    return conform_to_record_schema(records)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with the `payload` of its original record, and that record's headers as `original_headers`.

    Both are null if the original is not in `records`. The payload column may have any type, such as a digest.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    lookup = non_revisits.selectExpr(
        "record_id AS refers_to", "payload", "headers AS original_headers"
    )
    originals = join_dimension(
        lookup, revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    resolved = join_dimension(
        revisits.drop("payload", "original_headers"), originals, "refers_to", "left"
    )
    return non_revisits.drop("original_headers").unionByName(
        resolved, allowMissingColumns=True
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each `record_id` to a `capture_id`, following links in either direction for up to two hops."""
    directed_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "record_id"))
    captures = (
        records.filter(F.col("record_type").isin(*CAPTURE_TYPES))
        .selectExpr("record_id AS other")
        .distinct()
    )
    direct = materialize(
        join_dimension(links, captures, "other")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    unmatched = (
        join_dimension(links, direct, "record_id", "left")
        .filter("capture_id IS NULL")
        .drop("capture_id")
    )
    indirect = join_dimension(
        unmatched, direct.withColumnRenamed("record_id", "other"), "other"
    )
    return direct.union(indirect.groupBy("record_id").agg(F.min("capture_id")))


def _compare_by_id(left: Column, right: Column) -> Column:
    left_id = left["record_id"]
    right_id = right["record_id"]
    return F.when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: `capture_id`, `response`, and its `requests` and `metadata` sorted by id.

    Every response, revisit or resource record is a capture, including duplicates. Request and metadata records are
    deduplicated by id, and attach to the capture with the lowest id if linked to several. If their capture is
    missing, they are kept in a row with a null `response`. A record without an id is keyed by a hash of its
    content, other record types are dropped, and empty input produces no rows.

    All columns of a record are nested, regardless of name. `records` is scanned several times, mostly for ids
    only, so materialize it first to avoid reparsing the archives.
    """
    content_id = F.concat(
        F.lit("<urn:sha256:"), F.sha2(F.struct("*").cast("string"), 256), F.lit(">")
    )
    record_key = F.coalesce("record_id", content_id).alias("record_id")
    keyed = records.select(
        record_key, "record_type", "concurrent_to", F.struct("*").alias("record")
    )
    companions = keyed.filter(
        F.col("record_type").isin(*COMPANION_COLUMNS)
    ).dropDuplicates(["record_id"])
    linked = companions.join(_resolve_capture_ids(keyed), "record_id", "left")
    agg_exprs = [
        F.array_sort(
            F.collect_list(F.when(F.col("record_type") == kind, F.col("record"))),
            _compare_by_id,
        ).alias(name)
        for kind, name in COMPANION_COLUMNS.items()
    ]
    capture_id = F.coalesce(
        "capture_id", F.array_min("concurrent_to"), "record_id"
    ).alias("capture_id")
    companions_by_capture = linked.groupBy(capture_id).agg(*agg_exprs)

    responses = keyed.filter(F.col("record_type").isin(*CAPTURE_TYPES))
    responses = responses.selectExpr("record_id AS capture_id", "record AS response")
    captures = responses.join(companions_by_capture, "capture_id", "full")
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in COMPANION_COLUMNS.values()}
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Summarize each capture from `page_records`: its full payload's size and SHA-256, and its companion record counts.

    For a revisit, `refers_to` is the original page's id. Payloads are reduced to size and digest before any shuffle.
    """
    digest = F.struct(
        F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )
    id_header = F.map_filter("headers", lambda name, _: name == PAGE_ID_HEADER)
    pruned = materialize(
        records.withColumns({"payload": digest, "headers": id_header}).drop(
            "http_head", "date"
        )
    )
    captures = assemble_captures(materialize(resolve_revisits(pruned))).filter(
        F.isnotnull("response")
    )
    response = F.col("response")
    return captures.select(
        response["headers"][PAGE_ID_HEADER].try_cast("long").alias("page_id"),
        response["payload"]["bytes"].alias("payload_bytes"),
        response["payload"]["sha256"].alias("payload_digest"),
        response["record_type"].alias("record_type"),
        response["original_headers"][PAGE_ID_HEADER]
        .try_cast("long")
        .alias("refers_to"),
        response["target_uri"].alias("url"),
        F.size("requests").alias("n_requests"),
        F.size("metadata").alias("n_metadata"),
    )
