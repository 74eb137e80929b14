"""Convert legacy ARC crawls to WARC 1.1 with payload deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    first,
    format_string,
    length,
    lit,
    nullif,
    overlay,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tillhouse.llm.archives import write_records
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.folders import materialize

# The UUID namespace for URLs (RFC 4122), and the WARC revisit profile for identical payloads.
_URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def convert_to_warc(
    arc_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    order_by: Column | None = None,
) -> None:
    """Write one WARC record for each row of ``archives.read_arc`` to a new directory.

    Version blocks map to ``warcinfo``, HTTP and DNS responses to ``response``, and all others to ``resource``. Record
    IDs are deterministic, name-based UUIDs derived from the ARC file and offset. Dates are UTC, and short dates are
    right-padded with zeros. Digests are hex-encoded SHA-256. Fields specific to ARC version 2 are preserved as
    ``ARC-*`` headers.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The first by ``order_by``
    (default: capture date; nulls last, ties broken by file and offset) keeps its payload, and the rest become
    ``revisit`` records that reference it. A row with a ``problem`` or an invalid date raises an error before anything
    is written, so filter out any that are safe to drop. Empty input produces a directory with no records.
    """
    records_df = _derive_warc_fields(arc_df, min_revisit_bytes, order_by)
    first_record = F.min(
        struct(
            col("order").isNull(), "order", "file", "offset", "record_id", "url", "date"
        )
    )
    payload_groups_df = records_df.groupBy("shared_as").agg(
        first_record.alias("first"), count("*").alias("copies")
    )
    originals_df = payload_groups_df.filter(col("copies") > 1).select(
        "shared_as",
        struct("first.record_id", "first.url", "first.date").alias("original"),
    )
    joined_df = join_lookup(
        records_df, materialize(originals_df), ["shared_as"], "left"
    )
    write_records(_serialize(joined_df), output_dir, "warc")


def list_captures(warc_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return one metadata row per response or revisit record from ``archives.read_warc``.

    The output has ``record_id``, ``record_type``, ``url``, ``date``, any ``extra_cols``, and the ``payload_bytes`` and
    ``payload_digest`` computed from the stored payload. A revisit inherits these two from the response it references,
    whose columns are nested in ``original``; all three are null if that response is missing. Corrupt records raise an
    error.
    """
    headers = col("headers")
    capture_cols = {
        "record_id": headers["warc-record-id"],
        "record_type": _raise_if_corrupt(headers["warc-type"]),
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        **extra_cols,
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    is_revisit = col("record_type") == "revisit"
    # Responses fall back to their own record ID; otherwise the join key would be null for most rows.
    join_key = coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
        "target"
    )
    captures_df = warc_df.select(
        join_key, *(column.alias(name) for name, column in capture_cols.items())
    )
    captures_df = materialize(
        captures_df.filter(col("record_type").isin("response", "revisit"))
    )
    referenced_ids_df = captures_df.filter(is_revisit).select("target").distinct()
    originals_df = captures_df.filter(~is_revisit).join(referenced_ids_df, "target")
    originals_df = materialize(
        originals_df.groupBy("target").agg(
            first(struct(*capture_cols)).alias("original")
        )
    )
    resolved_df = join_lookup(captures_df, originals_df, ["target"], "left").drop(
        "target"
    )
    payload_cols = ("payload_bytes", "payload_digest")
    inherited_cols = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in payload_cols
    }
    return resolved_df.withColumns(
        inherited_cols | {"original": when(is_revisit, col("original"))}
    )


def get_http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    pattern = rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(
        regexp_extract(decode("http_head", "ISO-8859-1"), pattern, 1), lit("")
    )


def _derive_warc_fields(
    arc_df: DataFrame, min_revisit_bytes: int, order_by: Column | None
) -> DataFrame:
    """Derive the WARC fields for each ARC record, with ``shared_as`` as the payload deduplication key."""
    is_http = length("http_head") > 0
    record_type = (
        when(col("url").startswith("filedesc:"), "warcinfo")
        .when(is_http | col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    iso_date = regexp_replace(
        rpad("date", 14, "0"), r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    is_valid_date = iso_date.try_cast("timestamp").isNotNull()
    date = _raise_if_corrupt(
        when(is_valid_date, iso_date).otherwise(
            _raise_record_error(lit("impossible date"))
        )
    )
    records_df = arc_df.select(
        *(
            "file",
            "offset",
            "ip",
            "content_type",
            "status",
            "checksum",
            "location",
            "http_head",
            "payload",
        ),
        replace("url", lit(" "), lit("%20")).alias("url"),
        date.alias("date"),
        record_type.alias("kind"),
        (date if order_by is None else order_by).alias("order"),
        _uuid_urn(concat_ws("#", "file", "offset")).alias("record_id"),
        sha2("payload", 256).alias("digest"),
    )
    can_deduplicate = is_http & (length("payload") >= min_revisit_bytes)
    return records_df.withColumn(
        "shared_as", when(can_deduplicate, col("digest")).otherwise(col("record_id"))
    )


def _serialize(records_df: DataFrame) -> DataFrame:
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    is_capture = col("kind") != "warcinfo"
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    content_type = col("content_type")
    media_type = when(content_type.contains("/"), content_type).otherwise(
        "application/octet-stream"
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(col("kind")),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": when(is_capture, col("url")),
        "WARC-IP-Address": when(
            is_capture & ~col("ip").isin("-", "0", "0.0.0.0"), col("ip")
        ),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "WARC-Payload-Digest": when(is_capture, concat(lit("sha256:"), "digest")),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2("block", 256)),
        "ARC-Result-Code": nullif("status", lit("-")),
        "ARC-Checksum": nullif("checksum", lit("-")),
        "ARC-Location": nullif("location", lit("-")),
        "Content-Type": when(
            length("http_head") > 0, "application/http;msgtype=response"
        ).otherwise(media_type),
        "Content-Length": length("block").cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
    header_bytes = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n")).cast(
        "binary"
    )
    return records_df.withColumn("block", block).select(
        concat(header_bytes, "block", lit(b"\r\n\r\n")).alias("record")
    )


def _uuid_urn(name: Column) -> Column:
    """Return the version 5 UUID of a URL, formatted as a WARC record ID."""
    digest = sha1(concat(unhex(lit(_URL_NAMESPACE)), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = overlay(overlay(digest, lit("5"), 13), variant, 17)
    return regexp_replace(
        uuid_hex, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _raise_if_corrupt(value: Column) -> Column:
    return when(col("problem").isNull(), value).otherwise(
        _raise_record_error(col("problem"))
    )


def _raise_record_error(message: Column) -> Column:
    return raise_error(format_string("%s at offset %d: %s", "file", "offset", message))
