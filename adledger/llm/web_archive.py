"""A web archive that stores equal payloads once.

Two tables make up the archive.  ``records`` has one row per captured page with
the exact head of its WARC record: the WARC header and the HTTP header, byte for
byte.  ``payloads`` has every distinct payload once, under its SHA-256 digest.  A
join of the two gives the original records back.  ``write_warc`` turns them into
ordinary WARC files.

Of the captures with equal payloads, the one with the smallest page id is a
``response``; the others are ``revisit`` records that refer to it.  A null html
counts as an empty payload, a null url as an empty one.  Null page ids come last:
such a page is the response only if no other has its payload.  Of repeated rows
(equal id and payload), each is a record; they are all responses if their id is
the smallest, as none is a revisit of another page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"
_HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 digest as WARC headers spell it: 32 upper-case base32 characters."""
    digest = F.sha1(payload)
    # 10 hex digits are 40 bits, which are 8 characters.
    eighths = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*eighths), _HEX_32, _BASE_32)


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null has none."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields])


def write_archive(pages: DataFrame, path: str, captured_at: Column | None = None, least_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) in a new folder ``path``.

    ``captured_at`` is the time of the WARC-Date fields (now, by default).
    Payloads of fewer than ``least_bytes`` bytes never become revisits.

    Only digests are shuffled to find the first page of each payload.  A payload
    itself moves once: each task passes on one row per digest at most.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    captures = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))

    first = Window.partitionBy("digest").orderBy(F.asc_nulls_last("page_id"))
    stored = captures.select("digest", "page_id", "payload").withColumn("place", F.row_number().over(first)).where("place = 1")
    stored.select("digest", "payload", F.col("page_id").alias("first_id")).write.parquet(f"{path}/payloads")

    known = spark.read.parquet(f"{path}/payloads").select("digest", "first_id")
    sized = captures.select("page_id", "url", "digest", F.octet_length("payload").alias("size"), sha1_base32(F.col("payload")).alias("sha1"))
    listed = sized.join(known, "digest")
    revisit = (F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK" + BREAK), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))), F.lit(BREAK))
    date = F.date_format(F.coalesce(captured_at if captured_at is not None else F.current_timestamp(), F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    warc = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_uri(F.col("page_id"))),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, record_uri(F.col("first_id")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
    )
    head = F.concat(F.lit("WARC/1.1" + BREAK), warc, F.lit(BREAK), http)
    listed.select("page_id", "url", "digest", head.alias("head")).write.parquet(f"{path}/records")


def header(name: str) -> Column:
    """A field of the records' WARC header; null if it has none."""
    return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str, **measures: Column) -> DataFrame:
    """Every record with its payload, whether stored as a response or as a revisit.

    Columns: page_id, url, digest, head, and ``payload`` or, if there are any
    ``measures``, those instead: expressions over ``payload``, computed once for
    each stored payload before the join.  Stored bytes that don't have their
    digest any more fail the read.
    """
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    )
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", sound.alias("payload"))
    if measures:
        payloads = payloads.select("digest", *[column.alias(name) for name, column in measures.items()])
    return spark.read.parquet(f"{path}/records").join(payloads, "digest")


def write_warc(spark: SparkSession, path: str, out: str) -> None:
    """The archive as gzip-compressed WARC files in the new folder ``out``, revisits without payload."""
    body = F.when(header("WARC-Type") == "revisit", F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    # Two line breaks end a record; the writer adds the second.
    text = read_archive(spark, path).select(F.concat("head", body, F.lit(BREAK)).alias("value"))
    text.write.option("lineSep", BREAK).option("compression", "gzip").text(out)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages``, read them back and report on each.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to (a
    revisit's response) and url.  Sizes and digests are those of the payloads read.
    """
    write_archive(pages, path)
    payload = F.col("payload")
    read = read_archive(pages.sparkSession, path, payload_bytes=F.octet_length(payload).cast("long"), payload_digest=sha1_base32(payload))
    refers_to = F.regexp_extract(F.coalesce(header("WARC-Refers-To"), F.lit("")), "<urn:page:(.*)>", 1)
    return read.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        header("WARC-Type").alias("record_type"),
        F.nullif(refers_to, F.lit("")).cast(pages.schema["page_id"].dataType).alias("refers_to"),
        "url",
    )
