"""Writing pages into WARC archives, and reading chosen records back through an index.

The index says for every record in which archive it stands, where it starts and how long it
is.  A reader takes any selection of index rows, deals them out in the order of the archives,
and fetches records that lie close together with one read.

Archives are plain WARC 1.1 files with one record per page.  A page whose payload another
page has already is a ``revisit`` record that refers to that page.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.llm.membership import build_filter, may_contain
from quern.session import cut_lineage

# Shorter payloads are stored again instead of referring to another record.
REVISIT_BYTES = 100
# Records are fetched together if no more than GAP_BYTES lie between them, up to READ_BYTES at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

END = "\r\n\r\n"
_HTTP = "'HTTP/1.1 200 OK\\r\\nContent-Type: text/html; charset=utf-8\\r\\nContent-Length: ', payload_bytes, '\\r\\n\\r\\n'"
# A record without the payload, from its second field on.
_HEAD = f"""concat(
    '\\r\\nWARC-Type: ', if(refers_to is null, 'response', 'revisit'),
    '\\r\\nWARC-Record-ID: <urn:page:', coalesce(string(page_id), 'none'), '>\\r\\nWARC-Date: ', written_at,
    '\\r\\nWARC-Target-URI: ', coalesce(regexp_replace(url, '[\\\\x00-\\\\x20]', '%20'), 'about:blank'),
    '\\r\\nWARC-Payload-Digest: sha256:', payload_digest,
    if(refers_to is null, '', concat(
        '\\r\\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\\r\\nWARC-Refers-To: <urn:page:', refers_to, '>')),
    '\\r\\nContent-Type: application/http; msgtype=response\\r\\nContent-Length: ',
    octet_length(concat({_HTTP})) + if(refers_to is null, payload_bytes, 0), '\\r\\n\\r\\n', {_HTTP})"""


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return their index.

    The archives lie in ``<path>/archives``, one for each task, and the index in ``<path>/index``:
    ``page_id``, ``url``, ``payload_digest`` (SHA-256), ``record_type``, ``file``, ``offset`` and ``length``.
    ``path`` must be new.

    A missing html is an empty payload.  Of equal payloads of at least 100 bytes, that with the smallest
    page_id is stored.  Rows without a page_id come after all others; rows that share the smallest
    page_id are all stored.  Other columns are ignored.

    Only pages that may be revisits are shuffled.  All others go straight from the scan to an archive.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "page_id", "url", "html", F.octet_length("html").cast("long").alias("payload_bytes"), F.sha2("html", 256).alias("payload_digest"))
    light = cut_lineage(pages.drop("html"))
    stored = (light.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n"))
    revisits = cut_lineage(light.join(stored, "payload_digest").where("not page_id <=> refers_to"))

    name = F.xxhash64("page_id", "payload_digest")
    bitmap = spark.sparkContext.broadcast(build_filter(revisits.select(name.alias("name")), "name"))
    may_revisit = F.pandas_udf(lambda names: pd.Series(may_contain(bitmap.value, names.to_numpy(np.int64))), "boolean")(name)
    known = revisits.select(F.coalesce("page_id", F.lit(-1)).alias("_page"), F.col("payload_digest").alias("_digest"),
                            F.col("page_id").isNull().alias("_none")).distinct()
    rescued = pages.where(may_revisit).join(known, (F.coalesce("page_id", F.lit(-1)) == F.col("_page")) & (
        F.col("page_id").isNull() == F.col("_none")) & (F.col("payload_digest") == F.col("_digest")), "left_anti")

    # Each record starts with a name of this run, which no payload can hold.  It tells records apart when the index is made.
    start = f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{uuid.uuid4()}>"
    (pages.where(~may_revisit).unionByName(rescued).unionByName(revisits, allowMissingColumns=True)
     .withColumn("written_at", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")))
     .select(F.concat(F.lit(start), F.expr(_HEAD), F.coalesce("html", F.lit(""))))
     .write.option("lineSep", END).text(f"{path}/archives"))

    head = F.expr("str_to_map(substring_index(value, '\\r\\n\\r\\n', 1), '\\r\\n', ': ')")
    heads = (spark.read.option("lineSep", start).text(f"{path}/archives").where("value != ''")
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"), F.octet_length(F.substring_index("value", END, 1)).alias("size"), head.alias("of"))
             .select("file", "block", "row", F.regexp_extract("of.WARC-Record-ID", "[0-9-]+", 0).try_cast("long").alias("page_id"),
                     F.col("of.WARC-Target-URI").alias("url"), F.substring("of.WARC-Payload-Digest", 8, 64).alias("payload_digest"),
                     F.col("of.WARC-Type").alias("record_type"),
                     (len(start) + F.col("size") + F.col("of.Content-Length").cast("long") + 2 * len(END)).alias("length")))
    before = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    (heads.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
     .drop("block", "row").write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


def _parse(record: bytes) -> tuple[str, int, str, str | None, bytes | None]:
    """Type, full payload size, payload digest, page referred to, and payload of a record."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b": ", 1)[1])
    refers_to = fields.get("WARC-Refers-To")
    return (fields["WARC-Type"], size, fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            refers_to and int(refers_to.removeprefix("<urn:page:").rstrip(">")), payload if refers_to is None else None)


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fetch records, given in the order in which they are stored."""
    for batch in batches:
        ends = batch["offset"] + batch["length"]
        apart = (batch["file"] != batch["file"].shift()) | (batch["offset"] - ends.shift() > GAP_BYTES)
        # A new read also starts once the records since the last gap fill READ_BYTES.
        filled = batch["length"].groupby(apart.cumsum()).cumsum() // READ_BYTES
        for _, near in batch.groupby([apart.cumsum(), filled]):
            start = int(near["offset"].iloc[0])
            files, name = FileSystem.from_uri(near["file"].iloc[0])
            with files.open_input_file(name) as file:
                data = file.read_at(int(near["offset"].iloc[-1] + near["length"].iloc[-1]) - start, start)
            found = [_parse(data[at - start:at - start + size]) for at, size in zip(near["offset"], near["length"], strict=True)]
            types, sizes, digests, refers_to, payloads = zip(*found, strict=True)
            yield pd.DataFrame({"page_id": near["page_id"].astype("Int64").array, "url": near["url"].array, "record_type": types,
                                "payload_bytes": sizes, "payload_digest": digests,
                                "refers_to": pd.array(refers_to, "Int64"), "payload": payloads})


def read_records(chosen: DataFrame) -> DataFrame:
    """Read the records of the index rows ``chosen`` from their archives.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to`` and
    ``payload``.  A revisit has no payload of its own: size and digest are those of the page it refers to.

    Tasks open the archives by themselves, so their file system must be one that Arrow reads
    (a mounted folder, S3, Google Storage, Azure, or HDFS with its native client).
    """
    return (chosen.select("page_id", "url", "file", "offset", "length")
            .repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInPandas(_read_ranges, "page_id long, url string, record_type string, payload_bytes long, "
                                       "payload_digest string, refers_to long, payload binary"))
