"""Write web pages to compressed WARC archives, and read archives in parallel by byte range.

Tasks access the files through Arrow file systems, such as a shared mount, HDFS or S3.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from muster.llm.kernels.warc_format import ArchiveReader, Record, encode_record
from muster.llm.support.columns import as_bytes
from muster.llm.support.tasks import BATCH_BYTES, Columns, map_batches
from muster.scaling.joins import lookup_join
from muster.storage.files import SharedPath
from muster.storage.scratch import materialize, workspace

# Custom WARC header field that stores the page id.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORDS_SCHEMA = """path string, offset long, record_type string, record_id string, url string,
    fields map<string, string>, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    level: int = 3,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is a ``response``, and the others are ``revisit`` records that refer to it. Rows that tie for
    that id are all responses, and null ids sort last. A null ``html`` is treated as empty, a null
    ``url`` is written as ``about:blank``, and invalid URL characters are percent-encoded. Payloads
    are never truncated. Other columns are ignored, and empty input produces no files.

    Each partition is written to a temporary file that is renamed on completion, so a retried task
    overwrites its file instead of creating a duplicate.

    Args:
        pages: Pages to archive.
        output_dir: Directory to write the archives to. It must not already exist.
        captured_at: Capture timestamp for all records, in UTC.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are cheaper to
            repeat than to reference.
        level: The gzip compression level.
    """
    target = SharedPath(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    location = target.qualified()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _resolve_file_system(location)
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid4().hex}.open"
        n_records = 0
        with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as archive:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for chunk in pa.table(batch).to_batches(256):
                    for page in chunk.to_pylist():
                        archive.write(
                            encode_record(*_build_page_record(date, **page), level)
                        )
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05}.warc.gz")
        yield {"n": [n_records]}

    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        as_bytes("url").alias("url"),
        as_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    with workspace(pages.sparkSession):
        duplicates = (
            hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original_id"), F.count("*").alias("n"))
            .where("n > 1")
        )
        with_original_ids = lookup_join(
            hashed_pages,
            materialize(duplicates.drop("n"), "originals"),
            ["digest"],
            "left",
        )
        return (
            map_batches(with_original_ids, write_partition, "n long")
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records of all ``*.warc.gz`` files in a directory, splitting files across tasks.

    A task locates the first record in its byte range by scanning for the gzip magic number and
    attempting to decode, then reads the records that start in the range. No index is needed. An
    empty or missing directory returns no rows; a corrupt file fails the job instead of silently
    dropping records.

    Returns:
        ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, all header ``fields`` keyed
        by lowercase name, and the ``payload``, which is empty for a revisit.
    """
    if not SharedPath(spark, input_dir).exists():
        return spark.createDataFrame([], _RECORDS_SCHEMA)
    column_names = StructType.fromDDL(_RECORDS_SCHEMA).names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            for rows in _read_range(**byte_range):
                yield dict(zip(column_names, zip(*rows)))

    # Only path and length are selected, so the binaryFile source does not read file contents.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.where("length > 0").select("path", "length", starts.alias("start"))
    ranges = ranges.withColumn(
        "end", F.least(F.col("start") + range_bytes, F.col("length"))
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        ranges.repartition(n_tasks, "path", "start"), read_partition, _RECORDS_SCHEMA
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Return payload metadata for each archived page, resolving revisits to their responses.

    Returns:
        ``page_id``, ``payload_bytes``, ``payload_digest`` (the SHA-256 of the bytes that were
        read), ``record_type`` and ``refers_to`` (the page id of a revisit's response). If that
        response is missing from ``records``, the columns derived from it are null.
    """
    pages = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.coalesce(F.col("fields")["warc-refers-to"], "record_id").alias("response_id"),
    )
    pages = materialize(pages, "pages")
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
        .join(revisits.select("response_id").distinct(), "response_id")
    )
    resolved = lookup_join(
        revisits, materialize(originals, "responses"), ["response_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> tuple[dict[str, object], bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original_id in (None, page_id):
        return fields, http_headers + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return fields | revisit_fields, http_headers


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can derive the id of its response."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _read_range(path: str, length: int, start: int, end: int) -> Iterator[list[tuple]]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        rows, n_bytes = [], 0
        for record in ArchiveReader(file, length, path).records(start, end):
            rows.append(_record_to_row(path, record))
            n_bytes += len(record.block)
            if n_bytes >= 4 * BATCH_BYTES:
                yield rows
                rows, n_bytes = [], 0
        if rows:
            yield rows


def _record_to_row(path: str, record: Record) -> tuple:
    header_values = map(
        record.fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
    )
    return path, record.start, *header_values, record.fields, record.payload()


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
