"""Read and write WARC archives through an index of record locations, so reads fetch only the selected byte ranges.

Tasks access archives through Arrow file systems, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm import warc_records
from holdfast.llm.batches import column, split_batches_by_size, store, text_bytes
from holdfast.llm.warc_records import Record
from holdfast.operators.skew import lookup_join, salted_join
from holdfast.sources.files import encoded_path, qualified_uri

INDEX_SCHEMA = (
    "archive string, offset long, length long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
RECORD_SCHEMA = f"{INDEX_SCHEMA}, payload binary"

_BATCH_BYTES = 4 << 20
_BYTES_PER_READER = 128 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _parse_record_row(archive: str, offset: int, length: int, record: bytes) -> dict:
    return {
        "archive": archive,
        "offset": offset,
        "length": length,
        **vars(Record.parse(record)),
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        if (
            buffer_bytes := buffer_bytes + row["length"] + len(row["payload"] or b"")
        ) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original` to duplicate pages: the id and URL of the lowest-id page with the same payload."""
    eligible = pages.where(F.length("payload") >= min_revisit_bytes)
    canonical_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    payloads = eligible.groupBy("digest").agg(
        canonical_page.alias("original"), count("*").alias("n_pages")
    )
    duplicates = store(payloads.where(col("n_pages") > 1), "repeated-payloads")
    joined = lookup_join(
        pages, duplicates, ["digest"], ["page_id", "url"], "left", row_count="n_pages"
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    return joined.withColumn("original", when(~is_original, col("original"))).drop(
        "n_pages"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 1 << 30,
    level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page under `folder/archives` and their index to `folder/index`, and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response,
    and the others as revisits that refer to it. `date` is the capture time and defaults to now. Writing the index
    commits the job: each task attempt uses new archive names, and only archives listed in the index are valid. An
    existing index raises an error, and nothing is ever overwritten.

    Null HTML becomes an empty payload, and long pages are never truncated. A null or empty URL becomes `about:blank`,
    and invalid URI characters are percent-encoded, including in the index. A page with a null id can be a revisit but
    is never referenced. Duplicate rows each get a record, and all rows that tie for the smallest id are responses.
    Empty input produces an empty index and no archives. Other columns are ignored, regardless of their names.
    """
    spark = pages.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    archives_uri = qualified_uri(spark, f"{folder}/archives")
    capture_time = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(pending_pages: Iterator[dict]) -> Iterator[dict]:
        name = f"{TaskContext.get().partitionId():05}-{uuid4().hex}.warc.gz"
        file_system, path = _resolve_filesystem(archives_uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}.open", None, _BATCH_BYTES
        ) as stream:
            offset = stream.write(
                warc_records.compress(
                    warc_records.build_warcinfo_record(name, capture_time), level
                )
            )
            for page in pending_pages:
                record = warc_records.build_page_record(page, capture_time)
                length = stream.write(warc_records.compress(record, level))
                yield _parse_record_row(name, offset, length, record)
                if (offset := offset + length) >= max_archive_bytes:
                    break
        file_system.move(f"{path}/{name}.open", f"{path}/{name}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pages = (
            page
            for batch in split_batches_by_size(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in pending_pages:
            yield from _to_record_batches(
                write_archive(chain([first_page], pending_pages)), schema
            )

    normalized = pages.select(
        column(id_col).cast("long").alias("page_id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        text_bytes(html_col).alias("payload"),
    )
    annotated = _with_originals(
        normalized.withColumn("digest", sha2("payload", 256)), min_revisit_bytes
    )
    annotated.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by `write_archives`, resolving each `archive` to a full URI under `folder`."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.withColumn(
        "archive",
        concat(lit(qualified_uri(spark, f"{folder}/archives") + "/"), "archive"),
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index `.warc.gz` files written by another tool, streaming each once. Existing header digests are preserved."""
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            file_system, path = _resolve_filesystem(archive)
            with file_system.open_input_stream(
                path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                yield from _to_record_batches(
                    (
                        _parse_record_row(archive, *member)
                        for member in warc_records.members(stream)
                    ),
                    schema,
                )

    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    relative_path = expr(
        f"substring(parse_url(_metadata.file_path, 'PATH'), {len(encoded_path(spark, folder)) + 1})"
    )
    paths = files.select(
        concat(lit(qualified_uri(spark, folder)), relative_path).alias("path")
    )
    return paths.mapInArrow(index_partition, INDEX_SCHEMA).where(
        col("record_type") != "warcinfo"
    )


def coalesce_ranges(
    byte_ranges: Iterable[tuple[str, int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted (archive, offset, length) ranges into reads with at most `max_gap` bytes between records.

    A read exceeds `max_read` only if it consists of a single record larger than that limit.
    """
    group: list[tuple[str, int, int]] = []
    for archive, offset, length in byte_ranges:
        if group and (
            archive != group[0][0]
            or offset - sum(group[-1][1:]) > max_gap
            or offset + length - group[0][1] > max_read
        ):
            yield group
            group = []
        group.append((archive, offset, length))
    if group:
        yield group


def read_records(
    index_rows: DataFrame, max_gap: int = 64 << 10, max_read: int = 8 << 20
) -> DataFrame:
    """Read the record for each index row, returning the index columns as parsed from the archive, plus `payload`.

    Only `archive`, `offset` and `length` are used. Ranges are range-partitioned and sorted, so adjacent records are
    fetched in one read and large archives are split across tasks. Revisits have a null payload. Duplicate rows are
    preserved, rows with a null archive, offset or length are skipped, and a corrupt record raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch_records(byte_ranges: Iterator[tuple[str, int, int]]) -> Iterator[dict]:
        for archive, groups in groupby(
            coalesce_ranges(byte_ranges, max_gap, max_read), lambda group: group[0][0]
        ):
            file_system, path = _resolve_filesystem(archive)
            with file_system.open_input_file(path) as file:
                for group in groups:
                    start = group[0][1]
                    data = memoryview(file.read_at(sum(group[-1][1:]) - start, start))
                    for _, offset, length in group:
                        yield _parse_record_row(
                            archive,
                            offset,
                            length,
                            warc_records.decompress(data[offset - start :][:length]),
                        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            fetch_records(
                row for batch in batches for row in zip(*batch.to_pydict().values())
            ),
            schema,
        )

    byte_ranges = store(
        index_rows.select("archive", "offset", "length").dropna(), "byte-ranges"
    )
    n_bytes = byte_ranges.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        n_bytes // _BYTES_PER_READER + 1,
        index_rows.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_ranges = byte_ranges.repartitionByRange(
        n_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(read_partition, RECORD_SCHEMA)


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the full `payload` for the given index rows, resolving revisits through `index`.

    Each distinct payload is read once. The payload is null if no response record has a matching digest.
    """
    requested = store(
        index_rows.select("page_id", "url", "payload_digest"), "wanted-pages"
    )
    responses = index.where(col("record_type") == "response").groupBy("payload_digest")
    byte_ranges = responses.agg(
        F.min(struct("archive", "offset", "length")).alias("place")
    )
    payloads = read_records(
        byte_ranges.join(
            requested.select("payload_digest").distinct(), "payload_digest"
        ).select("place.*")
    )
    payloads = payloads.select("payload_digest", "payload")
    # Spark estimates the payloads' size from the small byte-range table, so it must not choose a broadcast join itself.
    pages = salted_join(
        requested, payloads, ["payload_digest"], ["page_id", "url"], "left"
    )
    return pages.select("page_id", "url", "payload")
