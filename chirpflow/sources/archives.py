"""Archive files: zip members and landed CSV files split into raw records.

Spark has no zip reader and its CSV reader cannot report field counts or
keep the raw record, so the files are read as binary rows and split into
records inside Python workers with ``mapInArrow``: one task per file,
results streamed back in bounded Arrow batches.  Files too large for one row
are read in pieces or as a stream of bytes (``scan_large_csv``,
``scan_large_zips``).  Field parsing then happens
in the JVM (``chirpflow.functions.csv``).
"""

from __future__ import annotations

import codecs
import io
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.session import configure_session
from chirpflow.sources.tables import spread

RECORD_SCHEMA = "path string, record_no bigint, record string"
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("record", pa.string())])
BATCH_ROWS = 8192
READ_BYTES = 1 << 20

# A field that is closed: a quoted run (doubled quotes inside) plus stray
# characters up to the next comma, an unquoted run, or nothing.
_CLOSED_FIELD = re.compile(r'"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,"][^,]*+|')
# The rest of a quoted field that an earlier line opened.
_FIELD_END = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+')


def _ends_in_quotes(line: str, quoted: bool) -> bool:
    """True when a line ends inside a quoted field; ``quoted`` says whether it starts inside one."""
    pos, n = 0, len(line)
    if quoted:
        closed = _FIELD_END.match(line)
        if not closed:
            return True
        if closed.end() == n:
            return False
        pos = closed.end() + 1
    while True:
        end = _CLOSED_FIELD.match(line, pos).end()
        if end == pos and pos < n and line[pos] == '"':
            return True
        if end >= n:
            return False
        pos = end + 1


def iter_lines(stream, read_bytes: int = READ_BYTES) -> Iterator[str]:
    """Decode a byte stream as UTF-8 (invalid bytes to U+FFFD) and split it at ``\\n``.

    A final line end adds no line.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    tail = ""
    while True:
        chunk = stream.read(read_bytes)
        final = not chunk
        text = tail + decoder.decode(chunk or b"", final=final)
        parts = text.split("\n")
        tail = parts.pop()
        yield from parts
        if final:
            break
    if tail:
        yield tail


def iter_records(lines: Iterable[str]) -> Iterator[str]:
    """Join lines into CSV records: a record ends at a line end outside quotes.

    A carriage return before the line end is dropped.  Every line is looked
    at once, also after a quote that never closes.
    """
    buffer: list[str] = []
    quoted = False
    for line in lines:
        buffer.append(line)
        quoted = _ends_in_quotes(line, quoted)
        if not quoted:
            yield "\n".join(buffer).removesuffix("\r")
            buffer = []
    if buffer:
        yield "\n".join(buffer).removesuffix("\r")


def _batches(path: str, records: Iterable[str]) -> Iterator[pa.RecordBatch]:
    rows: list[str] = []
    start = 1
    for record in records:
        rows.append(record)
        if len(rows) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(rows)), pa.array(range(start, start + len(rows)), pa.int64()), pa.array(rows)],
                schema=_ARROW_SCHEMA,
            )
            start += len(rows)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array([path] * len(rows)), pa.array(range(start, start + len(rows)), pa.int64()), pa.array(rows)],
            schema=_ARROW_SCHEMA,
        )


def _zip_member_records(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                content = contents[i].as_py()
                if content is None:
                    continue
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile as error:
                    raise ValueError(f"{path} is no complete zip archive") from error
                with archive:
                    if member not in archive.namelist():
                        continue
                    with archive.open(member) as stream:
                        yield from _batches(path, iter_records(iter_lines(stream)))

    return run


def _file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            if content is None:
                continue
            yield from _batches(path, iter_records(iter_lines(io.BytesIO(content))))


def _ship_with_tasks() -> None:
    """Send this module's worker functions by value, so executors need no install of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_zip_members(zips: DataFrame, member: str = "posts.csv") -> DataFrame:
    """One row per CSV record of the named member of every zip archive.

    ``zips`` has ``path`` and ``content`` columns, as
    ``spark.read.format("binaryFile")`` gives them.  A binary-file scan
    gives each large archive its own task; when the input arrives in fewer
    partitions than the cluster has cores (small archives packed together),
    the archives are spread round-robin first.  Archives without the
    member contribute nothing; a truncated or damaged archive is an error,
    so that its records are not lost unnoticed.
    """
    _ship_with_tasks()
    archives = spread(zips.select("path", "content"))
    return archives.mapInArrow(_zip_member_records(member), RECORD_SCHEMA)


def scan_csv_files(files: DataFrame) -> DataFrame:
    """One row per CSV record of each landed file (``path``, ``content`` rows)."""
    _ship_with_tasks()
    return files.select("path", "content").mapInArrow(_file_records, RECORD_SCHEMA)


def read_csv_archives(spark, path: str, glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """Raw records of every CSV archive file under a folder (batch).

    Files are read whole by the binary-file source (one task per file, so
    quoted newlines never straddle a split) and cut into records in the
    Python workers; parse them with ``chirpflow.operators.archive.parse_fields``.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return scan_csv_files(reader.load(path))


# Pieces that one scan of CSV files is cut into at most; the state of each travels to every task.
MAX_PIECES = 100_000
PIECE_BYTES = 1 << 20
# More than any file has; a hundred thousand of them still fit a 64-bit sum.
WHOLE_FILE = 1 << 46


def _raw_lines(spark, path: str, glob: str, split_bytes: int, whole_files: bool = False) -> DataFrame:
    """Lines of all files below a folder as bytes, in file order within each piece: path, piece, line.

    Spark's text source cuts the files into byte ranges and hands every line
    to the range it starts in.  The size of the ranges is a session setting,
    so the scan has a session of its own and its result must be written
    before the caller's session goes on with it.
    """
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    # Counted as this large, every file gets a task to itself.
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes if whole_files else 0)
    reader = session.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return reader.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
                                    F.col("value").cast("binary").alias("line"))


def _by_piece(batches: Iterator[pa.RecordBatch]):
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3))))
    return groupby(rows, key=itemgetter(0, 1))


def _piece_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece, what it does to a record begun outside quotes and to one begun inside: ends found, still open."""
    for (path, piece), rows in _by_piece(batches):
        lines, ends, quoted = 0, [0, 0], [False, True]
        for *_, line in rows:
            text = line.decode("utf-8", "replace")
            lines += 1
            for start in (0, 1):
                quoted[start] = _ends_in_quotes(text, quoted[start])
                ends[start] += not quoted[start]
        yield pa.RecordBatch.from_pylist([{"path": path, "piece": piece, "lines": lines, "ends": ends, "quoted": quoted}])


def _piece_records(starts: Broadcast):
    """Cut each piece into records, given the quote state, records and lines before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for (path, piece), rows in _by_piece(batches):
            quoted, record_no, line_no = starts.value[path, piece]
            # A record that an earlier piece began has its first line there.
            first_line, buffer = (None if quoted else line_no + 1), []
            for *_, line in rows:
                text = line.decode("utf-8", "replace")
                line_no += 1
                buffer.append(text)
                quoted = _ends_in_quotes(text, quoted)
                if not quoted:
                    found.append((path, record_no + 1, first_line, piece, first_line is not None, "\n".join(buffer).removesuffix("\r")))
                    record_no, first_line, buffer = record_no + 1, line_no + 1, []
                    if len(found) >= BATCH_ROWS:
                        yield _record_batch(found)
                        found = []
            if buffer:
                found.append((path, record_no + 1, first_line, piece, False, "\n".join(buffer)))
        if found:
            yield _record_batch(found)

    return run


_PIECE_SCHEMA = "path string, record_no long, first_line long, piece long, whole boolean, record string"


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
    names = [c.split()[0] for c in _PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def scan_large_csv(spark, path: str, staging: str, glob: str = "*.csv", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per record of every CSV file below a folder, however large the files: path, record_no, first_line, record.

    Many tasks read one file, each a piece of about ``piece_bytes``.  Whether
    a line end inside a piece ends a record depends on the quotes before it,
    so a first pass notes what each piece does to either state; going through
    these notes in order gives every piece its state, record and line number.
    A second pass cuts the records, and those that span pieces are joined.
    No task holds more than its piece or one record.  ``staging`` is a new
    folder on shared storage for the records found.

    A quote that never closes makes the rest of its file one record, and the
    last record counts even without a line end.
    """
    _ship_with_tasks()
    total = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(path).agg(F.sum("length")).first()[0]
    lines = _raw_lines(spark, path, glob, max(piece_bytes, (total or 0) // MAX_PIECES, 1))
    notes = lines.mapInArrow(_piece_states, "path string, piece long, lines long, ends array<long>, quoted array<boolean>").collect()
    starts = {}
    for _, pieces in groupby(sorted(notes), key=itemgetter(0)):
        quoted, record_no, line_no = False, 0, 0
        for note in pieces:
            starts[note.path, note.piece] = quoted, record_no, line_no
            record_no, line_no, quoted = record_no + note.ends[quoted], line_no + note.lines, note.quoted[quoted]
    cut = lines.mapInArrow(_piece_records(spark.sparkContext.broadcast(starts)), _PIECE_SCHEMA)
    cut.write.parquet(staging)
    records = spark.read.schema(_PIECE_SCHEMA).parquet(staging)
    parts = F.array_sort(F.collect_list(F.struct("piece", "record")))
    joined = records.where("NOT whole").groupBy("path", "record_no").agg(F.min("first_line").alias("first_line"), parts.alias("parts"))
    return records.where("whole").select("path", "record_no", "first_line", "record").unionByName(
        joined.select("path", "record_no", "first_line", F.array_join("parts.record", "\n").alias("record")))


class _ByteStream(io.RawIOBase):
    """Bytes that arrive line by line, read front to back."""

    def __init__(self, lines: Iterable[bytes]):
        self.lines = iter(lines)
        self.rest = b""

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer only at the end."""
        parts, have = [self.rest], len(self.rest)
        while have < size and (line := next(self.lines, None)) is not None:
            parts.append(line + b"\n")
            have += len(line) + 1
        data = b"".join(parts)
        self.rest = data[size:]
        return data[:size]


def member_bytes(stream: _ByteStream, member: str) -> Iterator[bytes]:
    """Unpack one member of a zip archive while the archive's bytes go by.

    Each member is led by a header with its name, method and, for most
    archives, its packed size; deflated data also marks its own end.
    """
    while (header := stream.take(30))[:4] == b"PK\x03\x04":
        flags, method = struct.unpack("<HH", header[6:10])
        packed, _, n_name, n_extra = struct.unpack("<IIHH", header[18:30])
        name, extra = stream.take(n_name), stream.take(n_extra)
        wanted = name.decode("utf-8" if flags & 0x800 else "cp437") == member
        if packed == 0xFFFFFFFF:
            packed = _long_size(extra)
        if method == zipfile.ZIP_DEFLATED:
            inflate = zlib.decompressobj(-zlib.MAX_WBITS)
            while not inflate.eof:
                data = stream.take(READ_BYTES)
                if not data:
                    raise ValueError(f"the archive ends inside {name!r}")
                while data and not inflate.eof:
                    piece = inflate.decompress(data, READ_BYTES)
                    data = inflate.unconsumed_tail
                    if wanted and piece:
                        yield piece
            stream.rest = inflate.unused_data + stream.rest
        elif method == zipfile.ZIP_STORED and not flags & 8:
            while packed:
                data = stream.take(min(packed, READ_BYTES))
                if not data:
                    raise ValueError(f"the archive ends inside {name!r}")
                packed -= len(data)
                if wanted:
                    yield data
        else:
            raise ValueError(f"{name!r} is packed in a way that cannot be read front to back (method {method})")
        if wanted:
            return
        if flags & 8:
            _skip_descriptor(stream)
    if header[:4] not in (b"PK\x01\x02", b"PK\x05\x06"):
        raise ValueError("no complete zip archive")


def _long_size(extra: bytes) -> int:
    """The packed size of a member over 4 GB, from field 1 of its header's extra fields."""
    while extra:
        kind, size = struct.unpack("<HH", extra[:4])
        if kind == 1:
            return struct.unpack("<Q", extra[12:20])[0]
        extra = extra[4 + size:]
    raise ValueError("a large member has no size")


def _skip_descriptor(stream: _ByteStream) -> None:
    """Pass over the sizes that follow a member written without knowing them, in their short or long form."""
    data = stream.take(24)
    marked = 4 if data[:4] == b"PK\x07\x08" else 0
    for size in (marked + 12, marked + 20):
        if data[size:size + 2] == b"PK" or len(data) <= size:
            stream.rest = data[size:] + stream.rest
            return
    stream.rest = data[marked + 20:] + stream.rest


def _streamed_members(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, _), rows in _by_piece(batches):
            unpacked = member_bytes(_ByteStream(line for *_, line in rows), member)
            yield from _batches(path, iter_records(iter_lines(_Unpacked(unpacked))))

    return run


class _Unpacked:
    """A readable stream over chunks of bytes."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks = chunks

    def read(self, _: int) -> bytes:
        return next(self.chunks, b"")


def scan_large_zips(spark, path: str, staging: str, member: str = "posts.csv", glob: str = "*.zip") -> DataFrame:
    """One row per CSV record of the named member of every zip archive below a folder, however large the archives.

    An archive must be unpacked front to back, so each has one task; it
    streams the bytes and holds neither archive nor member.  ``staging`` is a
    new folder on shared storage for the records found.  Archives without
    the member contribute nothing; a damaged archive is an error.
    """
    _ship_with_tasks()
    _raw_lines(spark, path, glob, WHOLE_FILE, whole_files=True).mapInArrow(_streamed_members(member), RECORD_SCHEMA).write.parquet(staging)
    return spark.read.schema(RECORD_SCHEMA).parquet(staging)
