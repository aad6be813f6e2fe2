"""Web archives packaged as ZIP files: written in parallel, and read by byte ranges.

A package holds `archive/data.warc.gz`, one WARC record after another, and `indexes/index.cdxj`, which
says where each record lies in it. Both members are stored without compression, so a record of the
archive is a byte range of the package. The reader takes the package's directory from its end (plain
or ZIP64), finds the members, and fetches each record's range; nothing is unpacked. Records are
compressed one by one.

Packages are reached through `pyarrow.fs`, in any store that a path's scheme names.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sectorflow.llm.tables import stored
from sectorflow.session import work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes after which a writer begins the next package.
PACKAGE_BYTES = 64 << 20
#: Shorter payloads are never stored as a reference to an equal one.
REVISIT_BYTES = 1000
#: Records of one package that lie this close are fetched together.
RANGE_BYTES = 4 << 20

RECORDS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("record_type", T.StringType()), T.StructField("refers_to", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path, and the path in it; `file:/x` counts as `file:///x`."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return pafs.FileSystem.from_uri(path)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = urn[10:-1] if urn else ""
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, revisit: bool,
                refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the headers of the response but not its payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Target-URI", " ".join((url or "").split())),
              ("WARC-Payload-Digest", "sha1:" + hashlib.sha1(payload).hexdigest())]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _urn(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """The fields of RECORDS from one WARC record; a payload that does not fit its digest is an error."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload}


class PackageWriter:
    """Writes one package: stored members in order, then a ZIP64 directory."""

    def __init__(self, path: str):
        store, self.path = open_store(path)
        self.out, self.at = store.open_output_stream(self.path), 0
        self.entries: list[tuple[bytes, int, int, int]] = []
        self.index: list[str] = []
        self._begin(ARCHIVE)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _begin(self, name: str) -> None:
        # sizes and checksum follow the data (flag bit 3), as they are not known yet
        self.header, self.crc = self.at, 0
        self._put(struct.pack("<4s5H3L2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, 0, 0, len(name), 0) + name.encode())
        self.name, self.start = name.encode(), self.at

    def _end(self) -> None:
        size = self.at - self.start
        self._put(struct.pack("<4sLQQ", b"PK\7\10", self.crc, size, size))
        self.entries.append((self.name, self.crc, size, self.header))

    def add(self, page_id: int | None, record: bytes) -> None:
        packed = zlib.compressobj(1, zlib.DEFLATED, 31)
        data = packed.compress(record) + packed.flush()
        self.index.append(json.dumps({"page": page_id, "offset": self.at - self.start, "length": len(data)}))
        self.crc = zlib.crc32(data, self.crc)
        self._put(data)

    def close(self) -> None:
        self._end()
        self._begin(INDEX)
        lines = "".join(f"{x}\n" for x in self.index).encode()
        self.crc = zlib.crc32(lines)
        self._put(lines)
        self._end()
        begin = self.at
        for name, crc, size, header in self.entries:
            more = struct.pack("<2H3Q", 1, 24, size, size, header)
            self._put(struct.pack("<4s6H3L5H2L", b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, 0xFFFFFFFF, 0xFFFFFFFF,
                                  len(name), len(more), 0, 0, 0, 0, 0xFFFFFFFF) + name + more)
        size, count = self.at - begin, len(self.entries)
        end = self.at
        self._put(struct.pack("<4sQ2H2L4Q", b"PK\6\6", 44, 45, 45, 0, 0, count, count, size, begin))
        self._put(struct.pack("<4sLQL", b"PK\6\7", 0, end, 1))
        self._put(struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0))
        self.out.close()


@dataclass
class Member:
    """A file in a package; `offset` is where its data begin."""

    name: str
    method: int
    size: int
    offset: int


def package_members(source: pa.NativeFile, size: int) -> dict[str, Member]:
    """The directory of a ZIP file of any size, read from its end."""
    def read(at: int, length: int) -> bytes:
        source.seek(at)
        return source.read(length)

    tail = read(max(0, size - 65_557), min(size, 65_557))
    found = tail.rfind(b"PK\5\6")
    if found < 0:
        raise ValueError("no ZIP directory")
    count, length, begin = struct.unpack("<H2L", tail[found + 10:found + 20])
    if count == 0xFFFF or length == 0xFFFFFFFF or begin == 0xFFFFFFFF:
        place = struct.unpack("<Q", tail[found - 12:found - 4])[0]  # the locator stands just before
        count, length, begin = struct.unpack("<3Q", read(place + 32, 24))
    directory, at, out = read(begin, length), 0, {}
    for _ in range(count):
        (method, _, _, _, packed, full, n_name, n_more, n_note) = struct.unpack("<3HL2L3H", directory[at + 10:at + 34])
        header, = struct.unpack("<L", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        more, k = directory[at + 46 + n_name:at + 46 + n_name + n_more], 0
        while k + 4 <= len(more):
            kind, part = struct.unpack("<2H", more[k:k + 4])
            if kind == 1:  # 64-bit values, for the fields that are full
                values = iter(struct.unpack(f"<{part // 8}Q", more[k + 4:k + 4 + part // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            k += 4 + part
        skip = struct.unpack("<2H", read(header + 26, 4))
        out[name] = Member(name, method, packed, header + 30 + sum(skip))
        at += 46 + n_name + n_more + n_note
    return out


def mark_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add `response`: the largest page_id whose page has the same payload, where that is long enough.

    It is null for payloads shorter than `least` bytes and for those that no other page has.
    """
    pages = pages.withColumn("html", F.coalesce("html", F.lit("")))
    long = F.when(F.octet_length("html") >= least, F.sha1("html"))
    pages = pages.withColumn("digest", long)
    known = pages.where("digest is not null").select("page_id", "digest")
    copies = known.groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Payloads are joined by page, so those of one much copied payload spread over all tasks.
    copied = known.join(copies, "digest").distinct()
    return pages.join(copied, ["page_id", "digest"], "left").drop("digest")


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a WARC record for every page and return the packages, `path` and `records`.

    Pages need page_id, url and html. Of pages with one payload of at least REVISIT_BYTES, that with the
    largest page_id is a response and the others are revisits of it; rows that repeat that page_id are
    responses too. Null html is an empty payload. The returned table names the packages of tasks that
    succeeded; files that a lost task left behind are in no table and are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if package is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
                    package = PackageWriter(path)
                payload, response = row["html"].encode(), row["response"]
                revisit = response is not None and response != row["page_id"]
                package.add(row["page_id"], warc_record(
                    row["page_id"], row["url"], payload, revisit, response if revisit else None))
                if package.at >= package_bytes:
                    package.close()
                    done.append((path, len(package.index)))
                    package = None
        if package is not None:
            package.close()
            done.append((path, len(package.index)))
        yield pa.RecordBatch.from_pydict({"path": pa.array([p for p, _ in done], pa.string()),
                                          "records": pa.array([n for _, n in done], pa.int64())})

    store, place = open_store(folder)
    store.create_dir(place)
    rows = mark_revisits(pages.select("page_id", "url", "html"))
    return stored(rows.mapInArrow(write, "path string, records long"), "packages")


def read_packages(packages: DataFrame, fields: tuple[str, ...] = tuple(RECORDS.names),
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the packages at `path`: the columns of RECORDS that `fields` names.

    The indexes are read first. Neighbouring records then form ranges of about `range_bytes`, which are
    dealt out over all tasks, so a large package is read by many.
    """
    ranges = "path string, offset long, lengths array<long>"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = open_store(path)
                out: list[tuple[int, list[int]]] = []
                with store.open_input_file(place) as source:
                    members = package_members(source, source.size())
                    if members[ARCHIVE].method or members[INDEX].method:
                        raise ValueError(f"{path}: the archive is compressed as a whole")
                    source.seek(members[INDEX].offset)
                    for line in source.read(members[INDEX].size).splitlines():
                        record = json.loads(line)
                        if not out or sum(out[-1][1]) >= range_bytes:
                            out.append((members[ARCHIVE].offset + record["offset"], []))
                        out[-1][1].append(record["length"])
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(out), pa.string()), "offset": pa.array([a for a, _ in out], pa.int64()),
                    "lengths": pa.array([x for _, x in out], pa.list_(pa.int64()))})

    names = list(fields)
    schema = T.StructType([RECORDS[n] for n in names])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, place = open_store(part["path"])
                with store.open_input_file(place) as source:
                    source.seek(part["offset"])
                    data, at, rows = source.read(sum(part["lengths"])), 0, []
                for length in part["lengths"]:
                    record = parse_record(zlib.decompress(data[at:at + length], 31))
                    rows.append({n: record[n] for n in names})
                    at += length
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return packages.select("path").repartition("path").mapInArrow(locate, ranges) \
        .repartition("path", "offset").mapInArrow(fetch, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write packages for the pages into the shared work folder."""
    return write_packages(pages, work_dir(pages.sparkSession, "archives"))
