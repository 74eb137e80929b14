"""Round-trip tests for ARC to WARC conversion on handcrafted files. All crawl data and corruption are synthetic."""

import gzip
import hashlib
import random
import uuid
import zlib

import pytest

from tests.llm.corpus import create_documents_df
from tillhouse.llm.arc_to_warc import convert_to_warc, get_http_header, list_captures
from tillhouse.llm.archives import read_arc, read_warc, write_records

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
# Mimics ARC and WARC record headers, so parsers must rely on declared lengths to find record boundaries.
ADVERSARIAL_PAYLOAD = (
    b"\nhttp://fake.test/ 1.1.1.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def make_version_block(version):
    content = b"%d 0 tester\nURL IP-address\n" % version
    extra_fields = b" 200 - - 0 a.arc" * (version == 2)
    return b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain%s %d\n%s\n" % (
        extra_fields,
        len(content),
        content,
    )


def make_arc_record(url, content, date=b"19961104142103", fields=b"text/html"):
    return b"%s 192.0.2.7 %s %s %d\n%s\n" % (url, date, fields, len(content), content)


def write_files(folder, **files):
    folder.mkdir()
    for name, content in files.items():
        (folder / f"{name}.arc").write_bytes(content)
    return str(folder)


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    v1_records = [
        make_version_block(1),
        make_arc_record(
            b"http://a.test/with space",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
            b"199701020304",
            b"text/html; charset=x",
        ),
        *[make_arc_record(b"http://a.test/small", HTTP_HEADERS + b"s" * 99)] * 2,
        *[make_arc_record(b"http://a.test/edge", HTTP_HEADERS + b"e" * 100)] * 2,
        make_arc_record(b"http://a.test/empty", HTTP_HEADERS),
        make_arc_record(b"ftp://a.test/file", ADVERSARIAL_PAYLOAD, fields=b"no-type"),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(
            b"http://b.test/",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
            fields=b"text/html 302 f00d /moved 209 b.arc",
        ),
    ]
    arc_df = read_arc(
        spark,
        write_files(
            tmp_path / "arc",
            old=b"".join(v1_records),
            new=b"".join(map(gzip.compress, v2_records)),
            none=b"",
        ),
    )
    convert_to_warc(
        arc_df.selectExpr("*", "1 AS digest", "2 AS original"), str(tmp_path / "warc")
    )
    warc_df = read_warc(spark, str(tmp_path / "warc"))

    records_by_id = {row.headers["warc-record-id"]: row for row in warc_df.collect()}
    assert len(records_by_id) == len(v1_records + v2_records)
    for source in arc_df.collect():
        row = records_by_id[
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source.file}#{source.offset}')}>"
        ]
        assert row.http_head == source.http_head
        assert row.payload == (
            b"" if row.headers["warc-type"] == "revisit" else source.payload
        )
        assert (
            row.headers["warc-block-digest"]
            == f"sha256:{hashlib.sha256(row.http_head + row.payload).hexdigest()}"
        )
    headers_by_url = {
        row.headers.get("warc-target-uri"): row.headers
        for row in records_by_id.values()
    }
    assert headers_by_url[None]["warc-type"] == "warcinfo"
    assert headers_by_url["ftp://a.test/file"]["warc-type"] == "resource"
    assert headers_by_url["http://b.test/"]["arc-location"] == "/moved"
    assert (
        headers_by_url["http://a.test/with%20space"]["warc-date"]
        == "1997-01-02T03:04:00Z"
    )
    assert (
        headers_by_url["http://a.test/with%20space"]["warc-payload-digest"]
        == f"sha256:{hashlib.sha256(ADVERSARIAL_PAYLOAD).hexdigest()}"
    )

    captures = list_captures(warc_df, server=get_http_header("server")).collect()
    assert {row.server for row in captures} == {"café"}
    actual = [
        (row.url, row.record_type, row.payload_bytes, row.original and row.original.url)
        for row in captures
    ]
    assert sorted(actual) == [
        ("http://a.test/edge", "response", 100, None),
        ("http://a.test/edge", "revisit", 100, "http://a.test/edge"),
        ("http://a.test/empty", "response", 0, None),
        *[("http://a.test/small", "response", 99, None)] * 2,
        (
            "http://a.test/with%20space",
            "revisit",
            len(ADVERSARIAL_PAYLOAD),
            "http://b.test/",
        ),
        ("http://b.test/", "response", len(ADVERSARIAL_PAYLOAD), None),
    ]


def test_corrupt_records_are_reported_and_fail_conversion(spark, tmp_path):
    valid_record = make_arc_record(b"http://a.test/", HTTP_HEADERS + b"fine")
    files = {
        "junk": make_version_block(1) + b"junk\nmore junk\n" + valid_record,
        "short": make_version_block(1) + valid_record + valid_record[:-9],
        "cut": gzip.compress(make_version_block(1) + valid_record)
        + gzip.compress(valid_record)[:20],
    }
    arc_df = read_arc(spark, write_files(tmp_path / "arc", **files))
    counts_df = (
        arc_df.groupBy("file")
        .agg({"problem": "count", "url": "count"})
        .select("count(problem)", "count(url)")
    )
    assert [tuple(row) for row in counts_df.collect()] == [(1, 2)] * 3
    with pytest.raises(Exception, match="at offset"):
        convert_to_warc(arc_df, str(tmp_path / "warc"))
    assert not (tmp_path / "warc").exists()


def test_reads_large_empty_padded_and_unaligned_gzip_members(spark, tmp_path):
    payloads = [
        random.Random(0).randbytes(100_000),
        b"x" * (20 << 20),
        b"",
        ADVERSARIAL_PAYLOAD,
    ]
    records = [
        make_version_block(1),
        *(
            make_arc_record(b"http://a.test/", HTTP_HEADERS + payload)
            for payload in payloads
        ),
    ]
    arc_bytes = b"".join(records)
    files = {
        "single": gzip.compress(arc_bytes, 1),
        "padded": b"".join(
            gzip.compress(record, 1) + bytes(9) + gzip.compress(b"") + bytes(3)
            for record in records
        ),
        "across": b"".join(
            gzip.compress(arc_bytes[offset : offset + 70_001], 1)
            for offset in range(0, len(arc_bytes), 70_001)
        ),
    }
    arc_df = read_arc(spark, write_files(tmp_path / "arc", **files)).filter(
        "offset > 0 OR problem IS NOT NULL"
    )
    actual = arc_df.selectExpr("offset", "sha2(payload, 256)", "problem").collect()
    offsets = [sum(map(len, records[:count])) for count in range(1, len(records))]
    expected = [
        (offset, hashlib.sha256(payload).hexdigest(), None)
        for offset, payload in zip(offsets, payloads)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected * len(files))


def test_reports_gzip_checksum_mismatch_and_trailing_garbage(spark, tmp_path):
    header_member = gzip.compress(make_version_block(1))
    record_member = gzip.compress(
        make_arc_record(b"http://a.test/", HTTP_HEADERS + b"fine")
    )
    files = {
        "checksum": header_member + record_member[:-8] + bytes(4) + record_member[-4:],
        "junk": header_member + b"junk",
    }
    corrupt_rows = (
        read_arc(spark, write_files(tmp_path / "arc", **files))
        .filter("problem IS NOT NULL")
        .collect()
    )
    assert [row.problem.startswith("damaged compression") for row in corrupt_rows] == [
        True
    ] * len(files)


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    records = [b"", ADVERSARIAL_PAYLOAD, b"x" * (1 << 24)]
    write_records(
        create_documents_df(spark, [(r,) for r in records], "record binary").coalesce(
            1
        ),
        str(tmp_path / "out"),
        "warc",
    )
    (file,), members = (tmp_path / "out").glob("*.warc.gz"), []
    remaining = file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert sorted(members) == sorted([*records, b""])


def test_empty_input(spark, tmp_path):
    convert_to_warc(
        read_arc(spark, write_files(tmp_path / "arc")), str(tmp_path / "warc")
    )
    assert list_captures(read_warc(spark, str(tmp_path / "warc"))).isEmpty()
