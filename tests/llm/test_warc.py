"""Derived WARC records, and their round trip through files; the archive is made up."""

import gzip
import hashlib
import zlib

from tallyframe.llm import warc


def _record(kind, number, block, **more):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", "WARC-Target-URI: http://a.example/é", "WARC-Date: 2024-01-01T00:00:00Z"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in more.items()] + [f"Content-Length: {len(block)}"]
    return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive():
    latin = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nServer: x\r\n\r\n<p>caf\xe9 &amp;\r\n\r\nbar<p>2".encode("latin-1")
    plain = b"HTTP/1.1 200 OK\r\ncontent-type: text/plain\r\n\r\na <b> c"
    return [
        _record("warcinfo", 0, b"software: x\r\n"),
        _record("response", 1, latin, WARC_Payload_Digest="sha1:KEPT"),
        _record("request", 2, b"GET / HTTP/1.1\r\n\r\n"),
        _record("response", 3, plain),
        _record("response", 4, b"HTTP/1.1 204 No Content\r\n\r\n"),
    ]


def test_derivatives_keep_links_headers_and_digests(spark, tmp_path):
    (tmp_path / "in.warc").write_bytes(b"".join(_archive()))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in _archive()))
    for name in ("in.warc", "two.warc.gz"):
        records = warc.read_warc(spark, str(tmp_path / name))
        assert records.count() == 5
        rows = warc.derive_records(warc.responses(records)).collect()
        text = {r["refers_to"]: r for r in rows if r["warc_type"] == "conversion"}
        meta = {r["refers_to"]: r for r in rows if r["warc_type"] == "metadata"}
        assert {k: r["block"] for k, r in text.items()} == {"<urn:uuid:1>": "café & bar\n2", "<urn:uuid:3>": "a <b> c", "<urn:uuid:4>": ""}
        assert meta["<urn:uuid:1>"]["block"].split("\r\n") == [
            f"conversion: {text['<urn:uuid:1>']['record_id']}", "source-payload-digest: sha1:KEPT", "source-http: HTTP/1.1 200 OK",
            "source-http: Content-Type: text/html; charset=latin-1", "source-http: Server: x", "",
        ]
        assert text["<urn:uuid:3>"]["payload_digest"] == "sha256:" + hashlib.sha256(b"a <b> c").hexdigest()
        assert {r["target_uri"] for r in rows} == {"http://a.example/é"}


def test_bodies_kept_as_sent_are_decoded(spark, tmp_path):
    page = "<p>caf\u00e9<p>two".encode()
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    both = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    raw = zlib.compress(page)[2:-4]
    bodies = [(both, chunks), (both, page), ("Content-Encoding: deflate", zlib.compress(page)), ("content-encoding: deflate", raw)]
    records = [_record("response", i, f"HTTP/1.1 200 OK\r\n{h}\r\n\r\n".encode() + b) for i, (h, b) in enumerate(bodies)]
    (tmp_path / "sent.warc").write_bytes(b"".join(records))
    rows = warc.derive_records(warc.responses(warc.read_warc(spark, str(tmp_path / "sent.warc")))).where("warc_type = 'conversion'").collect()
    assert [r["block"] for r in rows] == ["caf\u00e9\ntwo"] * 4


def test_written_records_read_back(spark, tmp_path):
    (tmp_path / "in.warc").write_bytes(b"".join(_archive()))
    derived = warc.derive_records(warc.responses(warc.read_warc(spark, str(tmp_path / "in.warc"))))
    warc.write_warc(derived, str(tmp_path / "out"))
    back = warc.read_warc(spark, str(tmp_path / "out"))
    got = {(warc_id, bytes(block).decode()) for warc_id, block in back.select(warc.header(back["headers"], "WARC-Record-ID"), "block").collect()}
    assert got == {(r["record_id"], r["block"]) for r in derived.collect()}


def test_odd_responses(spark):
    schema = "record_id string, target_uri string, date string, payload_digest string, http_headers string, payload binary, block string"
    rows = [(None,) * 7, ("a", None, None, None, None, b"\xff<p>" + b"x" * 300_000, "clash"), ("a", "u", "d", "p", "h", b"", None)]
    derived = warc.derive_records(spark.createDataFrame(rows, schema)).collect()
    assert len(derived) == 6 and all(r["block"] is not None for r in derived if r["refers_to"])
    assert warc.derive_records(spark.createDataFrame([], schema)).count() == 0
