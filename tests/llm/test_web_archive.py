"""Round trip of made-up pages through seekable archives."""

from __future__ import annotations

import hashlib
import io

import zstandard
from pyarrow import fs

from tessera.llm import web_archive as wa


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "FRAME_BYTES", 5000)
    monkeypatch.setattr(wa, "BUNDLE_BYTES", 2000)
    same, small = "é<p>\r\n\r\n" * 300, "<p>small</p>"
    html = {1: same, 2: None, 3: "", 4: small, 5: small, 6: same, 7: same, 8: "x" * 70_000, 9: "Content-Length: 3\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://h/{i}", t, "x") for i, t in html.items()],
                                  "page_id long, url string, html string, digest string").repartition(2)
    index = wa.write_archives(pages, str(tmp_path / "archive"))
    got = {r.record_id: r for r in wa.read_archives(index).collect()}
    assert set(got) == {str(i) for i in html}
    for i, text in html.items():
        r, payload = got[str(i)], (text or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = i in (1, 6)
        assert (r.record_type, r.refers_to) == (("revisit", "7") if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload
    path = index.first().bundle
    with fs.LocalFileSystem().open_input_stream(path, compression=None) as raw:
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw.read()), read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.read_archives(wa.write_archives(pages, str(tmp_path))).count() == 0
