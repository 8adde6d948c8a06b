"""Archives are read back as they were written, and damage is noticed. Pages are made up."""

import hashlib
import io

import pytest
from pyspark.sql import functions as F

from readership.llm import warc


def test_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x y", long), (2, "http://a.example/\r\nX: 1", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "\r\n\r\n"), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    archives = warc.write_archives(pages, str(tmp_path / "w"), archive_bytes=500)
    out = {r.id: r for r in warc.read_archives(archives, str(tmp_path / "w")).collect()}
    assert len(out) == len(rows) and archives.count() > 2
    readers = warc.read_archives(archives, str(tmp_path / "w")).select(F.spark_partition_id()).distinct().count()
    assert readers > 1
    for i, url, html in rows:
        r, payload = out[None if i is None else str(i)], (html or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (url or "", len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "2") if i == 1 else ("response", None))
        assert (r.payload is None) if i == 1 else bytes(r.payload) == payload
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "e")), str(tmp_path / "e")).count() == 0


def test_damage_is_noticed():
    whole = warc.record(1, "u", b"x" * 3000, None, "1970-01-01T00:00:00Z")
    assert [r["id"] for r in warc.read(io.BytesIO(whole * 3))] == ["1"] * 3
    with pytest.raises(ValueError):
        list(warc.read(io.BytesIO(whole[:-20])))
    import gzip
    altered = gzip.compress(gzip.decompress(whole).replace(b"xxx", b"xyx", 1))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read(io.BytesIO(altered)))
