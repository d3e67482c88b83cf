import base64
import hashlib

from churnwell.llm import archives


def archived(spark, scratch, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string")
    places = archives.write_archives(pages, scratch, **options)
    files = archives.build_index(places, scratch, block_rows=2)
    return pages, places, files


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, scratch):
    texts = ["<p>one</p>", None, "", "a\r\n\r\nb", "<p>one</p>", "ü" * 50_000, "<p>one</p>"]
    rows = [(i, f"http://Www.site{i % 2}.org/p?q={i}", t, "x") for i, t in enumerate(texts)]
    pages, _, files = archived(spark, scratch, rows)
    wanted = pages.select(archives.url_key("url").alias("url_key"), "page_id")
    got = {r["page_id"]: r for r in archives.read_records(archives.look_up(wanted, scratch, files), scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        first = [(t or "") for t in texts].index(text or "")
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert got[i]["payload"] == (data if first == i else b"")


def test_a_url_without_page_finds_all_its_captures(spark, scratch):
    _, _, files = archived(spark, scratch, [(i, "http://a.org/x" if i % 3 else None, str(i), "x") for i in range(20)])
    wanted = spark.createDataFrame([("org,a)/x", None), ("org,b)/", None)], "url_key string, page_id long")
    got = archives.look_up(wanted, scratch, files).collect()
    assert sorted(r["page_id"] for r in got) == [i for i in range(20) if i % 3]


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    _, places, files = archived(spark, scratch, [])
    assert places.count() == 0 and files == []
