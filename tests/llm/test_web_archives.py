import gzip
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swayline.llm.capture_index import build_capture_index, merge_runs, url_key
from swayline.llm.warc import parse_captures, read_archives, write_archives
from tests.helpers import START, row_multiset
from tests.llm.corpus import CONFLICTING_COLUMNS


def pages(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id long, url string, html string, seen timestamp_ntz"
    )
    return df.select(
        "*",
        *(F.lit(0).alias(name) for name in (*CONFLICTING_COLUMNS, "text", "original")),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 20))), max_size=9))
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(merge_runs([sorted(run) for run in runs])) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://user@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.org/?", "org,example)/"),
        ("About:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_pages_round_trip_and_duplicates_become_revisits(spark, work):
    # Synthetic payload that mimics a WARC record header.
    html = "\ufeffé\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (7, "http://a/é \r\nPage-ID: 1", html),
        (3, "http://a/", html),
        (3, "http://a/", html),
        (None, "http://b/", html),
        (None, "http://c/", "no id"),
        (5, None, None),
        (4, "", ""),
    ]
    write_archives(pages(spark, [(*row, None) for row in rows]), work / "out")
    records_df = read_archives(spark, (work / "out").path)

    size = len(html.encode())
    payload = F.col("payload").cast("string")
    columns = "page_id", "url", "record_type", "payload_bytes", "refers_to", payload
    assert row_multiset(records_df.select(*columns)) == Counter(
        [
            (7, "http://a/%C3%A9%20%0D%0APage-ID:%201", "revisit", size, 3, None),
            *[(3, "http://a/", "response", size, None, html)] * 2,
            (None, "http://b/", "revisit", size, 3, None),
            (None, "http://c/", "response", 5, None, "no id"),
            (5, "about:blank", "revisit", 0, 4, None),
            (4, "about:blank", "response", 0, None, ""),
        ]
    )
    assert (
        records_df.filter("page_id = 5").first().payload_digest
        == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), work / "out")


def test_small_payloads_skip_deduplication_and_large_payloads_are_valid_gzip(
    spark, work
):
    rows = [(n, "http://a/", "x", None) for n in range(4)]
    html = F.repeat("html", F.when(F.col("page_id") < 2, 2**24).otherwise(1))
    write_archives(
        pages(spark, rows).withColumn("html", html), work / "out", min_revisit_bytes=2
    )

    index_df = build_capture_index(spark, (work / "out").path)
    assert sorted(
        index_df.select("page_id", "payload_bytes", "refers_to").collect()
    ) == [
        (0, 2**24, None),
        (1, 2**24, 0),
        (2, 1, None),
        (3, 1, None),
    ]
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(work.path).glob("out/*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 4


def test_captures_are_ordered_and_numbered_across_range_partitions(spark, work):
    def make_url(n):
        return "http://hot.example/" if n % 2 else f"https://site{n % 14}.example/"

    rows = [
        (n, make_url(n), f"page {n % 50}", START + timedelta(hours=n * 37 % 40))
        for n in range(300)
    ]
    write_archives(pages(spark, rows), work / "out", "seen", records_per_archive=25)
    index = sorted(
        build_capture_index(spark, (work / "out").path, captures_per_range=30).collect()
    )

    expected, capture_counts = [], Counter()
    for key, captured_at, page_id in sorted(
        (url_key(url), ts, n) for n, url, _, ts in rows
    ):
        capture_counts[key] += 1
        expected.append((key, captured_at, page_id, capture_counts[key]))
    assert [
        (r.url_key, r.captured_at, r.page_id, r.capture_no) for r in index
    ] == expected
    assert len({row.part for row in index if row.url_key == "example,hot)/"}) >= 5
    for row in index[::29]:
        record = (Path(work.path) / "out" / row.archive).read_bytes()[row.offset :][
            : row.length
        ]
        assert f"\r\nPage-ID: {row.page_id}\r\n".encode() in gzip.decompress(record)


def test_truncated_or_corrupt_archive_raises(spark, work):
    write_archives(
        pages(spark, [(1, "http://a/", "hello", None)]).coalesce(1), work / "out"
    )
    content = b"".join(
        file.read_bytes() for file in Path(work.path).glob("out/*.warc.gz")
    )
    with pytest.raises(ValueError, match="ends within"):
        list(parse_captures("cut", content[:-5]))
    with pytest.raises(ValueError, match="digest"):
        list(
            parse_captures(
                "changed", gzip.compress(gzip.decompress(content).replace(b"ll", b"LL"))
            )
        )


def test_empty_input_returns_empty_index(spark, work):
    write_archives(pages(spark, []), work / "out")
    assert build_capture_index(spark, (work / "out").path).collect() == []
