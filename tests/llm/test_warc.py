"""Test WARC round trips, deterministic output, file rollover and corruption on synthetic pages."""

import base64
import gzip
import hashlib
import re
from random import Random

import pytest

from tests.llm.samples import generate_words
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.warc import WarcLayout, read_warc, write_warc

SMALL_FILE_LAYOUT = WarcLayout(shard_payload_bytes=40_000, max_file_bytes=6000)
ADVERSARIAL_PAYLOAD = "é\U0001f33f\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def table(spark, rows):
    pages_df = make_df(spark, "page_id long, url string, html string", rows)
    return pages_df.selectExpr(
        "*", "0 AS shard", "0 AS payload", "0 AS original", "0 AS size"
    )


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_archives(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def pages():
    rng = Random(11)
    bodies = [" ".join(generate_words(rng, 100)) for _ in range(70)]
    bodies += ["<p>same</p>"] * 40 + [
        None,
        "",
        ADVERSARIAL_PAYLOAD,
        " ".join(generate_words(rng, 30_000)),
    ]
    rng.shuffle(bodies)
    return [
        (n**3 - 50, f"https://site.example/{n}", body) for n, body in enumerate(bodies)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, pages, tmp_path
):
    edge_case_rows = [*pages[:5], (pages[0][0], None, None), (None, None, "no id")]
    archive_dir = str(tmp_path / "the archive")
    write_warc(table(spark, pages + edge_case_rows), archive_dir, SMALL_FILE_LAYOUT)
    max_id_by_html = {html or "": page_id for page_id, _, html in pages}
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        stored_payload = payload if original_id == page_id else None
        expected.append(
            (
                page_id,
                url,
                *type_and_ref,
                len(payload),
                sha1_base32(payload),
                stored_payload,
            )
        )
    assert (
        collect_sorted_rows(read_warc(spark, archive_dir).drop("file_name")) == expected
    )


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, pages, tmp_path):
    manifest_df = write_warc(
        table(spark, pages), str(tmp_path / "a"), SMALL_FILE_LAYOUT
    )
    write_warc(
        table(spark, pages[::-1]).repartition(7), str(tmp_path / "b"), SMALL_FILE_LAYOUT
    )
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b") and not list(
        tmp_path.glob("a/.*.open")
    )

    manifest_rows = manifest_df.orderBy("file_name").collect()
    assert {row.file_name: row.n_bytes for row in manifest_rows} == {
        name: len(data) for name, data in files.items()
    }
    assert all(row.n_bytes <= 6000 or row.n_records == 1 for row in manifest_rows)
    assert len({name[:12] for name in files}) > 1 < len({name[13:] for name in files})

    warc_bytes = b"".join(map(gzip.decompress, files.values()))
    assert list(map(int, re.findall(rb"\nPage-ID: (.*)\r", warc_bytes))) == [
        page[0] for page in pages
    ]
    record_ids = re.findall(rb"WARC-Record-ID: (<urn:uuid:.{36}>)", warc_bytes)
    assert len(set(record_ids)) == len(pages) + len(files)
    assert set(re.findall(rb"WARC-Refers-To: (.*)\r", warc_bytes)) < set(record_ids)


def test_small_payloads_can_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, None, "ab"),
        (2, "", "ab"),
        (3, "http://a/é\r\nX: y", "abc"),
        (4, "b", "abc"),
    ]
    write_warc(table(spark, rows), str(tmp_path), WarcLayout(min_revisit_bytes=3))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)).select("page_id", "url", "refers_to")
    ) == [
        (1, "urn:page:1", None),
        (2, "urn:page:2", None),
        (3, "http://a/%C3%A9%0D%0AX:%20y", 4),
        (4, "b", None),
    ]


def test_reads_only_files_in_manifest_and_detects_corruption(spark, pages, tmp_path):
    (tmp_path / "pages-000009-0000.warc.gz").write_bytes(b"left by a crashed run")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(table(spark, pages), str(tmp_path))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(table(spark, pages[:1]), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == len(pages)

    file = tmp_path / "pages-000000-0000.warc.gz"
    file.write_bytes(file.read_bytes()[:-100])
    with pytest.raises(Exception, match="differs from its manifest"):
        read_warc(spark, str(tmp_path)).count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_warc(table(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
