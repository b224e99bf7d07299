"""Test WARC reading and writing with round trips and hand-built archives. All records and corruption are synthetic."""

import io
import struct

import pytest
import zstandard

from tests.llm.examples import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tracemill.llm.warc import read_archives, write_archives
from tracemill.llm.warc_format import read_records

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"warc-target-uri: http://example.org/\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )


def compressed(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read(archive: bytes) -> list:
    return list(read_records(io.BytesIO(archive), max_record_bytes=10**6))


@pytest.mark.parametrize("stored", [bytes, compressed])
def test_reads_raw_or_compressed_dictionary_frame(stored):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(seed, 30).encode() for seed in range(200)]
    )
    dict_frame = make_skippable_frame(0x184D2A5D, stored(dictionary.as_bytes()))
    extension_frame = make_skippable_frame(0x184D2A51, b"ignored")
    record_frame = compressed(RECORD, dict_data=dictionary)
    first, second = read(
        dict_frame
        + record_frame
        + extension_frame
        + compressed(RECORD, dict_data=dictionary, write_content_size=False)
    )
    assert (first.offset, second.offset) == (
        len(dict_frame),
        len(dict_frame + record_frame + extension_frame),
    )
    assert first.payload == second.payload == b"hello"
    assert first.headers["note"] == "folded line"
    assert read(record_frame)[0].error


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (compressed(RECORD.replace(b"Length: 5", b"Length: 4")), "Content-Length 4"),
        (compressed(RECORD.replace(b"Length: 5", b"Length: 6")), "Content-Length 6"),
        (
            compressed(RECORD.replace(b"Length: 5", b"Length: -5")),
            "content-length is malformed",
        ),
        (
            compressed(RECORD.replace(b"Note", b"Content-Length")),
            "content-length is repeated",
        ),
        (compressed(RECORD + RECORD), "one record"),
        (compressed(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (compressed(RECORD.replace(b"WARC-Date", b"Date")), "warc-date is missing"),
        (
            compressed(RECORD.replace(b"2020-01-02T", b"yesterday ")),
            "warc-date is malformed",
        ),
        (
            compressed(RECORD.replace(b"resource", b"revisit")),
            "warc-profile is missing",
        ),
        (compressed(RECORD.replace(b"Note:", b"Note")), "not a field"),
        (compressed(RECORD.replace(b"hello", b"jello")), "warc-block-digest"),
        (compressed(RECORD[:60]), "header does not end"),
        (compressed(bytes(2 * 10**6)), "longer than"),
        (compressed(RECORD)[:-4] + b"junk", "checksum"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_and_adjacent_records_are_read(damaged, complaint):
    before, corrupt, after = read(compressed(RECORD) + damaged + compressed(RECORD))
    assert complaint in corrupt.error
    assert before.payload == after.payload == b"hello"


def test_truncated_frame_is_reported_at_any_offset():
    record_frame = compressed(RECORD)
    for length in range(1, len(record_frame)):
        assert [
            record.error is None
            for record in read(record_frame + record_frame[:length])
        ] == [True, False]


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a b.warc.zst").write_bytes(compressed(RECORD) + b"junk")
    (tmp_path / "empty.warc.zst").touch()
    for streaming_threshold in (0, 2**20):
        records_df = read_archives(
            spark, str(tmp_path), strict=False, streamed_from_bytes=streaming_threshold
        )
        assert_rows_equal(
            records_df.select("payload", "error"),
            [(b"hello", None), (None, "no Zstandard frame begins here")],
        )
    with pytest.raises(Exception, match="DamagedArchive"):
        read_archives(spark, str(tmp_path)).collect()


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = f"\r\n\r\nWARC/1.1\r\n{generate_text(0, 300_000)}"
    responses = [
        (page_id, f"<p>{generate_text(page_id, 200)}</p>")
        for page_id in range(100, 300)
    ]
    responses += [
        (3, large_html),
        (3, large_html),
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, ""),
        (8, long_html),
        (None, "nameless"),
    ]
    revisits = [(1, large_html), (2, large_html), (None, large_html)]
    urls = {1: None, 4: "http://example.org/ä b\r\nInjected: 1"}
    rows = [
        (page_id, urls.get(page_id, "http://example.org/"), html)
        for page_id, html in responses + revisits
    ]
    write_archives(make_pages_df(spark, rows).coalesce(2), f"{tmp_path}/crawl")

    records = (
        read_archives(spark, f"{tmp_path}/crawl")
        .selectExpr("bigint(headers['page-id']) AS id", "*")
        .collect()
    )
    assert_rows_equal(
        [(record.id, record.record_type, record.payload) for record in records],
        [(page_id, "response", (html or "").encode()) for page_id, html in responses]
        + [(page_id, "revisit", None) for page_id, _ in revisits],
    )
    records_by_id = {record.id: record for record in records}
    assert {record.refers_to for record in records} == {
        None,
        records_by_id[3].record_id,
    }
    assert records_by_id[1].target_uri == "about:blank"
    assert (
        records_by_id[4].target_uri
        == "http://example.org/%C3%A4%20b%0D%0AInjected:%201"
    )

    record_count = 0
    for archive in (
        path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.zst")
    ):
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressed = (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(archive, read_across_frames=True)
            .read()
        )
        record_count += decompressed.count(b"\r\nWARC-Type: ")
    assert record_count == len(rows)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/crawl")
    assert read_archives(spark, f"{tmp_path}/crawl").collect() == []
