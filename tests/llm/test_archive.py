import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugelake.llm import warc
from gaugelake.llm.archive import Archive
from gaugelake.llm.tables import PAGES_SCHEMA
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns
from tests.support import create_df

# Synthetic pages and records. One page attempts to inject additional WARC records.
ROWS = [
    (n, f"http://a.example/{n}", "<p>hot</p>" if n % 3 else generate_text(n, 20))
    for n in range(3, 60)
]
ROWS += [
    (100, None, None),
    (101, "http://a.example/\r\nWARC-Type: revisit", ""),
    (
        102,
        "http://é.example/",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 5\r\nContent-Length: 9\r\n\r\n🙂\x00",
    ),
    (103, "http://a.example/long", generate_text(1, 300_000)),
    (104, "http://a.example/twice", "twice"),
    (104, "http://a.example/twice", "twice"),
    (None, "http://a.example/no-id", "twice"),
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length:4\r\n\r\n"
    b"\x00\xfe\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def build_warc_records(spark, rows, **options):
    return warc.build_page_records(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)).repartition(3),
        **options,
    )


def write_archive(spark, records_df, path) -> Archive:
    archive = Archive(spark, path)
    archive.write(records_df)
    return archive


@pytest.mark.parametrize("least", [0, 6])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, as_if_large, tmp_path, least
):
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        canonical_id = min(
            i for i, _, other in ROWS if (other or "") == (html or "") and i is not None
        )
        refers_to = (
            canonical_id if canonical_id != page_id and len(payload) >= least else None
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id, refers_to, "revisit" if refers_to else "response", digest, payload
        ] += 1
    captures_df = write_archive(
        spark, build_warc_records(spark, ROWS, min_revisit_bytes=least), tmp_path
    ).captures()
    id_columns = [
        warc.field(name).cast("long") for name in ("Page-ID", "Refers-To-Page-ID")
    ]
    header_columns = map(warc.field, ["WARC-Type", "WARC-Payload-Digest"])
    assert to_multiset(captures_df, *id_columns, *header_columns, "payload") == expected
    stored_payloads = to_multiset(
        spark.read.parquet(str(tmp_path / "payloads")), "payload"
    )
    assert stored_payloads == Counter({((html or "").encode(),) for _, _, html in ROWS})


def test_records_round_trip_byte_for_byte_through_archive_and_warc_files(
    spark, tmp_path
):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    records_df = build_warc_records(spark, ROWS).union(
        warc.read_warc_files(spark, str(tmp_path / "foreign.warc"))
    )
    restored_df = write_archive(spark, records_df, tmp_path / "archive").records()
    warc.write_warc_files(restored_df, str(tmp_path / "files"), records_per_file=20)
    assert to_multiset(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == to_multiset(records_df)
    written = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    assert all(record in written for record in THIRD_PARTY_WARC.split(b"WARC/1.0"))


def test_detects_corrupted_payload(spark, tmp_path):
    write_archive(spark, build_warc_records(spark, ROWS[:3]), tmp_path / "sound")
    for name, overrides in [
        ("headers", {}),
        ("payloads", {"payload": F.lit(b"made-up damage")}),
    ]:
        df = spark.read.parquet(str(tmp_path / "sound" / name)).withColumns(overrides)
        df.write.parquet(str(tmp_path / "damaged" / name))
    with pytest.raises(PySparkException, match="lost or altered"):
        Archive(spark, tmp_path / "damaged").records().collect()


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:-3])
    with pytest.raises(PySparkException, match="cut.warc is not a whole WARC file"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_archive(spark, build_warc_records(spark, []), tmp_path).captures().count()
        == 0
    )
