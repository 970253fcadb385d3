"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed
by SHA-256 digest. ``headers`` stores each record's exact header bytes and payload digest. Joining
the tables reconstructs the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import warc
from gaugelake.llm.tables import materialise_lookup

_TABLE_SCHEMAS = {
    "headers": "header binary, address binary",
    "payloads": "address binary, payload binary",
}


class Archive:
    """A WARC archive stored at ``path`` on any Spark-accessible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def write(self, records: DataFrame) -> None:
        """Write ``header, payload`` records to a new archive. Fails if the archive already exists.

        Payloads with the same digest are compared in full before deduplication. Nulls are stored
        as empty bytes, duplicate records are preserved, and extra columns are ignored.
        """
        header, payload = (
            F.coalesce(name, F.lit(b"")).alias(name) for name in ("header", "payload")
        )
        records = records.select(header, payload).withColumn(
            "address", _content_address("payload")
        )
        self._write("headers", records.select("header", "address"))

        ref_counts = self._read("headers").groupBy("address").count()
        duplicate_addresses = materialise_lookup(
            ref_counts.filter(F.col("count") > 1).select("address")
        )
        payloads = records.select("address", "payload")
        if not duplicate_addresses.isEmpty():
            unique_payloads = payloads.join(duplicate_addresses, "address", "left_anti")
            payloads = unique_payloads.union(
                _deduplicate_payloads(
                    payloads.join(duplicate_addresses, "address", "left_semi")
                )
            )
        self._write("payloads", payloads)

    def records(self) -> DataFrame:
        """The ``header, payload`` that were stored. A lost or altered payload fails the job."""
        return self._with_payloads(self._read("headers"))

    def captures(self) -> DataFrame:
        """Read the records like ``records``, resolving each revisit to its referenced payload.

        A revisit that references a record outside this archive keeps its own empty payload.
        """
        headers = self._read("headers")
        refers_to = F.when(
            warc.field("WARC-Type") == "revisit", warc.field("WARC-Refers-To")
        )
        headers_with_target = headers.withColumn("target", refers_to)
        target_ids = headers_with_target.select("target").dropna().distinct()
        record_addresses = headers.select(
            warc.field("WARC-Record-ID").alias("target"), "address"
        )
        address_by_id = record_addresses.groupBy("target").agg(
            F.min("address").alias("found")
        )
        target_addresses = address_by_id.join(target_ids, "target")
        # Salt null join keys with non-matching hashes to avoid skew.
        salted_headers = headers_with_target.withColumn(
            "target", F.coalesce("target", F.md5("header"))
        )
        resolved = salted_headers.join(
            materialise_lookup(target_addresses), "target", "left"
        )
        address = F.coalesce("found", "address").alias("address")
        return self._with_payloads(resolved.select("header", address))

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        error_message = F.concat(
            F.lit("the archive has lost or altered the payload "), F.hex("address")
        )
        verified_payload = F.when(
            _content_address("payload") == F.col("address"), F.col("payload")
        )
        joined = headers.join(self._read("payloads"), "address", "left")
        return joined.select(
            "header",
            verified_payload.otherwise(F.raise_error(error_message)).alias("payload"),
        )

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.parquet(f"{self._path}/{table}", compression="zstd")

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{self._path}/{table}"
        )


def _content_address(payload_col: str) -> Column:
    return F.unhex(F.sha2(payload_col, 256))


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    error_message = F.concat(
        F.lit("different payloads have the digest "), F.hex("address")
    )
    unique_payload = F.when(F.count("*") == 1, F.first("payload")).otherwise(
        F.raise_error(error_message)
    )
    return payloads.distinct().groupBy("address").agg(unique_payload.alias("payload"))
