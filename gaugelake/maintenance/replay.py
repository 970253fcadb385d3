"""Recover readings from dead letters that have only formatting errors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.rules import is_accepted
from gaugelake.operators import parsing
from gaugelake.operators.columns import with_computed_columns
from gaugelake.sources.folder_table import PartitionedTable, new_change_id
from gaugelake.sources.workspace import materialize


def repaired(letters: DataFrame) -> DataFrame:
    """Parse dead letters and apply unambiguous repairs to their fields.

    Repairs cover padding and ASCII case in device type and status, values given as quoted plain
    decimals, and timestamps given as epoch seconds or milliseconds.
    """
    value_text = F.from_json("raw_json", "value string")["value"]
    parsed = with_computed_columns(
        parsing.parse_payloads(letters),
        value_text=F.when(F.isnull("value"), value_text),
    )
    quoted_value = F.col("value_text")
    timestamp = F.col("timestamp")
    numeric_value = F.when(
        quoted_value.rlike(r"^-?\d+(\.\d+)?\z"), quoted_value.try_cast("double")
    )
    event_time = (
        F.when(
            timestamp.rlike(r"^\d{10}\z"),
            F.timestamp_seconds(timestamp.try_cast("long")),
        )
        .when(
            timestamp.rlike(r"^\d{13}\z"),
            F.timestamp_millis(timestamp.try_cast("long")),
        )
        .otherwise(F.col("event_time"))
    )
    repairs = {
        "device_type": F.translate(
            F.trim("device_type"), ascii_uppercase, ascii_lowercase
        ),
        "status": F.translate(F.trim("status"), ascii_lowercase, ascii_uppercase),
        "value": F.coalesce("value", numeric_value),
        "event_time": event_time,
    }
    return parsed.withColumns(repairs).drop("value_text")


def replay(
    letters: DataFrame, lake: PartitionedTable, remaining: PartitionedTable
) -> None:
    """Append repaired readings to ``lake`` and unrecoverable dead letters to ``remaining``.

    Recovered dead letters are recorded in a ledger alongside the lake. A replay processes only rows
    in neither the ledger nor ``remaining``, preserving duplicate counts, so dead letters may arrive
    in any order.
    """
    lake.finish_pending_change()
    ledger = lake.ledger("replayed", remaining.schema, remaining.folder_columns)
    pending = letters.select(remaining.schema.names)
    if ledger.root.exists() or remaining.root.exists():
        pending = materialize(
            _exclude_replayed(pending, ledger.read().union(remaining.read()))
        )
        if pending.isEmpty():
            return
    parsed = materialize(repaired(pending))
    is_recovered = is_accepted()
    side_outputs = [
        (remaining, parsed.filter(~is_recovered)),
        (ledger, parsed.filter(is_recovered)),
    ]
    lake.append(parsing.filter_accepted(parsed), new_change_id(), side_outputs)


def _exclude_replayed(letters: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the multiset difference, skipping dates whose checksums match to reduce the shuffle."""
    checksum = F.xxhash64(F.to_json(F.struct("*")), "rejected_at").cast("decimal(20)")
    signed_checksums = letters.select(
        "rejected_date", checksum.alias("checksum")
    ).union(replayed.select("rejected_date", -checksum))
    checksum_diffs = signed_checksums.groupBy("rejected_date").agg(
        F.sum("checksum").alias("balance")
    )
    changed_days = [
        day for day, _ in checksum_diffs.filter(F.col("balance") != 0).collect()
    ]
    is_changed_day = F.col("rejected_date").isin(changed_days)
    return letters.filter(is_changed_day).exceptAll(replayed.filter(is_changed_day))
