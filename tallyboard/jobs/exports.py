"""Ingest reseller CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    min_by,
    sha2,
    struct,
    substring,
)

from tallyboard.operators.frames import cast_decimals_to_double
from tallyboard.operators.joins import lookup_join
from tallyboard.session import cached, materialize, scratch_folder
from tallyboard.sources.csv_records import ACCEPTED, parse_records
from tallyboard.sources.incremental import BatchTable
from tallyboard.sources.schemas import SALES
from tallyboard.sources.tables import read_table

ACCEPTED_RECORDS_SCHEMA = {"record_id": "bigint", **SALES}
REJECTED_RECORDS_SCHEMA = {
    "record_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "raw_text": "string",
    "verdict": "string",
}

# A file's fingerprint sums its lines' SHA-256 digests in nine 28-bit chunks.
_PIECES, _HEX_DIGITS = 9, 7


class ExportStore:
    """Storage for the typed rows ingested from exports and for quarantined records."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.accepted = BatchTable(spark, f"{root}/accepted", ACCEPTED_RECORDS_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", REJECTED_RECORDS_SCHEMA
        )

    def load(self, records: DataFrame) -> None:
        """Parse raw records and append each to the accepted or quarantine table if absent."""
        is_accepted = col("verdict") == ACCEPTED
        with cached(parse_records(records)) as parsed:
            # Filter by ID range so the lookup of existing records can skip unrelated files.
            in_range = col("record_id").between(
                *parsed.agg(F.min("record_id"), F.max("record_id")).first()
            )
            for table, condition in (
                (self.accepted, is_accepted),
                (self.quarantine, ~is_accepted),
            ):
                existing = table.read().filter(in_range)
                table.append(
                    parsed.filter(condition).join(existing, "record_id", "left_anti")
                )

    def verdicts(self) -> DataFrame:
        """Return all stored records; report columns are null unless ``verdict`` is ``ok``."""
        accepted = self.accepted.read().withColumn("verdict", lit(ACCEPTED))
        all_records = accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_records.select("record_id", "verdict", *SALES)


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Match each file to the earliest received file with the same multiset of lines.

    Files are compared by a sum of line digests. The sum ignores order, detects duplicate lines
    and supports partial aggregation, so no file is ever sorted or collected in a single task.
    """
    # The prefix distinguishes an empty line from a null one.
    line = coalesce(concat(lit(">"), "raw_text"), lit(""))
    chunk_sums = [
        F.sum(
            conv(substring("digest", 1 + n * _HEX_DIGITS, _HEX_DIGITS), 16, 10).cast(
                "long"
            )
        )
        for n in range(_PIECES)
    ]
    files = materialize(
        records.withColumn("digest", sha2(line, 256))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.min("received_at").alias("received_at"),
            concat_ws(",", *chunk_sums).alias("fingerprint"),
        )
    )
    dedup_keys = ["line_count", "fingerprint"]
    first_file = min_by("file_name", struct("received_at", "file_name"))
    originals = files.groupBy(*dedup_keys).agg(first_file.alias("original_file"))
    return lookup_join(files, originals, dedup_keys).select(
        "file_name",
        "line_count",
        "received_at",
        "original_file",
        (col("original_file") != col("file_name")).alias("is_resend"),
    )


def export_csv_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reseller records into the typed fact schema and quarantine invalid records."""
    store = ExportStore(spark, scratch_folder(spark, "exports"))
    store.load(read_table(spark, data_dir, "order_exports"))
    return cast_decimals_to_double(store.verdicts())


def export_resent_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export files, flagging duplicates that were resent under another name."""
    return find_duplicate_files(read_table(spark, data_dir, "order_exports"))
