"""Clean history and horizon tables.

Clean history is the sales export with every key present and each id once. The export repeats
about one row in 250 (identical copies under one id) and has rare rows with a NULL key; those are
quarantined with a reason instead of being silently dropped.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.operators.sizing import partitions_for
from panelcast.session import new_run_dir, publish, published, shared_dir
from panelcast.sources.tables import SALES_HISTORY_SCHEMA, data_fingerprint, read_table

HISTORY_COLUMNS = ["id", "date", "country", "store", "product", "num_sold"]


def keys_present(df: DataFrame) -> DataFrame:
    """Rows whose country, store and product are all non-NULL."""
    cond = F.lit(True)
    for k in KEYS:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def null_key_reason() -> F.Column:
    """Why a row cannot enter clean history: the first NULL key, else NULL."""
    reason = F.lit(None).cast("string")
    for k in reversed(KEYS):
        reason = F.when(F.col(k).isNull(), F.lit(f"null_{k}")).otherwise(reason)
    return reason


MARKED_SLOTS = 1 << 20
"""Slots of 64 bits in which repeated rows are marked; a table of at most so many rows is broadcast."""

HASH_BITS = 40
"""Bits of a row's hash that are shuffled. Of 100 million different rows some 9,000 then share a hash and are compared in vain."""


IDS_TOGETHER = 1 << 12
"""Hashes of so many neighbouring ids lie side by side, so that the steps between them take hardly any room."""


def row_hash() -> F.Column:
    """A hash of ``HASH_BITS`` bits that copies of a row share: that of the id, or of the whole row where it has none."""
    number = F.coalesce("id", F.xxhash64(*HISTORY_COLUMNS))
    block = F.shiftrightunsigned(F.xxhash64(F.shiftright(number, IDS_TOGETHER.bit_length() - 1)), 64 - HASH_BITS)
    return block.bitwiseXOR(number.bitwiseAND(IDS_TOGETHER - 1)).bitwiseAND((1 << HASH_BITS) - 1)


PACKED_HASHES = 1_000_000
"""So many hashes at most are gathered before they are sent."""


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Sorted whole numbers (0 or more) as compressed steps, whose bytes of one weight lie together."""
    steps = np.diff(numbers.astype("<i8"), prepend=0)
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_sorted(data: bytes) -> np.ndarray:
    """The numbers given to :func:`pack_sorted`."""
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel().cumsum()


def repeated_hashes(hashes: DataFrame, bits: int, parts: int) -> DataFrame:
    """The values of the only column, ``_hash`` (0 or more, of ``bits`` bits), that occur more than once.

    Hashes are sorted before they are sent, since steps between them take a third of the room. Each of ``parts`` partitions gets
    a range of them.
    """

    def send(batches):
        def packed(held):
            found = np.sort(np.concatenate(held))
            ends = np.searchsorted(found, [((part + 1) << bits) // parts for part in range(parts)])
            pieces = [(part, pack_sorted(own)) for part, own in enumerate(np.split(found, ends[:-1])) if len(own)]
            return pd.DataFrame(pieces, columns=["part", "hashes"])

        held, n = [], 0
        for batch in batches:
            held.append(batch["_hash"].to_numpy())
            n += len(batch)
            if n >= PACKED_HASHES:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)

    def compare(batches):
        held = [unpack_sorted(data) for batch in batches for data in batch["hashes"]]
        if held:
            found = np.sort(np.concatenate(held))
            yield pd.DataFrame({"_hash": np.unique(found[1:][found[1:] == found[:-1]])})

    return (hashes.mapInPandas(send, "part int, hashes binary").repartitionById(parts, F.col("part"))
            .mapInPandas(compare, "_hash long"))


def clean_history(raw: DataFrame) -> DataFrame:
    """Clean history: keyed rows, each id once, NaN labels read as NULL.

    Rows that share an id are identical copies (the export's guarantee, checked by
    :func:`panelcast.operators.panel.duplicate_report`), so de-duplicating whole rows keeps each id
    once. Few rows have copies, so only hashes of all rows are shuffled: those that occur twice are marked in a
    bitmap of bounded size, and only marked rows are compared whole. Copies have equal hashes, so none is missed;
    a row that is marked by chance is compared in vain, and stays.
    """
    rows = (keys_present(raw)
            .select("id", "date", *KEYS, F.nanvl(F.col("num_sold"), F.lit(None).cast("double")).alias("num_sold"))
            .withColumn("_hash", row_hash()))
    slot = F.pmod("_hash", F.lit(MARKED_SLOTS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("_hash", 32), F.lit(64)).cast("int"))
    path = new_run_dir(raw.sparkSession, "repeated-rows")
    (repeated_hashes(rows.select("_hash"), HASH_BITS, partitions_for(raw))
     .groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits")).write.parquet(path))
    marks = F.broadcast(raw.sparkSession.read.parquet(path))
    tested = rows.withColumn("_slot", slot).join(marks, "_slot", "left")
    marked = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return tested.where(~marked).select(*HISTORY_COLUMNS).unionByName(tested.where(marked).select(*HISTORY_COLUMNS).distinct())


def quarantined_history(raw: DataFrame) -> DataFrame:
    """Rows kept out of clean history, each id once, with the reason."""
    return (raw.where(null_key_reason().isNotNull())
            .select(*HISTORY_COLUMNS, null_key_reason().alias("reason"))
            .distinct())


def load_clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean history of ``sales_history``, written once for each state of its files and then shared by all jobs.

    De-duplicating reads the export three times; a job that reads history several times, and every later
    job, scans the written table instead, with its filters and columns pushed into the scan.
    """
    home = f"{shared_dir(spark)}/panelcast-clean-history-{data_fingerprint(spark, tables_dir, ['sales_history'], {})}"
    folder = published(spark, home)
    if folder is None:
        folder = new_run_dir(spark, "clean-history")
        clean_history(read_table(spark, tables_dir, "sales_history")).write.option("compression", "zstd").parquet(folder)
        folder = publish(spark, home, folder)
    return spark.read.schema(SALES_HISTORY_SCHEMA).parquet(folder)


def load_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``sales_horizon`` keeping rows with every key present."""
    return keys_present(read_table(spark, tables_dir, "sales_horizon"))


def history_series(history: DataFrame) -> DataFrame:
    """Distinct series of a (clean) history table."""
    return history.select(*KEYS).distinct()


def write_ingested_history(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write clean history and its quarantine under ``out_dir``, a folder no other run uses.

    Spark's file commit makes each table appear whole or not at all, so a stopped job leaves no
    partial table, and a rerun into a fresh folder holds exactly the clean rows again.
    """
    clean_path, quarantine_path = f"{out_dir}/sales_history_clean", f"{out_dir}/sales_history_quarantine"
    clean_history(raw).write.mode("errorifexists").parquet(clean_path)
    quarantined_history(raw).write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path


def ingest_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw export into a written clean-history table (one row per id, every key present)."""
    out_dir = new_run_dir(spark, "ingest_sales_history")
    clean_path, _ = write_ingested_history(read_table(spark, tables_dir, "sales_history"), out_dir)
    return spark.read.parquet(clean_path)


def horizon_with_known_series(horizon: DataFrame, history: DataFrame) -> DataFrame:
    """Horizon rows plus ``known_series``: whether the exact series has any clean-history row."""
    known = history_series(history).withColumn("known_series", F.lit(True))
    return (horizon.join(known, KEYS, "left")
            .select("id", "date", *KEYS, F.coalesce(F.col("known_series"), F.lit(False)).alias("known_series")))


def ingest_sales_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the horizon into a written table and mark which series have clean history."""
    raw = read_table(spark, tables_dir, "sales_horizon")
    out_dir = new_run_dir(spark, "ingest_sales_horizon")
    (raw.where(null_key_reason().isNotNull()).select("*", null_key_reason().alias("reason"))
        .write.mode("errorifexists").parquet(f"{out_dir}/sales_horizon_quarantine"))
    table = horizon_with_known_series(keys_present(raw), load_clean_history(spark, tables_dir))
    table.write.mode("errorifexists").parquet(f"{out_dir}/sales_horizon")
    return spark.read.parquet(f"{out_dir}/sales_horizon")


# ---------------------------------------------------------------- DuckDB statements of the results

INGEST_SALES_HISTORY_SQL = """
SELECT DISTINCT ON (id) id, date, country, store, product,
       CASE WHEN isnan(num_sold) THEN NULL ELSE num_sold END AS num_sold
FROM sales_history
WHERE country IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL"""

INGEST_SALES_HORIZON_SQL = """
WITH clean_series AS (
  SELECT DISTINCT country, store, product FROM sales_history
  WHERE country IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL)
SELECT h.id, h.date, h.country, h.store, h.product, (c.country IS NOT NULL) AS known_series
FROM sales_horizon h LEFT JOIN clean_series c USING (country, store, product)
WHERE h.country IS NOT NULL AND h.store IS NOT NULL AND h.product IS NOT NULL"""
