"""Till lines made ready for mining.

Lines with the same receipt and line number are copies; one of them is kept. Voided lines
(quantity below 1) go. A line whose product is missing or unknown gets the catalogue item that
its hand-keyed code names. Lines without a product even then are set aside with their codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.functions.keys import sku_key
from basketmine.session import materialize, maybe_broadcast


def identify_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct lines that are not voided. ``item_id`` is the line's product, null when it
    cannot be identified; ``repaired`` tells whether the code named it."""
    known = maybe_broadcast(products.select(F.col("item_id").alias("known_id")))
    by_code = maybe_broadcast(materialize(
        products.where(F.col("sku").isNotNull()).groupBy(sku_key(F.col("sku")).alias("code"))
        .agg(F.min("item_id").alias("coded_id"))))
    sold = lines.where("qty >= 1").dropDuplicates(["receipt_id", "line_no"])
    # Only lines without a known product look up their code, so common items join once.
    matched = sold.join(known, F.col("item_id") == F.col("known_id"), "left")
    code = F.when(F.col("known_id").isNull(), sku_key(F.col("sku")))
    return (matched.withColumn("line_code", code)
            .join(by_code, F.col("line_code") == F.col("code"), "left")
            .select("receipt_id", "line_no", "store_id", "card_id",
                    F.coalesce("known_id", "coded_id").alias("item_id"), "sku", "qty", "sold_at",
                    "recv_at", (F.col("known_id").isNull() & F.col("coded_id").isNotNull())
                    .alias("repaired")))


def write_clean_lines(lines: DataFrame, products: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the lines under ``path`` in one pass, and return the clean ones and those set
    aside, both as read back."""
    found = identify_lines(lines, products).withColumn("identified", F.col("item_id").isNotNull())
    found.write.partitionBy("identified").parquet(path)
    columns = [c for c in found.columns if c != "identified"]
    stored = lines.sparkSession.read.schema(found.schema).parquet(path)
    return (stored.where("identified").select([c for c in columns if c != "sku"]),
            stored.where("not identified").select([c for c in columns if c not in ("item_id", "repaired")]))
