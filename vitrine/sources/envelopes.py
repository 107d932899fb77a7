"""Writing tables back out as upload files of one JSON envelope each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schema import CUSTOMERS, PRODUCTS, TRANSACTIONS, Entity

# JSON writer settings: keep null fields, timestamps as ISO-8601 UTC with six fraction digits.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _section(df: DataFrame, entity: Entity, n_files: int) -> DataFrame:
    record = F.struct(*[F.col(f.name) for f in entity.fields])
    return (df.select(F.pmod(F.xxhash64(F.col(entity.key)), F.lit(n_files)).alias("arquivo"), record.alias("_r"))
            .groupBy("arquivo").agg(F.collect_list("_r").alias(entity.section)))


def write_envelopes(spark: SparkSession, customers: DataFrame, products: DataFrame, tx: DataFrame,
                    path: str, n_files: int) -> DataFrame:
    """Write ``n_files`` files under ``path``, each exactly one envelope; return per-file record counts.

    Each record goes to the file given by a hash of its key, so files are
    balanced and each file's records are gathered by one task only (files grow
    with the data divided by ``n_files``). A section without records is ``[]``.
    The files are read back to report names and counts, which also checks that
    each holds one document.
    """
    files = spark.range(n_files).select(F.col("id").alias("arquivo"))
    for df, entity in ((customers, CUSTOMERS), (products, PRODUCTS), (tx, TRANSACTIONS)):
        part = _section(df, entity, n_files)
        files = files.join(part, "arquivo", "left")
    for entity in (CUSTOMERS, PRODUCTS, TRANSACTIONS):
        empty = F.array().cast(files.schema[entity.section].dataType)
        files = files.withColumn(entity.section, F.coalesce(F.col(entity.section), empty))
    (files.repartition(n_files, "arquivo")
     .write.mode("errorifexists").options(**JSON_OPTIONS).partitionBy("arquivo").json(path))
    written = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return written.select(
        F.col("_metadata.file_path").alias("nome_arquivo"),
        *[F.json_array_length(F.get_json_object("value", f"$.{s}")).cast("long").alias(s)
          for s in ("clientes", "produtos", "transacoes")])
