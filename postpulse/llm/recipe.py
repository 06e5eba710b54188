"""Input readers and production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from postpulse.llm.mixing import round_robin_weights
from postpulse.llm.packing import tokenize_and_chunk
from postpulse.llm.tokens import resolve_tokenizer_path
from postpulse.queries.tables import table_path

SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents, adding a CRC-32 checksum of each chunk's token ids."""
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))
