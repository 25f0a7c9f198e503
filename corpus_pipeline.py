"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. Every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.cluster import new_scratch_path, repartition_small_scan
from wattledger.llm.curriculum import Curriculum, assign_schedules_round_robin
from wattledger.llm.frames import read_table, write_order_key
from wattledger.llm.quality_rules import drop_low_quality, learn_quality_rules
from wattledger.llm.queries import SCHEDULES, packing_layout
from wattledger.llm.secret_labels import bootstrap_findings
from wattledger.llm.secret_scan import redact_text, train_secret_model
from wattledger.llm.simhash import NearDuplicates
from wattledger.llm.words import word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base quality rules or the rules learned from `labels`.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and nulls in
    other columns have no effect.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate cluster.

    Fingerprints use 3-word shingles and match within a Hamming distance of 3. Null and empty texts
    form one cluster, duplicate rows are kept once, and null ids sort last.
    """
    return NearDuplicates(docs, shingle_words=3, max_distance=3).survivors()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for the redacted texts.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    text = redact_text("text", train_secret_model(bootstrap_findings(docs)))
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    n_chars = F.when(text != F.col("text"), F.length(text)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero, one or two times by the mix.

    Repeated documents keep their id. Texts with no words are dropped, and a null source is treated
    as a separate source.
    """
    schedules = assign_schedules_round_robin(docs, SCHEDULES)
    return Curriculum(docs, schedules, word_count("text")).training_order()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a 1,024-token sequence.

    Sequence ids follow the write order of `docs`, which is the training order from the mix. Each
    occurrence of a document is packed, and a null or empty text yields only the end token.
    """
    keyed_docs = docs.select("doc_id", "text", write_order_key(docs).alias("place"))
    return packing_layout(keyed_docs, order=["place"])


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    Results are written under their stage names in `output_dir`, which must not already contain
    any of them. It defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
