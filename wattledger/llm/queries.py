"""Queries that run the corpus operators on a directory of tables and return verifiable reports.

The directory contains `documents`, `labels`, `pages`, `embeddings` and `conversations`, each stored
as `<name>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.cluster import repartition_small_scan
from wattledger.llm.chat_format import ChatTemplate, format_conversations
from wattledger.llm.chat_parts import make_content_part
from wattledger.llm.curriculum import Curriculum, assign_schedules_round_robin
from wattledger.llm.frames import read_table, store
from wattledger.llm.packing import pack_pieces
from wattledger.llm.quality_rules import evaluate_quality, learn_quality_rules
from wattledger.llm.repeated_spans import remove_repeated_spans
from wattledger.llm.secret_labels import bootstrap_findings
from wattledger.llm.secret_patterns import KINDS, MODEL_KIND
from wattledger.llm.secret_scan import scan_secrets, train_secret_model
from wattledger.llm.simhash import NearDuplicates
from wattledger.llm.site_templates import extract_main_text, find_site_templates
from wattledger.llm.threshold_search import quantize, top_k
from wattledger.llm.tokens import tokenize_into_chunks
from wattledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    learn_template_tree,
)
from wattledger.llm.urls import extract_path
from wattledger.llm.words import null_to_empty, word_count
from wattledger.operators.joins import lookup

# Decreasing, increasing and peaked schedules, with mean weights of 3, 1 and 2.
SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1, 3, 1))

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages_df = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    extracted_df = extract_main_text(pages_df, find_site_templates(pages_df)).drop(
        "html"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a mix of 150% of the corpus."""
    documents_df = read_table(spark, data_dir, "documents")
    sizes_df = store(
        documents_df.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = Curriculum(
        sizes_df, assign_schedules_round_robin(sizes_df, SCHEDULES), F.col("size")
    ).plan()
    first_position = F.get("positions", 0).alias("first_position")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring neighbors of each embedding whose id is divisible by 50."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors_df.filter("id % 50 = 0"), vectors_df, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base and learned rules."""
    documents_df = _read_document_texts(spark, data_dir)
    rules = learn_quality_rules(documents_df, read_table(spark, data_dir, "labels"))
    return evaluate_quality(documents_df, rules).drop("text")


def conversation_digests(conversations_df: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and loss spans parsed from the output.

    SHA-256 digests of separate segments cannot be combined, so each conversation is reassembled.
    That requires a shuffle by conversation anyway, so the formatting step shares the same shuffle.
    """
    template, text = ChatTemplate(), F.col("text")
    messages_df = conversations_df.withColumn(
        "parts", F.array(make_content_part("text", text=text))
    )
    segment = F.struct(F.isnull("segment"), "segment", "text", "loss_spans")
    assembled_df = (
        format_conversations(messages_df.repartition("conv_id"), template)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(segment)).alias("segments"))
        .withColumn("text", F.concat_ws("", "segments.text"))
        .withColumn("turns", template.read_turns(text))
    )
    turn_texts = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    loss_texts = F.transform(
        "segments", lambda s: template.read_spans(s["text"], s["loss_spans"])
    )
    return assembled_df.withColumn("learned", F.concat_ws("", loss_texts)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turn_texts), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or not by `URL_RULES`, falling back to its path template.

    Pages have no labels of their own. A page whose path ends in the id of a labeled document is
    labeled bad if that document is toxic or low quality. Pages with no such document are unlabeled.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path("url"), r"/([0-9]+)(\.html|/)?\z", 1
    ).try_cast("long")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    examples_df = lookup(
        pages_df.select("url", doc_id.alias("doc_id")), labels_df, "doc_id", "left"
    )
    return classify_urls(pages_df, learn_template_tree(examples_df), URL_RULES).drop(
        "url"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document chunk after packing into 1,024-token sequences."""
    return packing_layout(_read_document_texts(spark, data_dir))


def packing_layout(documents_df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum to avoid shuffling them.

    If `order` columns are given, sequence ids follow the documents in that order.
    """
    chunks_df = tokenize_into_chunks(documents_df, carried=order).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(
        chunks_df.drop("ids"), order=[*order, "piece"] if order else ()
    ).drop(*order)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that fall in repeated 400-byte substrings, and hash the rest."""
    num_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return remove_repeated_spans(
        _read_document_texts(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-based findings, and list all spans, including the model's."""
    documents_df = _read_document_texts(spark, data_dir)
    scanned_df = scan_secrets(
        documents_df, train_secret_model(bootstrap_findings(documents_df))
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    rule_kinds = [kind for kind in KINDS if kind != MODEL_KIND]
    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        F.sha2(format_spans(filter_findings(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components_df = NearDuplicates(_read_document_texts(spark, data_dir)).components()
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
