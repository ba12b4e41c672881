"""One function ``(spark, folder) -> DataFrame`` per operator, each over a whole table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.llm.chat_format import format_records, loss_text, parse_turns
from nutriframe.llm.decontamination import benchmark_hits
from nutriframe.llm.embedding_links import embedding_groups
from nutriframe.llm.line_dedup import drop_repeated_lines
from nutriframe.llm.near_duplicates import near_duplicate_groups
from nutriframe.llm.packing import Limits, pack_documents
from nutriframe.llm.quality import quality_score, train_quality
from nutriframe.llm.secret_scan import KINDS, secret_spans, train_secrets
from nutriframe.llm.text_batches import use_small_batches
from nutriframe.llm.token_alignment import align_tokens, with_link_counts
from nutriframe.llm.toxicity import toxicity_score, train_toxicity
from nutriframe.llm.training_rows import held_out
from nutriframe.llm.url_filter import Rule, judge_urls
from nutriframe.llm.warc import read_records, write_archives

#: Hosts and path beginnings that the crawl blocks or allows whatever their words.
CRAWL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables; its texts reach Python workers in small batches."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_ranks() -> str:
    """The rank file of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def default_pieces() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row per piece, its ids as a checksum."""
    # As many segments as tokens, so that very short documents leave no padding.
    pieces = pack_documents(table(spark, folder, "documents"), default_ranks(), Limits(segments=1024))
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back; responses are measured again from their payloads."""
    records = read_records(write_archives(table(spark, folder, "pages")))
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the fixed patterns' spans, and all spans."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", secret_spans(train_secrets(documents)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"] != "model")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def _judged(documents: DataFrame, score, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted outside the held-out fold."""
    documents = table(spark, folder, "documents")
    return _judged(documents, toxicity_score(train_toxicity(documents, table(spark, folder, "labels"))), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model fitted outside the held-out fold."""
    documents = table(spark, folder, "documents")
    return _judged(documents, quality_score(train_quality(documents, table(spark, folder, "labels"))), 0.3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item, with the share covered."""
    hits = benchmark_hits(table(spark, folder, "benchmark"))
    return table(spark, folder, "documents").select("doc_id", F.inline(hits))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address."""
    return judge_urls(table(spark, folder, "pages"), CRAWL_RULES)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.98 within their label."""
    return embedding_groups(table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of at least 0.75."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and a digest of what is left, after lines that three documents share are dropped."""
    rows = drop_repeated_lines(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, groups and links of two tokenizers over every document, and how common the links are."""
    aligned = align_tokens(table(spark, folder, "documents"), default_ranks(), default_pieces())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records and describe the turns and the loss text as read back from the output.

    ``records`` holds conv_id and a JSON text whose roles are already the canonical ones.
    """
    done = format_records(records, roles={}).withColumns({"turns": parse_turns(F.col("formatted")), "learned": loss_text(F.col("segments"))})
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
