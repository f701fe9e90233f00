"""The operators of this package over whole tables of documents and pages.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.llm.byte_bpe import decode_ids, encode_texts
from periodmart.llm.decontaminate import find_leaks
from periodmart.llm.html_text import extract_text
from periodmart.llm.jaccard_join import link_documents
from periodmart.llm.licenses import scan_licenses
from periodmart.llm.merkle import build_manifest, folded, proof_digest, row_digest
from periodmart.llm.packing import pack_pieces, packers_for, tokenize_pieces
from periodmart.llm.quality import fit_bands, judge_quality
from periodmart.llm.search import search
from periodmart.llm.sharding import shard_rows
from periodmart.llm.toxicity import fit_toxicity
from periodmart.llm.url_filter import judge_urls
from periodmart.llm.warc import assemble_captures, read_records, write_warc
from periodmart.session import ensure_checkpoint_dir, join_path, new_run_id, ship_package

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CAPITALS, SMALL = string.ascii_uppercase, string.ascii_lowercase
TOXIC_FROM = 0.3
HELD_OUT_REMAINDER = 2
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Hosts with a label that only spam sites carry, wherever no rule fits.
URL_GLOBS = tuple((f"*{word}**", "block") for word in (
    ".spam-", "-spam.", ".cheap-", "-pills.", "casino", "viagra", "payday-loan"))


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the tables, with the package at hand in Python workers."""
    ship_package(spark)
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents on 24 shards of a consistent-hash ring, their row counts at most one apart."""
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text_or_empty()) + 8).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    return shard_rows(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = tokenize_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, END_ID)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(narrow, SEQUENCE_TOKENS, packers_for(docs.count())).withColumn("offset", F.col("offset").cast("long"))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences."""
    return packed_documents(table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, and the rule that says so."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, URL_GLOBS).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold copies of benchmark items, exact or edited."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def held_out() -> Column:
    """Documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from labels that are not held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages after a round trip through WARC files, one row for each capture.

    The files go to a new folder beside the session's checkpoints.
    """
    folder = join_path(ensure_checkpoint_dir(spark), f"warc-{new_run_id()}")
    write_warc(table(spark, sf_dir, "pages"), folder)
    captures = assemble_captures(read_records(spark, folder, payloads=False))
    refers_to = F.regexp_extract("response.refers_to", r"<urn:page:response:(-?\d+):\d+>", 1)
    return captures.select(
        F.col("metadata.fields")["page-id"].try_cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"),
        refers_to.try_cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and compression verdicts of all documents, by limits learned from labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, bands=fit_bands(docs, table(spark, sf_dir, "labels"))).drop("text")


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three quarters of their five-word runs in common."""
    return link_documents(table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id", "class_id")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as byte-level token ids and back, by their digests."""
    ranks = tokenizer_path(RANKS_FILE)
    encoded = encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset's root, and whether the root exposes an altered one.

    In a third of the documents capitals are made small after the root is known.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    lowered = F.when(altered, row_digest(*fields[:-1], F.translate("text", CAPITALS, SMALL)))
    leaves = table(spark, sf_dir, "documents").select(
        "doc_id", "lang", row_digest(*fields).alias("leaf"), lowered.alias("altered"))
    found = build_manifest(leaves, "leaf", "lang", ["doc_id"]).withColumn(
        "folded_root", folded(F.coalesce("altered", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by their terms."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=20)
