"""Corpus jobs over a tables folder: one function per job, taking the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm import (
    archives, contamination, conversations, divergence, language_model, mixing, quality, repeats, secrets, sharding,
    similar, toxicity, urls,
)
from sectorflow.llm.tables import corpus_table

#: Pages that are taken or refused for their place, whatever the learned filter says.
URL_RULES = (
    urls.Rule("org/", urls.ALLOW), urls.Rule("example.org/es/", urls.BLOCK), urls.Rule("example.org/en/1", urls.BLOCK),
    urls.Rule("com/fr/", urls.ALLOW), urls.Rule("com/de/", urls.BLOCK),
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and whether that is too much.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item names, comma-joined)
    and contaminated (a word in twenty or more lies in a benchmark passage).
    """
    found = contamination.find_matches(corpus_table(spark, sf_dir, "documents"),
                                       corpus_table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(
        F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return contamination.judge_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def mix_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives its sources weights 5, 2, 1 in turn.

    Returns doc_id, size, source_size, target (both of the document's source) and taken, in words.
    """
    sizes = mixing.document_words(corpus_table(spark, sf_dir, "documents"))
    return mixing.mix_sources(sizes, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_along_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes, cut from a curve through language, source and size.

    Returns doc_id, size, text_crc32, law (`bytes`: sizes near equal), shard, slot and grown_shard
    (null: with another shard count all cuts move).
    """
    placed = sharding.document_shards(corpus_table(spark, sf_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles, directly or in a chain.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the document's group.
    """
    return similar.similar_documents(corpus_table(spark, sf_dir, "documents"))


def fifth(column: str, rest: int) -> Column:
    """Whether a row belongs to the fifth of all rows that a checksum of its id gives `rest`."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5, F.lit(-1)) == rest


def toxicity_scorer(spark: SparkSession, sf_dir: str, docs: DataFrame) -> toxicity.Scorer:
    """A scorer taught by the labels of four fifths of the documents."""
    labels = corpus_table(spark, sf_dir, "labels").where(~fifth("doc_id", 0))
    return toxicity.learn(docs, labels)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels of four fifths of them.

    Returns doc_id, held_out (the document is of the fifth whose labels are never read), score and
    predicted (1 from a score of 0.5).
    """
    docs = corpus_table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_scorer(spark, sf_dir, docs))
    return scored.select("doc_id", fifth("doc_id", 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records in ZIP packages, and read every record back.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type and refers_to.
    """
    packages = archives.archive_pages(corpus_table(spark, sf_dir, "pages"))
    return archives.read_packages(packages, (
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are good enough, by limits that follow from each language and source.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept.
    """
    judged = quality.judge_quality(corpus_table(spark, sf_dir, "documents"))
    return judged.drop("lang", "source", "n_lines")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds secrets.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the finds of these kinds, each as
    kind:start:end, comma-joined) and spans (all finds, random strings included, likewise).
    """
    found = secrets.scan_secrets(corpus_table(spark, sf_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k) for k in secrets.KINDS], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur again anywhere.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the bytes left).
    """
    left = repeats.remove_repeats(corpus_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is, by a model of word pairs learned from four fifths of them.

    Returns doc_id, held_out (the document is of the other fifth), n_tokens, n_known, train_tokens,
    base_score and score, logarithms to base 10.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(~fifth("doc_id", 1)))
    return scored.select("doc_id", fifth("doc_id", 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What conversations share when each begins with up to five turns of the first of its hundred.

    Returns a row per different beginning: conv_id (its smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (characters) and ends_sha256.
    """
    turns = conversations.numbered_turns(corpus_table(spark, sf_dir, "conversations"))
    conv_id = F.col("conv_id")
    shared = F.crc32(conv_id.cast("string")) % 6
    return conversations.prefix_trie(conversations.with_shared_beginning(turns, conv_id - conv_id % 100, shared, 5))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and which words tell each from its language.

    Returns lang, source, part (`pair` or `term`), item, value (in billionths) and rank.
    """
    return divergence.audit_sources(corpus_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to take by their URL: by rules, else by what URLs under these rules have taught.

    Returns page_id, host, path, rule and verdict.
    """
    pages = corpus_table(spark, sf_dir, "pages")
    learned = urls.learn_filter(urls.rule_labels(pages, URL_RULES))
    return urls.judge_urls(pages, URL_RULES, learned)
