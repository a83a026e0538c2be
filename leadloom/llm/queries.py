"""The corpus operators applied to the landed tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import language_id, quality_model
from leadloom.llm.decontamination import benchmark_hits
from leadloom.llm.near_duplicates import near_duplicates
from leadloom.llm.repeated_passages import remove_repeated_passages
from leadloom.llm.rule_voting import vote_on_quality
from leadloom.llm.samples import bounded, fold
from leadloom.llm.shards import read_shards, write_shards
from leadloom.llm.source_mixing import domain_posteriors, mix_to_targets
from leadloom.llm.token_counts import token_counts
from leadloom.llm.token_files import read_token_files, write_token_files
from leadloom.llm.tokenizer_alignment import align_tokenizers
from leadloom.llm.url_rules import Rule, judge_urls, mine_rules
from leadloom.session import run_folder
from leadloom.sources.tables import read_table

#: Hosts and paths that the crawl's owner blocks or allows by hand.
URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL.

    Rules are mined from pages whose URL ends in the id of a labelled
    document: bad means low quality or toxic.
    """
    pages, labels = read_table(spark, base, "pages"), read_table(spark, base, "labels")
    numbered = pages.select("url", F.expr(r"try_cast(regexp_extract(url, '/(\\d{1,18})(?:[^/\\d][^/]*|/)?$', 1) as bigint)")
                            .alias("doc_id"))
    labelled = numbered.join(labels, "doc_id").withColumn("bad", (F.col("quality") == 0) | (F.col("toxic") == 1))
    return judge_urls(pages, URL_RULES, mine_rules(labelled, F.col("bad")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from three of four folds of the labelled ones."""
    documents = read_table(spark, base, "documents")
    weights = fit_quality(documents, read_table(spark, base, "labels"))
    return (quality_model.score_quality(documents, weights)
            .select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted"))


def fit_quality(documents: DataFrame, labels: DataFrame):
    """Quality weights from the labelled documents outside fold 2 of 4.

    The sample is drawn from the labels, and its bounded number of ids is sent
    to the documents, so no text is shuffled.
    """
    known = labels.filter((fold(F.col("doc_id"), 4) != 2) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = F.broadcast(bounded(known, [], quality_model.SAMPLE_ROWS))
    return quality_model.fit(documents.select("doc_id", "text").join(chosen, "doc_id"), "quality")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 2,048."""
    return token_counts(read_table(spark, base, "documents"), tokenizer_path(), max_tokens=2048)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learnt from four of five folds."""
    documents = read_table(spark, base, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_id.fit(documents.filter(~held_out))
    return language_id.identify(documents, model).withColumn("held_out", held_out)


def document_rule_votes(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules' measures of every document and the verdict of their weighted votes."""
    return (vote_on_quality(read_table(spark, base, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "p_good"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, base, "documents"), shingle_words=4, percent=80)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of the benchmark, and the items concerned."""
    hits = benchmark_hits(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), length=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


#: Wanted shares of the languages in a training mixture.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}


def document_mixing_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each document enters a mixture with the wanted language shares."""
    domains, posteriors = domain_posteriors(read_table(spark, base, "documents"), "lang")
    return mix_to_targets(posteriors, domains, LANGUAGE_WEIGHTS)


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to compressed files and report what is read back from them."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), tokenizer_path(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = remove_repeated_passages(read_table(spark, base, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer overlap in every document."""
    return align_tokenizers(read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"),
                            tokenizer_path("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to 40 shuffled shards of equal length and report where each one lies."""
    documents, path = read_table(spark, base, "documents"), run_folder(spark, "shards")
    write_shards(documents, path, shards=40, seed=17)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path, documents).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
