"""Benchmark passages in training documents, found through a positional index.

A window of test words is located by its rarest terms: their posting lists
(document, position) are read from the corpus, shifted by the terms' offsets
in the window and intersected.  What is left is compared word by word.  All of
it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.tables import stored

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and characters beyond ASCII, A-Z lower-cased; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(lower, _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def text_key(doc_id: str, text: str) -> Column:
    """Identifies a row by id and text, so that an id with several texts keeps them apart."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def windows(items: DataFrame, length: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, phrase): every run of ``length`` words of an item; a shorter item is one window."""
    words = items.select(F.col(item_id).alias("item_id"), terms(F.col(text)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (length - 1)))
    return (words.withColumn("start", F.explode(starts))
            .select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("phrase")).distinct())


def anchored(phrases: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """``phrases`` with ``anchors``: their (frequency, offset, term), the corpus's rarest term first."""
    used = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "test-terms")
    frequency = (documents.select(F.explode(terms(F.col(text))).alias("term")).join(used, "term")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))
    placed = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    # A term that the corpus lacks drops out here, and its windows, being short of a term, with it.
    return (placed.join(frequency, "term").groupBy("item_id", "phrase")
            .agg(F.array_sort(F.collect_list(F.struct("frequency", "offset", "term"))).alias("anchors"))
            .filter(F.size("anchors") == F.size("phrase")))


def postings(documents: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(term, key, position) of every occurrence of the ``wanted`` terms."""
    return (documents.select(text_key(doc_id, text).alias("key"), F.posexplode(terms(F.col(text))).alias("position", "term"))
            .join(wanted, "term"))


def phrase_candidates(documents: DataFrame, phrases: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(key, start, item_id, phrase) where a phrase's two rarest terms stand at the right distance."""
    known = stored(anchored(phrases, documents, text)
                   .select("item_id", "phrase", F.col("anchors")[0].alias("first"),
                           F.get("anchors", F.lit(1)).alias("second")), "phrases")
    wanted = stored(known.select(F.explode(F.array("first.term", "second.term")).alias("term"))
                    .filter("term is not null").distinct(), "rare-terms")
    index = stored(postings(documents, wanted, doc_id, text), "postings")
    starts = (index.join(known.withColumn("term", F.col("first.term")), "term")
              .select("key", (F.col("position") - F.col("first.offset")).alias("start"), "item_id", "phrase", "second")
              .filter("start >= 0"))
    alone, paired = starts.filter("second is null"), starts.filter("second is not null")
    both = (paired.withColumn("term", F.col("second.term"))
            .withColumn("position", F.col("start") + F.col("second.offset"))
            .join(index, ["key", "term", "position"], "left_semi"))
    return both.select("key", "start", "item_id", "phrase").unionByName(alone.drop("second")).distinct()


def benchmark_hits(documents: DataFrame, items: DataFrame, length: int = 10, doc_id: str = "doc_id",
                   text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: doc_id, the columns of ``keep``, n_words, n_hit, item_ids.

    ``n_hit`` counts the document's words inside any occurrence of a window of
    ``length`` consecutive item words (an item of fewer is one window), and
    ``item_ids`` lists the items that such windows come from, sorted as text.
    A null text has no words and no hits; an item without words matches
    nothing; one without an id marks words but is not listed.
    """
    found = (phrase_candidates(documents, windows(items, length), doc_id, text)
             .groupBy("key").agg(F.collect_list(F.struct("start", "item_id", "phrase")).alias("found")))

    def matched(words: Column) -> Column:
        hits = F.filter("found", lambda c: F.slice(words, c["start"] + 1, F.size(c["phrase"])) == c["phrase"])
        places = F.flatten(F.transform(hits, lambda c: F.sequence(c["start"], c["start"] + F.size(c["phrase"]) - 1)))
        ids = F.transform(F.filter(hits, lambda c: c["item_id"].isNotNull()), lambda c: c["item_id"].cast("string"))
        none = F.col("found").isNull()
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.when(none, 0).otherwise(F.size(F.array_distinct(places))).cast("long").alias("n_hit"),
                        F.when(none, F.array().cast("array<string>"))
                        .otherwise(F.array_sort(F.array_distinct(ids))).alias("item_ids"))

    # The words are bound once as a lambda's argument; a plain column could be split anew for each candidate.
    keyed = documents.select(*dict.fromkeys((doc_id, text, *keep)), text_key(doc_id, text).alias("_key"))
    return (keyed.join(found.withColumnRenamed("key", "_key"), "_key", "left")
            .select(F.col(doc_id).alias("doc_id"), *keep, F.transform(F.array(terms(F.col(text))), matched)[0].alias("_match"))
            .select("doc_id", *keep, "_match.n_words", "_match.n_hit", "_match.item_ids"))


def proximity_matches(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 5,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id): documents with all words of an item's window, in any order, within ``length + slack`` words.

    Catches passages that were reordered or had words put in.  Texts and items
    without words match nothing.
    """
    known = anchored(windows(items, length), documents, text).withColumn("term", F.col("anchors")[0]["term"])
    known = stored(known.select("item_id", "phrase", "term"), "phrases")
    index = postings(documents, stored(known.select("term").distinct(), "rare-terms"), doc_id, text)
    found = (index.join(known, "term").groupBy("key")
             .agg(F.collect_set(F.struct("position", "item_id", "phrase")).alias("found")))

    def near(words: Column) -> Column:
        def around(c: Column) -> Column:
            span = F.size(c["phrase"]) + slack
            starts = F.sequence(F.greatest(F.lit(1), c["position"] + 2 - span), c["position"] + 1)
            return F.exists(starts, lambda s: F.size(F.array_except(c["phrase"], F.slice(words, s, span))) == 0)
        return F.array_distinct(F.transform(F.filter("found", around), lambda c: c["item_id"]))

    keyed = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_key(doc_id, text).alias("key"))
    return (keyed.join(found, "key")
            .select("doc_id", F.explode(F.transform(F.array(terms(F.col("text"))), near)[0]).alias("item_id")))
