"""Marketplace review cleaning and deduplication.

Normalisation and screening are narrow projections.  Deduplication never
emits every pair inside a group of copies: each exact key links every copy
to the group's lowest id (a star), near-date pairs come from a band join over
date buckets, and fuzzy pairs from a join on unchanged parts of their word
sets after identical texts are collapsed.  Groups across all three rules are connected
components found by iterated minimum-label joins, checkpointed each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import global_position
from ..functions.text import collapse_ws, is_blank
from ..session import checkpoint_root

MAX_NAME_CHARS = 50
ANONYMOUS = "Anonymous"
# Reviewer names that stand for no one in particular (compared lower-cased).
ANONYMOUS_NAMES = ["anonymous", "anon", "verified user", "verified reviewer", "a user", "user", "guest", "n/a"]
# Query parameters added by trackers.
TRACKING_PARAMS = r"^(utm_[^=]*|ref|gclid|fbclid)(=.*)?$"
# Promotional sentences injected by platforms.
PROMO_PATTERN = r"(?i)\s*\b(use|with) (promo |coupon )?code \S+( for [^.!?]*)?[.!?]?"
# Complaint phrases mapped to stars for unrated community posts (harshest wins).
COMPLAINT_LEXICON = [
    ("terrible", 1), ("awful", 1), ("complete waste", 1),
    ("disappointing", 2), ("doesn't work well", 2),
    ("okay but", 3), ("has issues", 3),
]
RATING_RANGES = {"product": (1, 5), "competitor": (1, 3)}
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


# ---------------------------------------------------------------- screening

def screen_columns() -> dict[str, Column]:
    r = F.trim(F.col("rating"))
    rating_value = F.when(r.rlike(r"^[1-9]$"), r.cast("int"))
    content = F.coalesce(F.col("content"), F.lit(""))
    length = F.length(F.trim(content))
    in_range = F.lit(False)
    for ds, (lo, hi) in RATING_RANGES.items():
        in_range = in_range | ((F.col("dataset") == ds) & rating_value.between(lo, hi))
    keep = F.coalesce(in_range & (length >= 10), F.lit(False))
    all_caps = content.rlike(r"\p{L}") & ~content.rlike(r"\p{Ll}")
    nonspace = F.length(F.regexp_replace(content, r"\s", ""))
    symbols = F.length(F.regexp_replace(content, r"[\p{L}\p{Nd}\s]", ""))
    heavy = (nonspace > 0) & (symbols > nonspace * F.lit(0.3))
    name = F.lower(F.trim(F.col("reviewer_name")))
    spam = F.coalesce(name.contains("http") | name.contains("www.") | name.contains(".com")
                      | (F.length(name) > MAX_NAME_CHARS), F.lit(False))
    return {"rating_value": rating_value, "keep": keep, "all_caps": all_caps,
            "heavy_symbols": heavy, "spam_name": spam}


def review_screen(reviews: DataFrame, keep_columns: bool = False) -> DataFrame:
    """Per review: rating_value, keep, all_caps, heavy_symbols, spam_name."""
    out = reviews.withColumns(screen_columns())
    if keep_columns:
        return out
    return out.select("review_id", "rating_value", "keep", "all_caps", "heavy_symbols", "spam_name")


# ------------------------------------------------------------ normalisation

def normalize_date(text: Column, anchor: Column, day_first: bool = False) -> Column:
    """Parse ISO, slashed (month-first unless ``day_first``), dotted day-first,
    long-month, ``N days ago`` and ``yesterday`` dates; relative forms count
    back from ``anchor``."""
    t = F.trim(text)
    slashed = "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
    ago = F.regexp_extract(F.lower(t), r"^(\d+) (day|days|week|weeks|month|months) ago$", 1)
    unit = F.regexp_extract(F.lower(t), r"^(\d+) (day|days|week|weeks|month|months) ago$", 2)
    n = F.when(ago != "", ago.cast("int"))
    rel = (F.when(F.lower(t) == "today", anchor)
           .when(F.lower(t) == "yesterday", F.date_sub(anchor, 1))
           .when(F.lower(t) == "last week", F.date_sub(anchor, 7))
           .when(unit.startswith("day"), F.date_sub(anchor, n))
           .when(unit.startswith("week"), F.date_sub(anchor, n * 7))
           .when(unit.startswith("month"), F.add_months(anchor, -n)))
    return F.coalesce(
        rel,
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, slashed)),
        F.when(t.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), F.try_to_date(t, "dd.MM.yyyy")),
        F.when(t.rlike(rf"^({MONTHS}) \d{{1,2}}, \d{{4}}$"), F.try_to_date(t, "MMMM d, yyyy")),
    )


def normalize_rating(text: Column) -> Column:
    """Integer 1-5: plain numbers round half up, 'a/b' and 'a out of b' scale to five."""
    t = F.lower(F.trim(text))
    frac = F.regexp_extract(t, r"^(\d+(?:\.\d+)?)\s*(?:/|out of)\s*(\d+(?:\.\d+)?)", 0)
    num = F.regexp_extract(t, r"^(\d+(?:\.\d+)?)\s*(?:/|out of)\s*(\d+(?:\.\d+)?)", 1)
    den = F.regexp_extract(t, r"^(\d+(?:\.\d+)?)\s*(?:/|out of)\s*(\d+(?:\.\d+)?)", 2)
    value = (F.when(frac != "", F.try_divide(num.cast("double") * 5.0, den.cast("double")))
             .when(t.rlike(r"^\d+(\.\d+)?$"), t.cast("double")))
    rounded = F.floor(value + F.lit(0.5)).cast("int")
    return F.when(rounded.between(1, 5), rounded)


def fix_mojibake(c: Column) -> Column:
    """Undo UTF-8 read as Latin-1 when the text shows its marks and fits Latin-1."""
    suspicious = c.rlike("[ÂÃ][\u0080-¿]|â€") & ~c.rlike("[^\\x00-\\xff]")
    return F.when(suspicious, F.decode(F.encode(c, "ISO-8859-1"), "UTF-8")).otherwise(c)


def _plain_text(c: Column) -> Column:
    """Strip tags and entities, drop injected promotions, repair encoding; white space stays as it is."""
    x = fix_mojibake(F.coalesce(c, F.lit("")))
    x = F.regexp_replace(x, r"<[^>]*>", " ")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                    ("&nbsp;", " ")):
        x = F.replace(x, F.lit(ent), F.lit(ch))
    x = F.replace(x, F.lit("&amp;"), F.lit("&"))
    return F.regexp_replace(x, PROMO_PATTERN, "")


def clean_content(c: Column) -> Column:
    """Plain text with single spaces; the whole text is kept."""
    return collapse_ws(_plain_text(c))


def clean_name(c: Column) -> Column:
    n = collapse_ws(F.coalesce(c, F.lit("")))
    anon = (n == "") | F.lower(n).isin(ANONYMOUS_NAMES)
    return F.when(anon, F.lit(ANONYMOUS)).otherwise(n)


def clean_link(c: Column) -> Column:
    """https scheme and no tracking parameters; the fragment is kept."""
    u = F.trim(c)
    u = F.when(F.lower(u).startswith("http://"), F.concat(F.lit("https://"), F.substring(u, 8, 1 << 30))).otherwise(u)
    base = F.regexp_extract(u, r"^[^?#]*", 0)
    query = F.regexp_extract(u, r"\?([^#]*)", 1)
    frag = F.regexp_extract(u, r"(#.*)$", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING_PARAMS)), "&")
    return F.when(u.isNull() | (u == ""), F.lit(None).cast("string")) \
            .otherwise(F.concat(base, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(F.lit("")), frag))


def review_normalize(reviews: DataFrame, day_first: bool = False) -> DataFrame:
    """Typed, cleaned reviews: review_date DATE, rating INT, content, names and links."""
    anchor = F.to_date(F.col("collected_at"))
    return reviews.select(
        "review_id", "dataset",
        normalize_date(F.col("review_date"), anchor, day_first).alias("review_date"),
        normalize_rating(F.col("rating")).alias("rating"),
        clean_content(F.col("content")).alias("content"),
        clean_name(F.col("reviewer_name")).alias("reviewer_name"),
        "reviewer_location", "marketplace", "tool",
        clean_link(F.col("review_link")).alias("review_link"),
        "collected_at",
    )


# ------------------------------------------------------------ deduplication

def _exact_keys() -> tuple[Column, Column]:
    link_ok = F.col("review_link").isNotNull() & (F.col("review_link") != "")
    text_ok = (F.col("content").isNotNull() & (F.col("content") != "") & F.col("reviewer_name").isNotNull()
               & F.col("review_date").isNotNull())
    return link_ok, text_ok


def exact_duplicate_links(reviews: DataFrame) -> DataFrame:
    """(review_id_a, review_id_b): each exact copy linked to the lowest id
    sharing its link or its (content, reviewer, date).

    Enough to group copies transitively, and linear in the copies however
    large a group is: the lowest id per key is a grouped ``min`` (combined
    map-side), joined back on the key.
    """
    base = reviews.select("review_id", "review_link", "content", "reviewer_name", "review_date")
    link_ok, text_ok = _exact_keys()
    out = None
    for ok, key in ((link_ok, ["review_link"]), (text_ok, ["content", "reviewer_name", "review_date"])):
        rows = base.filter(ok)
        lowest = rows.groupBy(*key).agg(F.min("review_id").alias("review_id_a"))
        links = (rows.join(lowest, key).filter(F.col("review_id_a") < F.col("review_id"))
                 .select("review_id_a", F.col("review_id").alias("review_id_b")))
        out = links if out is None else out.unionByName(links)
    return out.distinct()


def review_exact_dups(reviews: DataFrame) -> DataFrame:
    """Every unordered pair of exact duplicates (review_id_a < review_id_b,
    same_link, same_text).

    Pairs come from an equi self-join on the link and one on (content,
    reviewer, date); both flags are computed from the two rows, so a pair
    found under either key reports both, and it is emitted once.  The output
    is quadratic in a group's size by definition; adaptive execution splits
    a hot group's partition across tasks.
    """
    base = reviews.select("review_id", "review_link", "content", "reviewer_name", "review_date")
    a = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in base.columns])

    same_link = F.coalesce((F.col("a_review_link") == F.col("b_review_link")) & (F.col("a_review_link") != ""),
                           F.lit(False))
    same_text = F.coalesce((F.col("a_content") == F.col("b_content")) & (F.col("a_content") != "")
                           & (F.col("a_reviewer_name") == F.col("b_reviewer_name"))
                           & (F.col("a_review_date") == F.col("b_review_date")), F.lit(False))
    order = F.col("a_review_id") < F.col("b_review_id")
    by_link = a.filter(F.col("a_review_link") != "").join(
        b.filter(F.col("b_review_link") != ""), (F.col("a_review_link") == F.col("b_review_link")) & order)
    by_text = a.filter((F.col("a_content") != "") & F.col("a_reviewer_name").isNotNull()
                       & F.col("a_review_date").isNotNull()).join(
        b, (F.col("a_content") == F.col("b_content")) & (F.col("a_reviewer_name") == F.col("b_reviewer_name"))
        & (F.col("a_review_date") == F.col("b_review_date")) & order)
    cols = [F.col("a_review_id").alias("review_id_a"), F.col("b_review_id").alias("review_id_b"),
            same_link.alias("same_link"), same_text.alias("same_text")]
    return by_link.select(*cols).unionByName(by_text.select(*cols)).dropDuplicates(["review_id_a", "review_id_b"])


def _dated(reviews: DataFrame) -> DataFrame:
    """Reviews with a reviewer, a rating and an ISO date ``d``."""
    return (reviews.filter(F.trim(F.col("review_date")).rlike(r"^\d{4}-\d{2}-\d{2}$")
                           & ~is_blank(F.col("reviewer_name")) & ~is_blank(F.col("rating")))
            .select("review_id", "reviewer_name", "rating", "marketplace",
                    F.try_to_date(F.col("review_date"), "yyyy-MM-dd").alias("d"))
            .filter(F.col("d").isNotNull()))


def near_date_links(reviews: DataFrame, days: int = 3) -> DataFrame:
    """Links (review_id_a, review_id_b) that join the same reviews into groups as
    :func:`review_near_date_dups` does, one per review instead of every pair.

    Reviews of one day are linked to the lowest id of that day, and that to the
    day before it with a review, if near enough.
    """
    key = ["reviewer_name", "rating", "marketplace"]
    r = _dated(reviews).filter(F.col("marketplace").isNotNull())
    firsts = r.groupBy(*key, "d").agg(F.min("review_id").alias("first"))
    same_day = r.join(firsts, [*key, "d"]).filter("review_id > first").select("first", "review_id")
    # One row per day and reviewer: however many reviews share a reviewer, a window holds no more rows than days.
    before = Window.partitionBy(*key).orderBy("d")
    near = (firsts.select(F.lag("first").over(before).alias("last"), "first", F.datediff("d", F.lag("d").over(before)).alias("gap"))
            .filter(F.col("gap") <= days).select("last", "first"))
    return same_day.union(near).toDF("x", "y").select(F.least("x", "y").alias("review_id_a"), F.greatest("x", "y").alias("review_id_b"))


def review_near_date_dups(reviews: DataFrame, days: int = 3) -> DataFrame:
    """Same reviewer, rating and marketplace, ISO dates at most ``days`` apart.

    A band join: each review is bucketed by ``date // (days + 1)`` and also
    probes the previous bucket, so a busy reviewer spreads over its buckets
    and only reviews close in time are compared.
    """
    r = _dated(reviews).withColumn("__b", F.floor(F.unix_date(F.col("d")) / (days + 1)))
    left = r.select(*[F.col(c).alias(f"a_{c}") for c in r.columns])
    right = r.withColumn("__probe", F.explode(F.array(F.col("__b"), F.col("__b") + 1)))
    right = right.select(*[F.col(c).alias(f"b_{c}") for c in right.columns])
    j = left.join(right, (left.a_reviewer_name == right.b_reviewer_name) & (left.a_rating == right.b_rating)
                  & (left.a_marketplace == right.b_marketplace) & (left.a___b == right.b___probe)
                  & (left.a_review_id != right.b_review_id))
    j = j.withColumn("days_apart", F.abs(F.datediff(F.col("a_d"), F.col("b_d"))).cast("int"))
    j = j.filter(F.col("days_apart") <= days)
    return (j.select(F.least("a_review_id", "b_review_id").alias("review_id_a"),
                     F.greatest("a_review_id", "b_review_id").alias("review_id_b"), "days_apart")
            .distinct())


def content_tokens(content: Column) -> Column:
    """Distinct lower-cased word tokens of cleaned content."""
    words = F.split(F.lower(_plain_text(content)), r"[^\p{L}\p{N}]+")
    return F.sort_array(F.array_distinct(F.filter(words, lambda w: w != "")))


def _word_sets(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tokens per review, distinct word sets with their lowest id, links of
    identical sets to that id).

    Cleaning the text is the costly step and every later branch reads its
    result, so the token table and the set table are checkpointed once to
    the shared folder instead of being recomputed per branch.
    """
    checkpoint_root(reviews.sparkSession)
    # Filtered only after the checkpoint: a filter before it would clean every text twice.
    r = (reviews.select("review_id", content_tokens(F.col("content")).alias("toks"))
         .checkpoint(eager=True).filter(F.size("toks") > 0))
    sets = r.groupBy("toks").agg(F.min("review_id").alias("rep")).checkpoint(eager=True)
    members = (r.join(sets, "toks")
               .filter(F.col("review_id") != F.col("rep"))
               .select(F.col("rep").alias("review_id_a"), F.col("review_id").alias("review_id_b"),
                       F.lit(1.0).alias("similarity")))
    return r, sets, members


# Longs that hold the sketch of a word set.
SKETCH = [f"s{i}" for i in range(4)]


def _sketch_column(i: int) -> Column:
    """Bits of the ``i``-th sketch column: each of the hashed ``words`` flips one bit of one column."""
    return F.expr(f"aggregate(words, 0L, (bits, w) -> bits ^ if((shiftright(w, 6) & {len(SKETCH) - 1}) = {i}, "
                  "shiftleft(1L, cast(w & 63 AS int)), 0L))")


def _unchanged_parts(sets: DataFrame, threshold: float) -> DataFrame:
    """(rep, n, sketch columns, key): each word set of ``n`` words under the parts of it that a similar set may share.

    If the smaller of two sets has ``n`` words, fewer than ``n (1 - t) / t``
    words are in only one of them.  Words are dealt by their hash to one part
    more than that, so at least one part is the same in both.  A set doesn't
    know the size of its partner and is cut for every size that qualifies.
    """
    def most_changed(size: Column) -> Column:
        return (F.ceil(size * F.lit((1 - threshold) / threshold) - F.lit(1e-9)) - 1).cast("int")

    n = F.size("toks")
    least = F.greatest(F.lit(1), most_changed(F.floor(n * F.lit(threshold) + F.lit(1e-9)) + 1))
    cut = (sets.select("rep", n.alias("n"), F.transform("toks", lambda w: F.xxhash64(w)).alias("words"),
                       least.alias("least"), most_changed(n).alias("most"))
           .filter("most >= least")
           .select("*", *[_sketch_column(i).alias(name) for i, name in enumerate(SKETCH)])
           .select("rep", "n", "words", *SKETCH, F.explode(F.sequence("least", "most")).alias("changed")))
    parts = cut.select("rep", "n", "words", *SKETCH, "changed", F.explode(F.sequence(F.lit(0), F.col("changed"))).alias("part"))
    own = F.filter("words", lambda w: F.pmod(w, F.col("changed") + 1) == F.col("part"))
    return parts.select("rep", "n", *SKETCH, F.xxhash64("changed", "part", own).alias("key"))


def review_fuzzy_dups(reviews: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Reviews whose content word sets have Jaccard similarity above ``threshold``.

    Identical word sets are collapsed first: each copy is linked to the lowest
    id, and similar sets are linked by theirs, so every link between different
    sets is there and a set repeated often doesn't fan out into all its pairs.
    Distinct sets are candidates if they share a part that no qualifying pair
    can miss (see :func:`_unchanged_parts`).  In large tables unrelated
    reviews share parts made of common words too.  Their sketches tell them
    apart: a word in only one of two sets flips one bit, so sketches that
    differ in more bits than similar sets can in words belong to unlike sets.
    Only what is left has its words fetched for the exact Jaccard check.
    """
    r, sets, members = _word_sets(reviews)
    parts = _unchanged_parts(sets, threshold)
    a = parts.select(*[F.col(c).alias(f"a_{c}") for c in parts.columns])
    b = parts.select(*[F.col(c).alias(f"b_{c}") for c in parts.columns])
    flipped = sum(F.bit_count(a[f"a_{c}"].bitwiseXOR(b[f"b_{c}"])) for c in SKETCH)
    most_flipped = (a.a_n + b.b_n) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-9)
    cand = (a.join(b, (a.a_key == b.b_key) & (a.a_rep < b.b_rep)
                   & (b.b_n >= a.a_n * F.lit(threshold)) & (a.a_n >= b.b_n * F.lit(threshold))
                   & (flipped <= most_flipped))
            .select("a_rep", "b_rep").distinct())
    return members.unionByName(_confirmed(cand, sets, threshold))


def _confirmed(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs (a_rep, b_rep) whose word sets, fetched only now, are similar enough."""
    pairs = (candidates.join(sets.select(F.col("rep").alias("a_rep"), F.col("toks").alias("a_toks")), "a_rep")
             .join(sets.select(F.col("rep").alias("b_rep"), F.col("toks").alias("b_toks")), "b_rep"))
    similarity = (F.size(F.array_intersect("a_toks", "b_toks")) / F.size(F.array_union("a_toks", "b_toks"))).cast("double")
    return (pairs.select(F.col("a_rep").alias("review_id_a"), F.col("b_rep").alias("review_id_b"),
                         similarity.alias("similarity")).filter(F.col("similarity") > threshold))


def lsh_candidate_probability(similarity: float, rows: int, bands: int) -> float:
    """Chance that two sets of Jaccard ``similarity`` share at least one band."""
    return 1.0 - (1.0 - similarity ** rows) ** bands


def review_fuzzy_dups_approx(reviews: DataFrame, threshold: float = 0.9, rows: int = 10,
                             bands: int = 12) -> DataFrame:
    """Approximate near-duplicates by MinHash banding.

    Identical word sets collapse to their lowest id first, so a set repeated
    many times never fans out into all its pairs.  Each distinct set gets
    ``rows * bands`` min-hashes (``xxhash64`` of each word with a per-function
    salt, all JVM-side); sets sharing any band become candidates and are kept
    only when their exact Jaccard similarity exceeds ``threshold``.
    Precision is therefore exact; recall for a pair of similarity ``s`` is
    ``1 - (1 - s**rows)**bands``: 0.994 at s = 0.9 with the defaults, while
    a pair at s = 0.3 becomes a candidate with chance 7e-5, which keeps
    band buckets of loosely related reviews small.
    """
    r, sets, members = _word_sets(reviews)
    # Min-hashes as plain aggregates over exploded words: the hashing stays
    # in generated code and each set's words meet in their own partition,
    # so the partial aggregate leaves one row per set before the shuffle.
    n = rows * bands
    words = sets.select("rep", F.explode("toks").alias("tok"))
    sig = words.groupBy("rep").agg(*[F.min(F.xxhash64("tok", F.lit(i))).alias(f"h{i}") for i in range(n)])
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(*[F.col(f"h{i}") for i in range(b * rows, (b + 1) * rows)]).alias("key"))
                          for b in range(bands)])
    banded = (sig.select("rep", F.explode(band_keys).alias("bk"))
              .select("rep", "bk.band", "bk.key"))
    a = banded.select(*[F.col(c).alias(f"a_{c}") for c in banded.columns])
    b = banded.select(*[F.col(c).alias(f"b_{c}") for c in banded.columns])
    cand = (a.join(b, (a.a_band == b.b_band) & (a.a_key == b.b_key) & (a.a_rep < b.b_rep))
            .select("a_rep", "b_rep").distinct())
    return members.unionByName(_confirmed(cand, sets, threshold))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component the lowest node id reachable.

    Minimum-label propagation over both edge directions, with pointer
    jumping (each node also takes the label of its label), so the number of
    rounds grows with the logarithm of the longest chain rather than its
    length.  Each round is checkpointed to the shared folder so lineage stays
    short and a lost executor recomputes one round at most.  Labels only ever
    fall, so the loop ends, once nothing changes.
    """
    checkpoint_root(edges.sparkSession)
    # Turned round by an explode: a union would work out the edges, often costly joins, once per direction.
    e = edges.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                      F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))).distinct().checkpoint()
    labels = e.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")) \
              .withColumnRenamed("a", "node").checkpoint()
    while True:
        seen = (e.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy("a").agg(F.min("label").alias("nl"))
                .withColumnRenamed("a", "node"))
        step = labels.join(seen, "node").select("node", F.col("label").alias("old"),
                                                F.least("label", "nl").alias("label"))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        nxt = (step.join(hop, "label", "left")
               .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old")
               .withColumn("chg", F.col("label") < F.col("old"))
               .checkpoint())
        changed = nxt.filter("chg").limit(1).count()
        labels = nxt.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def completeness(cols: list[str]) -> Column:
    return sum((~is_blank(F.col(c).cast("string"))).cast("int") for c in cols)


def review_survivors(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group duplicates transitively and keep the most complete copy of each group.

    ``pairs`` holds (review_id_a, review_id_b) from any rule and dataset.
    The survivor has the most filled fields, then the longest content, then
    the lowest id.  Returns review_id, group_id, survivor_id, is_survivor for
    every review (singletons are their own group).
    """
    comps = connected_components(pairs.select(F.col("review_id_a").alias("src"),
                                              F.col("review_id_b").alias("dst")))
    fields = [c for c in reviews.columns if c not in ("review_id",)]
    scored = (reviews.join(comps.withColumnRenamed("node", "review_id"), "review_id", "left")
              .withColumn("group_id", F.coalesce(F.col("component"), F.col("review_id")))
              .withColumn("__rank", F.struct(completeness(fields).alias("f"),
                                             F.length(F.coalesce(F.col("content"), F.lit(""))).alias("l"),
                                             (-F.col("review_id")).alias("i"))))
    best = scored.groupBy("group_id").agg(F.max_by("review_id", "__rank").alias("survivor_id"))
    return (scored.select("review_id", "group_id").join(best, "group_id")
            .select("review_id", "group_id", "survivor_id",
                    (F.col("review_id") == F.col("survivor_id")).alias("is_survivor")))


# ------------------------------------------------------------- insert, rate

def link_key(c: Column) -> Column:
    """lower(trim(link)), http read as https, everything from the first '?' removed."""
    u = F.lower(F.trim(c))
    u = F.when(u.startswith("http://"), F.concat(F.lit("https://"), F.substring(u, 8, 1 << 30))).otherwise(u)
    return F.coalesce(F.split_part(u, F.lit("?"), F.lit(1)), F.lit(""))


def review_insert_new(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows plus incoming rows with a new link key (lowest id per key),
    each with ``added`` and ``position`` (newest collected first, then id)."""
    keyed = incoming.withColumn("__k", link_key(F.col("review_link"))).filter(F.col("__k") != "")
    stored_keys = stored.select(link_key(F.col("review_link")).alias("__k")).filter(F.col("__k") != "").distinct()
    fresh = keyed.join(stored_keys, "__k", "left_anti")
    firsts = fresh.groupBy("__k").agg(F.min("review_id").alias("review_id"))
    added = (incoming.join(firsts.select("review_id"), "review_id", "left_semi")
             .withColumn("added", F.lit(True)))
    merged = stored.withColumn("added", F.lit(False)).unionByName(added.select(*stored.columns, "added"))
    return global_position(merged, [F.col("collected_at").desc_nulls_last(), F.col("review_id").asc()])


def review_keyword_rating(reviews: DataFrame) -> DataFrame:
    """Stars for unrated community posts from complaint phrases (harshest hit wins).

    The lexicon is a literal array filtered per row: no join, no shuffle.
    """
    unrated = reviews.filter((F.col("marketplace") == "community") & is_blank(F.trim(F.col("rating"))))
    lex = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(s).alias("stars")) for p, s in COMPLAINT_LEXICON])
    text = F.lower(F.coalesce(F.col("content"), F.lit("")))
    hits = F.filter(lex, lambda e: F.contains(text, e["phrase"]))
    best = F.array_min(F.transform(hits, lambda e: F.struct(e["stars"].alias("stars"), e["phrase"].alias("phrase"))))
    return unrated.select("review_id", "dataset", "tool", best["stars"].alias("keyword_rating"),
                          best["phrase"].alias("matched_phrase"))


def stage_reconcile(before: DataFrame, kept: DataFrame, removed: DataFrame, key: str = "review_id") -> DataFrame:
    """Keys of ``before`` found in neither later stage (lost) or in both (double)."""
    k = kept.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct() \
            .withColumn("__in_kept", F.lit(True))
    r = removed.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct() \
               .withColumn("__in_removed", F.lit(True))
    j = (before.select(F.col(key).alias("__k"))
         .join(k, "__k", "left").join(r, "__k", "left"))
    ink = F.coalesce(F.col("__in_kept"), F.lit(False))
    inr = F.coalesce(F.col("__in_removed"), F.lit(False))
    lost = F.col("__k").isNull() | (~ink & ~inr)
    double = ink & inr
    return (j.filter(lost | double)
            .select(F.col("__k").alias(key), lost.alias("lost"), (double & ~lost).alias("double")))

