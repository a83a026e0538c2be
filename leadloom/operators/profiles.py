"""Profile snapshots: flattening, retry resolution, the contact join and
job-change detection.

Profile records arrive as loosely typed JSON: the company may be a string or
an object under several keys, ``is_current`` may be a real boolean, JSON
null or absent, and ``end_date`` may say ``Present`` in any case.  Records
are parsed once into a variant and read with ``try_variant_get``, whose
type tests tell a real boolean from the text "true" and an absent key from
JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.company import (alias_group_of, normalize_company,
                                 similarity_ratio)
from ..functions.text import first_filled, is_blank, strip_ws
from ..functions.urls import profile_url_key
from ..sources.responses import response_scan

# Error texts that mark a transient failure worth another attempt.
TRANSIENT_ERROR_WORDS = ["retry", "incomplete", "timeout", "temporary", "try again", "not returned"]

DEFAULT_SIMILARITY_THRESHOLD = 0.85

# What a profile tells about its person.
PROFILE_DETAILS = ["name", "headline", "location", "current_company", "current_title", "experiences"]


def _s(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _node(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _is_true(v: Column) -> Column:
    """A real JSON ``true`` (the text "true" does not count)."""
    return F.coalesce((F.schema_of_variant(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"),
                      F.lit(False))


def _missing_or_null(v: Column) -> Column:
    """Absent key or JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def _company_value(a: Column, b: Column) -> Column:
    """First filled of two company nodes; an object yields its name or company_name."""
    def one(n: Column) -> Column:
        return F.when(_is_object(n), first_filled(_s(n, "$.name"), _s(n, "$.company_name"))) \
                .otherwise(F.when(_s(n, "$") != "", _s(n, "$")))
    a_filled = F.when(_is_object(a), F.lit(True)).otherwise(F.coalesce(_s(a, "$") != "", F.lit(False)))
    return F.when(a_filled, one(a)).otherwise(one(b))


def record_url(v: Column) -> Column:
    """First filled URL field of a profile record (``input.url`` only when input is an object)."""
    inp = _node(v, "$.input")
    return first_filled(_s(v, "$.url"), _s(v, "$.input_url"), _s(v, "$.linkedin_url"),
                        _s(v, "$.profile_url"),
                        F.when(_is_object(inp), _s(inp, "$.url")))


def _experience(e: Column) -> Column:
    is_cur = _node(e, "$.is_current")
    end = _node(e, "$.end_date")
    end_s = _s(e, "$.end_date")
    end_is_string = F.coalesce(F.schema_of_variant(end) == "STRING", F.lit(False))
    current_job = (_is_true(is_cur)
                   | (_missing_or_null(is_cur) & (_missing_or_null(end) | (end_is_string & (end_s == ""))))
                   | (end_is_string & (F.lower(end_s) == "present")))
    stored_current = F.when(is_cur.isNotNull(), _is_true(is_cur)).otherwise(end.isNull())
    return F.struct(
        _company_value(_node(e, "$.company_name"), _node(e, "$.company")).alias("company_name"),
        first_filled(_s(e, "$.title"), _s(e, "$.position"), _s(e, "$.job_title"), _s(e, "$.role"))
        .alias("title"),
        first_filled(_s(e, "$.title"), _s(e, "$.position")).alias("stored_title"),
        current_job.alias("current_job"),
        stored_current.alias("is_current"),
        _s(e, "$.start_date").alias("start_date"),
        _s(e, "$.end_date").alias("end_date"),
    )


def flatten_profile_records(records: DataFrame) -> DataFrame:
    """Flatten profile records (seq, ord, record, ...) into typed profile columns."""
    v = F.try_parse_json(F.col("record"))
    df = records.withColumn("__v", v)
    v = F.col("__v")
    exps = F.transform(F.coalesce(F.try_variant_get(v, "$.experience", "array<variant>"),
                                  F.array().cast("array<variant>")), _experience)
    df = df.withColumn("__exps", exps)
    current = F.filter(F.col("__exps"), lambda x: x["current_job"])
    with_company = F.filter(current, lambda x: x["company_name"].isNotNull() & (x["company_name"] != ""))
    first_hit = F.get(with_company, 0)
    last_current = F.try_element_at(current, F.lit(-1))
    exp_company = first_hit["company_name"]
    exp_title = F.when(first_hit.isNotNull(), first_hit["title"]).otherwise(last_current["title"])

    top = _node(v, "$.current_company")
    top2 = _node(v, "$.company")
    top_filled = F.when(_is_object(top), F.lit(True)).otherwise(F.coalesce(_s(top, "$") != "", F.lit(False)))
    cf = F.when(top_filled, top).otherwise(top2)
    cf_company = F.when(_is_object(cf), first_filled(_s(cf, "$.name"), _s(cf, "$.company_name"))) \
                  .otherwise(F.when(_s(cf, "$") != "", _s(cf, "$")))
    cf_title = F.when(_is_object(cf), _s(cf, "$.title"))

    has_exp_company = exp_company.isNotNull() & (exp_company != "")
    company = F.when(has_exp_company, exp_company).otherwise(
        F.coalesce(F.when(cf_company != "", cf_company), F.when(_s(v, "$.current_company_name") != "",
                                                                 _s(v, "$.current_company_name"))))
    title0 = (F.when(has_exp_company, exp_title)
              .when(_is_object(cf), first_filled(exp_title, cf_title))
              .otherwise(exp_title))
    title = first_filled(title0, _s(v, "$.current_company_position"), _s(v, "$.current_position"),
                         _s(v, "$.position"), _s(v, "$.title"), _s(v, "$.job_title"), _s(v, "$.headline"))

    err_node = _node(v, "$.error")
    err_filled = F.coalesce(_s(v, "$.error") != "", F.lit(False)) | _is_object(err_node)
    is_error_status = F.coalesce(_s(v, "$.status") == "error", F.lit(False))
    empty = F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0, F.lit(False))
    error = (F.when(empty, F.lit("No data returned"))
             .when(err_filled | is_error_status,
                   F.when(err_node.isNotNull(), F.coalesce(_s(v, "$.error"), F.lit("")))
                   .otherwise(F.coalesce(_s(v, "$.message"), F.lit("Unknown error")))))
    priv = _node(v, "$.is_private")
    is_private = _is_true(priv) | F.coalesce((F.schema_of_variant(priv) == "STRING") & (_s(priv, "$") != ""),
                                             F.lit(False))
    status = (F.when(error.isNotNull(), F.lit("error"))
              .when(is_private, F.lit("private"))
              .otherwise(F.lit("usable")))
    usable = status == "usable"
    url = record_url(v)
    return df.select(
        *[c for c in records.columns if c not in ("record",)],
        url.alias("url"),
        profile_url_key(url).alias("url_key"),
        status.alias("status"),
        error.alias("error"),
        (status == "private").alias("is_private"),
        F.when(usable, first_filled(_s(v, "$.name"), _s(v, "$.full_name"))).alias("name"),
        F.when(usable, _s(v, "$.headline")).alias("headline"),
        F.when(usable, _s(v, "$.location")).alias("location"),
        F.when(usable, company).alias("current_company"),
        F.when(usable, title).alias("current_title"),
        F.when(usable, F.transform(F.col("__exps"), lambda x: F.struct(
            x["company_name"].alias("company_name"), x["stored_title"].alias("title"),
            x["is_current"].alias("is_current"), x["start_date"].alias("start_date"),
            x["end_date"].alias("end_date")))).alias("experiences"),
    )


def profile_records(responses: DataFrame) -> DataFrame:
    """Profile records of the profile provider, unnested."""
    return response_scan(responses.filter(F.col("provider") == "profile_api"))


def profile_flatten(responses: DataFrame) -> DataFrame:
    """One flat profile per profile record: status error, private or usable."""
    return flatten_profile_records(profile_records(responses).select("seq", "ord", "attempt", "record"))


def transient_error(error: Column) -> Column:
    e = F.lower(F.coalesce(error, F.lit("")))
    cond = F.lit(False)
    for w in TRANSIENT_ERROR_WORDS:
        cond = cond | e.contains(w)
    return cond


def resolve_attempts(profiles: DataFrame, key: str = "url") -> DataFrame:
    """Per key: the earliest non-transient attempt, else the earliest attempt.

    One grouped ``min_by`` per key (partial aggregation before the shuffle),
    with ``n_attempts`` and ``retryable`` from the same pass.
    """
    rank = F.struct((~F.col("__transient")).cast("int") * -1, F.col("seq"), F.col("ord"))
    return (profiles.withColumn("__transient", transient_error(F.col("error")))
            .groupBy(key)
            .agg(F.min_by(F.struct(*[c for c in profiles.columns if c != key]), rank).alias("__p"),
                 F.count(F.lit(1)).alias("n_attempts"),
                 F.bool_and("__transient").alias("retryable"))
            .select(key, "__p.*", "n_attempts", "retryable"))


def profile_attempt_resolve(responses: DataFrame) -> DataFrame:
    """(url, seq, ord, n_attempts, retryable) per lower-cased, trimmed record URL."""
    flat = profile_flatten(responses)
    flat = (flat.withColumn("url", F.lower(strip_ws(F.col("url"))))
            .filter(F.col("url").isNotNull() & (F.col("url") != ""))
            .select("url", "seq", "ord", "error"))
    return resolve_attempts(flat).select("url", "seq", "ord", "n_attempts", "retryable")


def resolved_profiles(responses: DataFrame, details: list[str] | None = None) -> DataFrame:
    """One trusted profile per URL key, ready to join with contacts.

    Attempts are resolved per record URL, then spellings that share a key
    keep the last trusted one (non-transient first, then latest arrival).
    Whole profiles are shuffled for this, as Catalyst can't prune fields of
    an aggregated struct; ``details`` names the columns a caller reads
    besides seq, ord, status and error, and leaves out the rest.
    """
    flat = profile_flatten(responses).filter(F.col("url_key") != "")
    flat = flat.withColumn("__url", F.lower(strip_ws(F.col("url"))))
    if details is not None:
        flat = flat.select("__url", "url_key", "seq", "ord", "status", "error", *details)
    per_url = resolve_attempts(flat, key="__url")
    rank = F.struct((~F.col("retryable")).cast("int"), F.col("seq"), F.col("ord"))
    cols = [c for c in per_url.columns if c not in ("url_key", "__url")]
    return (per_url.groupBy("url_key")
            .agg(F.max_by(F.struct(*cols), rank).alias("__p"))
            .select("url_key", "__p.*"))


def contact_profile_join(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach each contact's profile by URL key, or the reason none is there.

    ``profiles`` has one row per ``url_key``, with all or some of
    ``PROFILE_DETAILS``.  A contact with an empty key gets ``No LinkedIn
    URL``; any other miss gets ``Profile not returned``.
    """
    p = profiles.select(
        "url_key",
        F.col("status").alias("profile_status"), F.col("error").alias("profile_error"),
        *[c for c in PROFILE_DETAILS if c in profiles.columns],
        F.col("seq").alias("profile_seq"))
    c = contacts.withColumn("url_key", profile_url_key(F.col("linkedin_url")))
    j = c.join(p, "url_key", "left")
    missing = F.col("profile_status").isNull()
    return (j.withColumn("profile_error", F.when(missing & (F.col("url_key") == ""), F.lit("No LinkedIn URL"))
                         .when(missing, F.lit("Profile not returned"))
                         .otherwise(F.col("profile_error")))
            .withColumn("profile_status", F.coalesce(F.col("profile_status"), F.lit("error"))))


def detect_job_change(pairs: DataFrame, prof_col: str, crm_col: str,
                      threshold: float = DEFAULT_SIMILARITY_THRESHOLD) -> DataFrame:
    """Append changed, confidence, rule and similarity for two company names.

    Rules in order: missing name, equal after normalising (1.0), substring
    either way (0.95), same alias group (0.98), else the similarity ratio of
    profile against CRM name.  Only rows no cheaper rule resolves send their
    names to the Python ratio kernel; the rest send NULLs, so the kernel's
    cost follows the unresolved rows.
    """
    prof = F.coalesce(F.col(prof_col), F.lit(""))
    crm = F.coalesce(F.col(crm_col), F.lit(""))
    df = pairs.withColumns({"__p": normalize_company(prof), "__c": normalize_company(crm)})
    p, c = F.col("__p"), F.col("__c")
    rule = (F.when((strip_ws(prof) == "") | (strip_ws(crm) == ""), F.lit("missing"))
            .when(p == c, F.lit("equal"))
            .when(F.contains(c, p) | F.contains(p, c), F.lit("substring"))
            .when(alias_group_of(p).isNotNull() & (alias_group_of(p) == alias_group_of(c)), F.lit("alias")))
    df = df.withColumn("__rule", rule)
    open_ = F.col("__rule").isNull()
    df = df.withColumn("__s", similarity_ratio(F.when(open_, p), F.when(open_, c)))
    s = F.col("__s")
    final_rule = F.coalesce(F.col("__rule"), F.lit("ratio"))
    score = (F.when(final_rule == "missing", F.lit(0.0))
             .when(final_rule == "equal", F.lit(1.0))
             .when(final_rule == "substring", F.lit(0.95))
             .when(final_rule == "alias", F.lit(0.98))
             .otherwise(s))
    changed = (final_rule == "ratio") & (s < F.lit(threshold))
    confidence = F.when(changed, F.lit(1.0) - s).otherwise(score)
    return (df.withColumn("changed", changed)
            .withColumn("confidence", confidence.cast("double"))
            .withColumn("rule", final_rule)
            .withColumn("similarity", score.cast("double"))
            .drop("__p", "__c", "__rule", "__s"))


def job_change_detect(contacts: DataFrame, threshold: float = DEFAULT_SIMILARITY_THRESHOLD) -> DataFrame:
    """(row, changed, confidence, rule) comparing the stored profile company
    (``new_company``) with the CRM company (``company_name``)."""
    return detect_job_change(contacts.select("row", "company_name", "new_company"),
                             "new_company", "company_name", threshold) \
        .select("row", "changed", "confidence", "rule")


def side_venture_flag(pairs: DataFrame, threshold: float = DEFAULT_SIMILARITY_THRESHOLD) -> DataFrame:
    """Append ``still_at_company``: a current experience matches the CRM company.

    Experiences are exploded (a narrow step), compared with the same rules as
    job-change detection, and folded back per contact row with ``bool_or``.
    The change verdict itself is left untouched.
    """
    exploded = (pairs.select("row", "company_name", F.explode_outer("experiences").alias("__e"))
                .filter(F.col("__e.is_current") & ~is_blank(F.col("__e.company_name"))
                        & ~is_blank(F.col("company_name")))
                .select("row", "company_name", F.col("__e.company_name").alias("__exp_company")))
    compared = detect_job_change(exploded, "__exp_company", "company_name", threshold)
    flags = (compared.groupBy("row")
             .agg(F.bool_or(~F.col("changed") & (F.col("rule") != "missing")).alias("still_at_company")))
    return (pairs.join(flags, "row", "left")
            .withColumn("still_at_company", F.coalesce(F.col("still_at_company"), F.lit(False))))
