"""Enrichment: finder results, worklists, matching, the phone and email
waterfalls, derived contact cells and run counters.

Provider priorities are data (rank columns), so each waterfall is one
grouped ``min_by`` per key, combined map-side before the shuffle.  A second
provider only matters for keys the first one missed, which the ranking
expresses without a second pass over the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.company import normalize_company
from ..functions.text import first_filled, is_blank
from ..functions.urls import profile_url_key, profile_url_valid
from ..sources.responses import _payload_shape, payload_records, response_scan

FINDER_PROVIDERS = ["bulk_finder", "mobile_finder"]
VALID_EMAIL_STATUSES = ["valid", "valid_catch_all"]
MIN_PHONE_DIGITS = 10


def _j(path: str) -> Column:
    return F.get_json_object(F.col("record"), path)


def _accepted(responses: DataFrame) -> DataFrame:
    """One row per accepted email or phone in finder results, with its ``request``.

    Bulk finder: an email needs '@' and no 'noreply' prefix; a phone needs
    ten characters once '+', '-' and spaces are gone.  Mobile finder: any
    phone (type defaults to mobile); an email only with a valid status.
    """
    recs = response_scan(responses.filter(F.col("provider").isin(FINDER_PROVIDERS)))
    bulk = F.col("provider") == "bulk_finder"
    b_email = first_filled(_j("$.contact_email_address"), _j("$.email"), _j("$.email_address"))
    b_phone = first_filled(_j("$.contact_phone_number"), _j("$.phone"), _j("$.phone_number"), _j("$.mobile"))
    m_phone = first_filled(_j("$.mobile"), _j("$.phone"), _j("$.mobile_phone"))
    m_email = first_filled(_j("$.email"))
    digits = F.length(F.regexp_replace(b_phone, r"[+\- ]", ""))
    email = F.when(bulk, F.when(b_email.contains("@") & ~F.lower(b_email).startswith("noreply"), b_email)) \
             .otherwise(F.when(F.lower(_j("$.status")).isin(VALID_EMAIL_STATUSES), m_email))
    phone = F.when(bulk, F.when(digits >= MIN_PHONE_DIGITS, b_phone)).otherwise(m_phone)
    ptype = F.when(~bulk, F.coalesce(first_filled(_j("$.phone_type")), F.lit("mobile")))
    values = F.array(
        F.struct(F.lit("email").alias("value_kind"), email.alias("value"), F.lit(None).cast("string").alias("phone_type")),
        F.struct(F.lit("phone").alias("value_kind"), phone.alias("value"), ptype.alias("phone_type")))
    return (recs.select("seq", "ord", "provider", "request",
                        F.explode(F.filter(values, lambda v: v["value"].isNotNull())).alias("v"))
            .select("seq", "ord", "provider", "v.value_kind", "v.value", "v.phone_type", "request"))


def enrichment_accept(responses: DataFrame) -> DataFrame:
    """One row per email or phone in finder results that passes its provider's test."""
    return _accepted(responses).select("seq", "ord", "provider", "value_kind", "value", "phone_type",
                                       F.col("request.url").alias("request_url"))


def provider_yield(responses: DataFrame) -> DataFrame:
    """Per provider and kind, plus a total row: responses, running envelopes,
    records, error records, distinct request URLs and the error rate."""
    shape = _payload_shape(F.col("payload"))
    v = F.try_parse_json(F.col("payload"))
    status = F.lower(F.try_variant_get(v, "$.status", "string"))
    is_obj = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    per = responses.select(
        "provider", "kind",
        F.coalesce(is_obj & status.isin("running", "in_progress"), F.lit(False)).alias("running"),
        payload_records(F.col("payload"), shape).alias("recs"),
        F.lower(F.trim(F.col("request.url"))).alias("url"))
    per = per.select("provider", "kind", "running", "url", F.size("recs").alias("n"),
                     F.size(F.filter("recs", lambda r: F.coalesce(F.get_json_object(r, "$.error") != "", F.lit(False))))
                     .alias("e"))
    agg = (per.rollup("provider", "kind")
           .agg(F.count(F.lit(1)).alias("responses"), F.count_if("running").alias("running"),
                F.sum("n").alias("records"), F.sum("e").alias("errors"),
                F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"),
                F.grouping_id().alias("__g")))
    return (agg.filter(F.col("__g").isin(0, 3))
            .select("provider", "kind", F.col("responses").cast("bigint"), F.col("running").cast("bigint"),
                    F.col("records").cast("bigint"), F.col("errors").cast("bigint"), F.col("urls").cast("bigint"),
                    F.when(F.col("records") > 0, F.col("errors") / F.col("records")).cast("double").alias("error_rate")))


def enrichment_worklist(verdicts: DataFrame) -> DataFrame:
    """(row, url_key, kind, pass, company): the lookups a refresh needs.

    ``verdicts`` carries row, linkedin_url, phone_number, company_name,
    current_company and changed.  Contacts with a valid profile URL and no
    phone get a phone lookup at the old company; every job changer gets an
    email and a phone lookup at the new company.
    """
    valid = profile_url_valid(F.col("linkedin_url"))
    changed = F.coalesce(F.col("changed"), F.lit(False))
    items = F.array(
        F.when(valid & is_blank(F.col("phone_number")),
               F.struct(F.lit("phone").alias("kind"), F.lit("general").alias("pass"), F.col("company_name").alias("company"))),
        F.when(changed, F.struct(F.lit("email").alias("kind"), F.lit("changer").alias("pass"),
                                 F.col("current_company").alias("company"))),
        F.when(changed, F.struct(F.lit("phone").alias("kind"), F.lit("changer").alias("pass"),
                                 F.col("current_company").alias("company"))))
    return (verdicts.select("row", profile_url_key(F.col("linkedin_url")).alias("url_key"),
                            F.explode(F.filter(items, lambda x: x.isNotNull())).alias("w"))
            .select("row", "url_key", "w.kind", "w.pass", "w.company"))


def finder_candidates(responses: DataFrame) -> DataFrame:
    """Accepted values keyed for matching: url_key and normalised company of the request."""
    return (_accepted(responses)
            .withColumn("url_key", profile_url_key(F.col("request.url")))
            .withColumn("company_key", normalize_company(F.col("request.company")))
            .drop("request"))


def _passes(worklist: DataFrame, candidates: DataFrame, kind: str) -> DataFrame:
    """Candidates of the profiles and companies looked up; ``changer`` marks those a changer pass asked for.

    Lookups are grouped by the keys of the join, so they are shuffled once.
    """
    w = (worklist.filter((F.col("kind") == kind) & (F.col("url_key") != ""))
         .groupBy("url_key", normalize_company(F.col("company")).alias("company_key"))
         .agg(F.bool_or(F.col("pass") == "changer").alias("changer")))
    c = candidates.filter(F.col("value_kind") == kind)
    return c.join(w, ["url_key", "company_key"])


def phone_waterfall(worklist: DataFrame, candidates: DataFrame) -> DataFrame:
    """(url_key, phone, phone_type, provider): mobile finder first, then bulk
    finder as a work phone; a changer-pass hit overrides the general pass."""
    c = _passes(worklist, candidates, "phone")
    rank = F.struct(F.when(F.col("changer"), 0).otherwise(1).alias("p"),
                    F.when(F.col("provider") == "mobile_finder", 0).otherwise(1).alias("v"), "seq", "ord")
    best = c.groupBy("url_key").agg(F.min_by(F.struct("value", "phone_type", "provider"), rank).alias("b"))
    return best.select("url_key", F.col("b.value").alias("phone"),
                       F.coalesce(F.col("b.phone_type"), F.lit("work")).alias("phone_type"),
                       F.col("b.provider").alias("provider"))


def email_waterfall(worklist: DataFrame, candidates: DataFrame) -> DataFrame:
    """(url_key, email, provider) for job changers at their new company:
    bulk finder first, then mobile finder."""
    c = _passes(worklist, candidates, "email")
    rank = F.struct(F.when(F.col("provider") == "bulk_finder", 0).otherwise(1).alias("v"), "seq", "ord")
    best = c.groupBy("url_key").agg(F.min_by(F.struct("value", "provider"), rank).alias("b"))
    return best.select("url_key", F.col("b.value").alias("email"), F.col("b.provider").alias("provider"))


def enrichment_match(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Bulk-finder records matched to contacts by URL key, else (for records
    without a URL) by lower-cased ``first_last``; the last duplicate wins.

    Two equi-joins whose results are coalesced; never an OR condition.
    """
    recs = response_scan(responses.filter(F.col("provider") == "bulk_finder"))
    rurl = first_filled(_j("$.linkedin_url"), _j("$.linkedin"))
    recs = recs.select("seq", "ord", profile_url_key(rurl).alias("url_key"),
                       F.lower(F.concat_ws("_", F.coalesce(_j("$.first_name"), F.lit("")),
                                           F.coalesce(_j("$.last_name"), F.lit("")))).alias("name_key"))
    last = F.struct("seq", "ord")
    by_url = (recs.filter(F.col("url_key") != "").groupBy("url_key")
              .agg(F.max_by(last, last).alias("u")))
    by_name = (recs.filter((F.col("url_key") == "") & (F.col("name_key") != "_")).groupBy("name_key")
               .agg(F.max_by(last, last).alias("n")))
    c = contacts.select("row", profile_url_key(F.col("linkedin_url")).alias("url_key"),
                        F.lower(F.concat_ws("_", F.coalesce(F.col("first_name"), F.lit("")),
                                            F.coalesce(F.col("last_name"), F.lit("")))).alias("name_key"))
    j = c.join(by_url, "url_key", "left").join(by_name, "name_key", "left")
    hit = F.coalesce(F.col("u"), F.col("n"))
    return (j.filter(hit.isNotNull())
            .select("row", F.when(F.col("u").isNotNull(), F.lit("url")).otherwise(F.lit("name")).alias("matched_by"),
                    hit["seq"].alias("seq"), hit["ord"].alias("ord")))


def contact_status(enriched: DataFrame, as_of: _dt.date) -> DataFrame:
    """Sparse patches (row + output cells) for processed contacts.

    ``enriched`` carries row, linkedin_url, skip_reason, profile_status,
    profile_error, changed, current_company, current_title, phone,
    phone_provider and email.  Skipped contacts get only their reason and
    the date.  Status, highest first: Email Found; Phone Found (provider);
    Email Not Found for changers; the profile outcome.  NULL leaves a cell.
    """
    today = F.lit(as_of.strftime("%Y-%m-%d"))
    valid = profile_url_valid(F.col("linkedin_url"))
    skipped = F.coalesce(F.col("skip_reason"), F.lit("")) != ""
    err = F.coalesce(F.col("profile_error"), F.lit(""))
    private = F.col("profile_status") == "private"
    usable = F.col("profile_status") == "usable"
    profile_status = (F.when(private, F.lit("Profile Private"))
                      .when(F.lower(err).contains("not found"), F.lit("LinkedIn Not Found"))
                      .when(F.lower(err).contains("retry"), F.lit("Profile Data Incomplete - Retry"))
                      .when(~usable, F.concat(F.lit("Error: "), err))
                      .when(valid, F.lit("LinkedIn Validated"))
                      .otherwise(F.lit("No LinkedIn URL")))
    changed = F.coalesce(F.col("changed"), F.lit(False))
    phone = F.col("phone")
    email = F.col("email")
    status = (F.when(email.isNotNull(), F.lit("Email Found"))
              .when(phone.isNotNull() & F.col("phone_provider").isNotNull(),
                    F.concat(F.lit("Phone Found ("), F.col("phone_provider"), F.lit(")")))
              .when(changed, F.lit("Email Not Found"))
              .otherwise(profile_status))
    job_yes = changed & valid
    null = F.lit(None).cast("string")
    return enriched.select(
        "row",
        F.when(skipped, null).when(usable, F.when(valid, F.lit("Yes")).otherwise(F.lit("No"))).alias("confirmed_linkedin"),
        F.when(skipped, null).when(job_yes, F.lit("Yes")).otherwise(F.lit("No")).alias("job_changed"),
        F.when(~skipped & job_yes, F.col("current_company")).alias("new_company"),
        F.when(~skipped & job_yes, F.coalesce(F.col("current_title"), F.lit(""))).alias("new_job_title"),
        today.alias("last_processed_date"),
        F.when(~skipped, email).alias("new_email"),
        F.when(~skipped, phone).alias("new_phone"),
        F.when(skipped, F.col("skip_reason")).otherwise(status).alias("enrichment_status"),
        F.when(~skipped, today).alias("linkedin_validation_date"),
        null.alias("ready_for_outreach"),
        null.alias("linkedin_url"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """One row of run counters over per-contact outcomes.

    ``outcomes`` carries skip_reason, profile_status, profile_error,
    changed, phone, email and discovered.  Any profile error counts as not
    found; a contact with a phone counts once.
    """
    skipped = F.coalesce(F.col("skip_reason"), F.lit("")) != ""
    return outcomes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~skipped).alias("processed"),
        F.count_if(skipped).alias("skipped"),
        F.count_if(~skipped & F.coalesce(F.col("changed"), F.lit(False))).alias("job_changers"),
        F.count_if(~skipped & F.col("phone").isNotNull()).alias("phones_found"),
        F.count_if(~skipped & F.col("email").isNotNull()).alias("emails_found"),
        F.count_if(~skipped & (F.col("profile_status") == "error")).alias("errors"),
        F.count_if(~skipped & (F.col("profile_status") == "usable")).alias("profiles_validated"),
        F.count_if(~skipped & (F.col("profile_status") == "private")).alias("profiles_private"),
        F.count_if(~skipped & (F.col("profile_status") == "error")).alias("profiles_not_found"),
        F.count_if(F.coalesce(F.col("discovered"), F.lit(False))).alias("profiles_discovered"),
    )


def discover_profiles(contacts: DataFrame, pages: DataFrame) -> DataFrame:
    """(row, outcome, discovered_url) of contacts without a valid profile link, from landed search pages.

    The latest successful page searched for a contact's names and company
    decides; the first profile link on it is taken.  Links are cut out before
    pages are grouped, so no page text is shuffled.
    """
    names = ["first_name", "last_name", "company"]
    link = F.regexp_extract(F.coalesce("content", F.lit("")),
                            r"https?://(?:www\.)?linkedin\.com/in/([A-Za-z0-9_-]+)", 1)
    searched = (pages.filter("kind = 'search' and status = 200")
                .select(*[F.lower(F.coalesce(c, F.lit(""))).alias(c) for c in names], link.alias("name"),
                        "fetched_at", "page_id")
                .groupBy(*names).agg(F.max_by("name", F.struct("fetched_at", "page_id")).alias("name")))
    nameless = is_blank("first_name") | is_blank("last_name")
    wanted = contacts.filter(~profile_url_valid(F.col("linkedin_url"))).select(
        "row", nameless.alias("nameless"), F.lower("first_name").alias("first_name"), F.lower("last_name").alias("last_name"),
        F.lower(F.coalesce("company_name", F.lit(""))).alias("company"))
    outcome = (F.when(F.col("nameless"), F.lit("no name")).when(F.col("name").isNull(), F.lit("not searched"))
               .when(F.col("name") != "", F.lit("found")).otherwise(F.lit("not found")))
    url = F.concat(F.lit("https://linkedin.com/in/"), F.col("name"))
    return (wanted.join(searched, names, "left").select("row", outcome.alias("outcome"), url.alias("url"))
            .select("row", "outcome", F.when(F.col("outcome") == "found", F.col("url")).alias("discovered_url")))
