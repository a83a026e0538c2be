"""Provider-response and enrichment queries, and the whole contact refresh.

The refresh reads a row range of the sheet, screens it, resolves profiles,
detects job changes, looks up phones and emails in the landed finder
results, derives the output cells and writes a new sheet snapshot; the
backfill revisits stored rows first.  The run date is the newest arrival in
the responses table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..functions.urls import profile_url_key, profile_url_valid
from ..operators import contacts as cops
from ..operators import enrichment as ops
from ..operators import profiles as prof
from ..operators.progress import continue_refresh
from ..session import run_folder
from ..sources.contacts import contact_scan
from ..sources.responses import response_scan
from ..sources.tables import read_table
from .common import UNNEST_RESPONSES_SQL, latest_date
from .contacts import CONTACT_SCREEN_SQL, PROFILE_URL_KEYS_SQL

SHEET_FIRST_ROW = 2


def run_response_scan(spark: SparkSession, base: str) -> DataFrame:
    return response_scan(read_table(spark, base, "responses")).drop("request")


RESPONSE_SCAN_SQL = "WITH " + UNNEST_RESPONSES_SQL + """
SELECT seq, ord, provider, kind, attempt, received_at, CAST(rec AS VARCHAR) AS record FROM u
"""


def run_enrichment_accept(spark: SparkSession, base: str) -> DataFrame:
    return ops.enrichment_accept(read_table(spark, base, "responses"))


ENRICHMENT_ACCEPT_SQL = "WITH " + UNNEST_RESPONSES_SQL + r""",
f AS (
  SELECT seq, ord, provider, request.url AS request_url,
    coalesce(nullif(rec->>'contact_email_address', ''), nullif(rec->>'email', ''), nullif(rec->>'email_address', '')) AS be,
    coalesce(nullif(rec->>'contact_phone_number', ''), nullif(rec->>'phone', ''), nullif(rec->>'phone_number', ''),
             nullif(rec->>'mobile', '')) AS bp,
    coalesce(nullif(rec->>'mobile', ''), nullif(rec->>'phone', ''), nullif(rec->>'mobile_phone', '')) AS mp,
    nullif(rec->>'email', '') AS me, lower(rec->>'status') AS st,
    coalesce(nullif(rec->>'phone_type', ''), 'mobile') AS pt
  FROM u WHERE provider IN ('bulk_finder', 'mobile_finder')),
v AS (
  SELECT seq, ord, provider, 'email' AS value_kind,
    CASE WHEN provider = 'bulk_finder' THEN CASE WHEN contains(be, '@') AND NOT starts_with(lower(be), 'noreply') THEN be END
         ELSE CASE WHEN st IN ('valid', 'valid_catch_all') THEN me END END AS value,
    CAST(NULL AS VARCHAR) AS phone_type, request_url FROM f
  UNION ALL
  SELECT seq, ord, provider, 'phone',
    CASE WHEN provider = 'bulk_finder' THEN CASE WHEN length(regexp_replace(bp, '[+\- ]', '', 'g')) >= 10 THEN bp END
         ELSE mp END,
    CASE WHEN provider = 'mobile_finder' THEN pt END, request_url FROM f)
SELECT seq, ord, provider, value_kind, value, phone_type, request_url FROM v WHERE value IS NOT NULL
"""


def run_provider_yield(spark: SparkSession, base: str) -> DataFrame:
    return ops.provider_yield(read_table(spark, base, "responses"))


PROVIDER_YIELD_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS t FROM responses),
s AS (
  SELECT provider, kind, lower(trim(request.url)) AS url,
    coalesce(t = 'OBJECT' AND lower(json_extract_string(payload, '$.status')) IN ('running', 'in_progress'), false) AS running,
    CASE
      WHEN t = 'ARRAY' THEN json_extract(payload, '$[*]')
      WHEN t = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY' THEN json_extract(payload, '$.results[*]')
      WHEN t = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY' THEN json_extract(payload, '$.data[*]')
      WHEN t = 'OBJECT' AND coalesce(lower(json_extract_string(payload, '$.status')) IN ('running', 'in_progress'), false)
        THEN CAST([] AS JSON[])
      WHEN t = 'OBJECT' THEN [json(payload)]
      ELSE CAST([] AS JSON[]) END AS recs
  FROM r),
e AS (SELECT *, len(recs) AS n,
        len(list_filter(recs, lambda x: coalesce(json_extract_string(x, '$.error') <> '', false))) AS ne FROM s),
g AS (
  SELECT provider, kind, count(*) AS responses, count(*) FILTER (WHERE running) AS running,
         sum(n) AS records, sum(ne) AS errors, count(DISTINCT url) FILTER (WHERE url <> '') AS urls
  FROM e GROUP BY GROUPING SETS ((provider, kind), ()))
SELECT provider, kind, responses, running, CAST(records AS BIGINT) AS records, CAST(errors AS BIGINT) AS errors, urls,
       CASE WHEN records > 0 THEN errors / records END AS error_rate
FROM g
"""


def refresh_stages(contacts: DataFrame, responses: DataFrame, start_row: int | None, end_row: int | None,
                   share: bool = False) -> dict[str, DataFrame]:
    """The refresh pipeline's intermediate tables, for jobs and reports.

    With ``share`` the verdicts and the finder candidates, which the phone
    pass, the email pass and the final join all read, are checkpointed once
    to the shared folder instead of being recomputed per branch.  Only cells
    that later steps read leave the sheet and the profiles.
    """
    sheet = contact_scan(contacts, start_row, end_row)
    screened = sheet.withColumn("skip_reason", cops.screen_reason(F.col("email"), F.col("first_name"),
                                                                  F.col("last_name")))
    kept = screened.filter(F.col("skip_reason") == "").select("row", "linkedin_url", "phone_number", "company_name")
    profiles = prof.resolved_profiles(responses, ["current_company", "current_title"])
    pairs = prof.contact_profile_join(kept, profiles)
    verdicts = prof.detect_job_change(pairs.withColumn("__prof", F.when(F.col("profile_status") == "usable",
                                                                        F.col("current_company"))),
                                      "__prof", "company_name").drop("__prof")
    candidates = ops.finder_candidates(responses)
    if share:
        verdicts = verdicts.checkpoint(eager=True)
        candidates = candidates.checkpoint(eager=True)
    worklist = ops.enrichment_worklist(verdicts)
    phones = ops.phone_waterfall(worklist, candidates)
    emails = ops.email_waterfall(worklist, candidates)
    looked_up = worklist_has_phone(F.col("linkedin_url"), F.col("phone_number"), F.col("changed"))
    enriched = (verdicts.withColumn("phone_looked_up", looked_up)
                .join(phones.select("url_key", "phone", F.col("provider").alias("phone_provider")), "url_key", "left")
                .join(emails.select("url_key", F.col("email").alias("found_email")), "url_key", "left")
                .withColumn("found_email", F.when(F.col("changed"), F.col("found_email")))
                .withColumn("phone", F.when(F.col("phone_looked_up"), F.col("phone"))))
    outcomes = screened.select("row", "skip_reason").join(
        enriched.select("row", "linkedin_url", "profile_status", "profile_error", "changed", "current_company",
                        "current_title", "phone", "phone_provider", F.col("found_email").alias("email")),
        "row", "left")
    return {"sheet": sheet, "screened": screened, "pairs": pairs, "verdicts": verdicts, "worklist": worklist,
            "candidates": candidates, "phones": phones, "emails": emails, "outcomes": outcomes}


def worklist_has_phone(url, phone_number, changed):
    """A phone lookup was made for the contact (general or changer pass)."""
    return (profile_url_valid(url) & is_blank(phone_number)) | F.coalesce(changed, F.lit(False))


def run_date(responses: DataFrame) -> _dt.date:
    return latest_date(responses, "received_at") or _dt.date(1970, 1, 1)


def contact_refresh(contacts: DataFrame, responses: DataFrame, start_row: int | None, end_row: int | None,
                    as_of: _dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new sheet, patches, outcomes) of one refresh over a row range."""
    stages = refresh_stages(contacts, responses, start_row, end_row, share=True)
    patches = ops.contact_status(stages["outcomes"], as_of).withColumn("seq", F.col("row"))
    new_sheet = cops.contact_patch(contact_scan(contacts), patches)
    return new_sheet, patches, stages["outcomes"]


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "contacts"), read_table(spark, base, "responses")


def run_enrichment_worklist(spark: SparkSession, base: str) -> DataFrame:
    c, r = _inputs(spark, base)
    return refresh_stages(c, r, SHEET_FIRST_ROW, None)["worklist"]


def run_enrichment_match(spark: SparkSession, base: str) -> DataFrame:
    c, r = _inputs(spark, base)
    return ops.enrichment_match(contact_scan(c, SHEET_FIRST_ROW, None), r)


def run_phone_waterfall(spark: SparkSession, base: str) -> DataFrame:
    c, r = _inputs(spark, base)
    return refresh_stages(c, r, SHEET_FIRST_ROW, None)["phones"]


def run_email_waterfall(spark: SparkSession, base: str) -> DataFrame:
    c, r = _inputs(spark, base)
    return refresh_stages(c, r, SHEET_FIRST_ROW, None)["emails"]


def run_contact_status(spark: SparkSession, base: str) -> DataFrame:
    c, r = _inputs(spark, base)
    return ops.contact_status(refresh_stages(c, r, SHEET_FIRST_ROW, None, share=True)["outcomes"], run_date(r))


def run_run_summary(spark: SparkSession, base: str) -> DataFrame:
    c, r = _inputs(spark, base)
    outcomes = (refresh_stages(c, r, SHEET_FIRST_ROW, None, share=True)["outcomes"]
                .withColumn("discovered", F.lit(False)))
    return ops.run_summary(outcomes)


def run_contact_refresh_job(spark: SparkSession, base: str, progress: str | None = None) -> DataFrame:
    """Refresh the sheet and write the new snapshot to the job's folder.

    With ``progress``, a folder that the caller keeps between runs, only rows
    after those of the last finished run are refreshed; without it, all are.
    """
    c, r = _inputs(spark, base)
    path = run_folder(spark, "contacts_snapshot")

    def refresh(pending: DataFrame) -> DataFrame:
        first, last = pending.agg(F.min("row"), F.max("row")).first()
        sheet = (contact_scan(c) if first is None else contact_refresh(c, r, first, last, run_date(r))[0])
        sheet.write.parquet(path)
        return spark.read.parquet(path)

    return continue_refresh(c, progress or run_folder(spark, "refresh_progress"), refresh, SHEET_FIRST_ROW, force=not progress)


def contact_backfill(contacts: DataFrame, responses: DataFrame, start_row: int, as_of: _dt.date) -> DataFrame:
    """Patches for stored rows before ``start_row`` that lack a new email or a phone.

    Screening is skipped; the email status names its provider and phones,
    looked up at the old company, are written last so their status wins.
    """
    need = cops.enrichment_backfill(contacts, start_row)
    rows = contact_scan(contacts).join(need, "row")
    candidates = ops.finder_candidates(responses)
    wl = rows.select("row", profile_url_key(F.col("linkedin_url")).alias("url_key"),
                     F.explode(F.filter(F.array(
                         F.when(F.col("need_email"), F.struct(F.lit("email").alias("kind"), F.lit("changer").alias("pass"),
                                                             F.col("new_company").alias("company"))),
                         F.when(F.col("need_phone"), F.struct(F.lit("phone").alias("kind"), F.lit("general").alias("pass"),
                                                             F.col("company_name").alias("company")))),
                         lambda x: x.isNotNull())).alias("w")).select("row", "url_key", "w.*")
    emails = ops.email_waterfall(wl, candidates)
    phones = ops.phone_waterfall(wl, candidates)
    keyed = rows.select("row", "need_email", "need_phone", profile_url_key(F.col("linkedin_url")).alias("url_key"))
    j = (keyed.join(emails, "url_key", "left")
         .join(phones.select("url_key", "phone", F.col("provider").alias("phone_provider")), "url_key", "left"))
    today = F.lit(as_of.strftime("%Y-%m-%d"))
    null = F.lit(None).cast("string")
    email_patch = j.filter(F.col("need_email") & F.col("email").isNotNull()).select(
        "row", (F.col("row") * 2).alias("seq"), F.col("email").alias("new_email"), null.alias("new_phone"),
        F.concat(F.lit("Email Found ("), F.col("provider"), F.lit(")")).alias("enrichment_status"),
        today.alias("last_processed_date"))
    phone_patch = j.filter(F.col("need_phone") & F.col("phone").isNotNull()).select(
        "row", (F.col("row") * 2 + 1).alias("seq"), null.alias("new_email"), F.col("phone").alias("new_phone"),
        F.concat(F.lit("Phone Found ("), F.col("phone_provider"), F.lit(")")).alias("enrichment_status"),
        today.alias("last_processed_date"))
    return email_patch.unionByName(phone_patch)


def run_contact_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Backfill stored rows before the first pending row, then refresh from it;
    both patch sets apply to one new snapshot, backfill first."""
    c, r = _inputs(spark, base)
    as_of = run_date(r)
    done = (c.filter(F.coalesce(F.col("last_processed_date"), F.lit("")) != "")
            .agg(F.max("row").alias("m")).first()["m"])
    start = (done + 1) if done is not None else SHEET_FIRST_ROW
    back = contact_backfill(c, r, start, as_of)
    _, patches, _ = contact_refresh(c, r, start, None, as_of)
    offset = F.lit(1 << 40)
    allp = back.unionByName(patches.withColumn("seq", F.col("seq") + offset), allowMissingColumns=True)
    new_sheet = cops.contact_patch(contact_scan(c), allp)
    path = run_folder(spark, "contacts_snapshot")
    new_sheet.write.parquet(path)
    return spark.read.parquet(path)


def profile_url_discover(contacts: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Profile URLs for contacts with both names and no valid URL, from landed
    search pages.  A search page is keyed by its ``q`` query parameter
    (first, last and company); its first profile link is taken."""
    q = F.regexp_extract(F.col("url"), r"[?&]q=([^&#]*)", 1)
    key = F.lower(F.regexp_replace(F.regexp_replace(F.url_decode(F.replace(q, F.lit("+"), F.lit(" "))),
                                                    r"\s+", " "), r"^ | $", ""))
    link = F.regexp_extract(F.col("html"), r"(https?://([a-z]{2,3}\.)?linkedin\.com/in/[A-Za-z0-9_%-]+)", 1)
    pages = (search_pages.select(key.alias("search_key"), "page_id", link.alias("profile_url"))
             .filter((F.col("search_key") != "") & (F.col("profile_url") != ""))
             .groupBy("search_key").agg(F.min_by("profile_url", "page_id").alias("profile_url")))
    c = contacts.filter(~is_blank(F.col("first_name")) & ~is_blank(F.col("last_name"))
                        & ~profile_url_valid(F.col("linkedin_url")))
    ckey = F.lower(F.trim(F.concat_ws(" ", F.trim(F.col("first_name")), F.trim(F.col("last_name")), F.trim(F.col("company_name")))))
    return (c.select("row", ckey.alias("search_key")).join(pages, "search_key")
            .select("row", F.col("profile_url").alias("linkedin_url"), F.lit(True).alias("discovered")))


def run_profile_url_discover(spark: SparkSession, base: str) -> DataFrame:
    return profile_url_discover(contact_scan(read_table(spark, base, "contacts"), SHEET_FIRST_ROW, None),
                                read_table(spark, base, "pages"))


def run_contact_discovery_job(spark: SparkSession, base: str) -> DataFrame:
    """Find missing profile links on landed search pages and refresh those contacts.

    The new sheet, with links and refreshed cells, and the run's counters are
    written to the job's folder.
    """
    contacts, responses = _inputs(spark, base)
    sheet = contact_scan(contacts)
    kept = sheet.filter(cops.screen_reason(F.col("email"), F.col("first_name"), F.col("last_name")) == "")
    root = run_folder(spark, "contact_discovery")
    ops.discover_profiles(kept, read_table(spark, base, "web_pages")).write.parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    links = outcomes.filter("outcome = 'found'").select("row", F.lit(0).alias("seq"), F.col("discovered_url").alias("linkedin_url"))
    linked = cops.contact_patch(sheet, links)
    new_sheet, patches, refreshed = contact_refresh(linked.join(links, "row", "left_semi"), responses, None, None,
                                                    run_date(responses))
    cops.contact_patch(linked, patches).write.parquet(f"{root}/contacts")
    ops.run_summary(refreshed.withColumn("discovered", F.lit(True))).write.parquet(f"{root}/counters")
    return outcomes


CONTACT_DISCOVERY_JOB_SQL = f"""
WITH screened AS ({CONTACT_SCREEN_SQL}), keys AS ({PROFILE_URL_KEYS_SQL}),
s AS (SELECT lower(coalesce(first_name, '')) AS f, lower(coalesce(last_name, '')) AS l, lower(coalesce(company, '')) AS c,
             arg_max(coalesce(content, ''), (fetched_at, page_id)) AS content
      FROM web_pages WHERE kind = 'search' AND status = 200 GROUP BY ALL),
j AS (SELECT row, coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' AS nameless, content,
             regexp_extract(content, 'https?://(?:www\\.)?linkedin\\.com/in/([A-Za-z0-9_-]+)', 1) AS name
      FROM contacts LEFT JOIN s ON f = lower(coalesce(first_name, '')) AND l = lower(coalesce(last_name, ''))
                               AND c = lower(coalesce(company_name, ''))
      WHERE row IN (SELECT row FROM screened WHERE skip_reason = '') AND row IN (SELECT row FROM keys WHERE NOT url_valid))
SELECT row, CASE WHEN nameless THEN 'no name' WHEN content IS NULL THEN 'not searched'
                 WHEN name <> '' THEN 'found' ELSE 'not found' END AS outcome,
       CASE WHEN NOT nameless AND name <> '' THEN 'https://linkedin.com/in/' || name END AS discovered_url
FROM j
"""
