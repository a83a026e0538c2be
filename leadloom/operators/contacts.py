"""Contact-sheet operators: screening, profile URL keys, sparse patches,
the reject ledger, resume bookkeeping and the backfill worklist.

All of them are narrow projections or one keyed shuffle; none collects rows
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_position
from ..functions.text import is_blank, strip_ws
from ..functions.urls import (profile_fetch_url, profile_url_key, profile_url_valid,
                              profile_username)
from ..sources.contacts import CONTACT_COLUMNS, WRITABLE_COLUMNS

# Mailbox names that belong to a role rather than a person.
ROLE_MAILBOXES = [
    "info", "contact", "hello", "support", "admin", "sales", "marketing", "team",
    "general", "noreply", "no-reply", "billing", "accounts", "hr", "legal", "press",
    "media", "partnerships", "office", "reception", "inquiry", "enquiry", "feedback",
    "invitation", "biteam", "appintegrations",
]

# Full names that denote a team account (matched case-insensitively, whole name).
TEAM_NAME_PATTERNS = [
    r"(BI|IT|HR|Sales|Marketing|Finance|Legal|Support|Admin|Operations)\s+(Team|Department|Group)",
    r"Team\s+\w+",
    r"\w+\s+Team",
    r"(Office|Executive|Administrative)\s+Assistant",
    r"(Company|Corporate|Business)\s+Account",
    r"Application\s+Integrations?",
    r"(General|Main)\s+Contact",
]

# First names that denote a team when no last name is given (exact case).
TEAM_FIRST_NAMES = ["BI", "IT", "HR", "Sales", "Marketing", "Team", "Admin", "Support"]

DEFAULT_INTERNAL_DOMAINS = ["ourco.example"]


def screen_reason(email, first_name, last_name,
                  internal_domains: Sequence[str] = tuple(DEFAULT_INTERNAL_DOMAINS)):
    """The first skip reason that fires for one contact, else ''."""
    e = F.lower(strip_ws(email))
    full_name = strip_ws(F.concat_ws(" ", F.coalesce(first_name, F.lit("")),
                                     F.coalesce(last_name, F.lit(""))))
    team_name = "(?iU)^(" + "|".join(f"(?:{p})" for p in TEAM_NAME_PATTERNS) + ")$"
    mailbox = "^(" + "|".join(m.replace("-", r"\-") for m in ROLE_MAILBOXES) + ")@"
    reason = F.when(is_blank(email), F.lit("Missing Email"))
    for d in internal_domains:
        reason = reason.when(e.endswith("@" + d), F.lit(f"Skip - Internal ({d})"))
    reason = (reason
              .when(e.rlike(mailbox), F.lit("Skip - Generic Email Account"))
              .when((full_name != "") & full_name.rlike(team_name), F.lit("Skip - Generic Team Account"))
              .when(~is_blank(first_name) & is_blank(last_name)
                    & strip_ws(first_name).isin(TEAM_FIRST_NAMES),
                    F.lit("Skip - Generic Team Account"))
              .otherwise(F.lit("")))
    return reason


def contact_screen(contacts: DataFrame,
                   internal_domains: Sequence[str] = tuple(DEFAULT_INTERNAL_DOMAINS)) -> DataFrame:
    """(row, skip_reason): the first rule that fires, or '' to keep the contact."""
    return contacts.select(
        "row",
        screen_reason(F.col("email"), F.col("first_name"), F.col("last_name"),
                      internal_domains).alias("skip_reason"))


def with_profile_url_keys(contacts: DataFrame, url_col: str = "linkedin_url") -> DataFrame:
    """Append url_valid, url_key, username and fetch_url for the profile URL."""
    u = F.col(url_col)
    return contacts.withColumns({
        "url_valid": profile_url_valid(u),
        "url_key": profile_url_key(u),
        "username": F.when(~is_blank(u), profile_username(u)),
        "fetch_url": profile_fetch_url(u),
    })


def profile_url_keys(contacts: DataFrame) -> DataFrame:
    """(row, url_valid, url_key, username, fetch_url) per contact."""
    return with_profile_url_keys(contacts.select("row", "linkedin_url")).select(
        "row", "url_valid", "url_key", "username", "fetch_url")


def contact_patch(contacts: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply sparse cell patches by row.

    For each row and writable column, the non-NULL patch value with the
    highest ``seq`` wins; NULL leaves the cell and '' clears it.  Patches are
    reduced to one row per sheet row with ``max_by`` (a partial aggregate, so
    a row patched many times is combined map-side before the shuffle), then
    left-joined to the contacts.
    """
    writable = [c for c in WRITABLE_COLUMNS if c in patches.columns]
    reduced = (patches.filter(F.col("row").isNotNull())
               .groupBy("row")
               .agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"__p_{c}")
                      for c in writable]))
    joined = contacts.join(reduced, "row", "left")
    return joined.select(*[
        F.coalesce(F.col(f"__p_{c}"), F.col(c)).alias(c) if c in writable else F.col(c)
        for c in CONTACT_COLUMNS])


def reject_ledger(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Open reject entries after a run.

    ``ledger`` holds (row, error, payload, failed_at) from earlier runs;
    ``outcomes`` holds (row, seq, ok, error, payload[, failed_at]) of this run.
    Per row the latest event decides: a failure keeps or opens the entry, a
    success closes it.  Earlier ledger entries rank below every outcome.
    """
    fail_time = (F.col("failed_at") if "failed_at" in outcomes.columns
                 else F.current_timestamp())
    events = (ledger.select("row", F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("seq"),
                            F.lit(False).alias("ok"), "error", "payload",
                            F.col("failed_at").cast("timestamp").alias("failed_at"))
              .unionByName(outcomes.select(
                  "row", F.lit(1).alias("src"), F.col("seq").cast("bigint").alias("seq"),
                  F.col("ok").cast("boolean").alias("ok"), "error", "payload",
                  fail_time.cast("timestamp").alias("failed_at"))))
    order = F.struct(F.col("src"), F.coalesce(F.col("seq"), F.lit(-(1 << 62))))
    latest = (events.filter(F.col("row").isNotNull())
              .groupBy("row")
              .agg(F.max_by(F.struct("ok", "error", "payload", "failed_at"), order).alias("e")))
    return (latest.filter(~F.coalesce(F.col("e.ok"), F.lit(False)))
            .select("row", F.col("e.error").alias("error"), F.col("e.payload").alias("payload"),
                    F.col("e.failed_at").alias("failed_at")))


def contacts_pending(contacts: DataFrame, last_done: int | None, start_row: int | None,
                     end_row: int | None, reverse: bool = False, force: bool = False) -> DataFrame:
    """Rows a restarted refresh still has to process.

    Forward runs continue above ``last_done``; reverse runs walk down from the
    top and continue below it.  ``force`` or no saved state makes every row
    in range pending.  ``position`` is the 1-based processing order and
    ``new_since_state`` marks rows above the saved high-water row.
    """
    rows = contacts.select("row")
    if start_row is not None:
        rows = rows.filter(F.col("row") >= start_row)
    if end_row is not None:
        rows = rows.filter(F.col("row") <= end_row)
    if last_done is not None and not force:
        rows = rows.filter(F.col("row") < last_done if reverse else F.col("row") > last_done)
    order = F.col("row").desc() if reverse else F.col("row").asc()
    new_since = F.lit(False) if last_done is None else (F.col("row") > F.lit(last_done))
    return (global_position(rows, [order])
            .withColumn("new_since_state", new_since)
            .select("row", "position", "new_since_state"))


def enrichment_backfill(contacts: DataFrame, start_row: int) -> DataFrame:
    """Stored rows before ``start_row`` that still need a new email or a phone.

    Screening is not applied.  Phones are looked up at the old company,
    emails at the new one.
    """
    c = contacts.filter((F.col("row") >= 2) & (F.col("row") < F.lit(start_row)))
    c = c.filter(profile_url_valid(F.col("linkedin_url")))
    need_email = (F.coalesce(F.col("job_changed") == "Yes", F.lit(False)) & is_blank(F.col("new_email")))
    need_phone = is_blank(F.col("phone_number")) & is_blank(F.col("new_phone"))
    return (c.select("row", need_email.alias("need_email"), need_phone.alias("need_phone"),
                     F.when(need_email, F.col("new_company")).otherwise(F.col("company_name"))
                     .alias("lookup_company"))
            .filter(F.col("need_email") | F.col("need_phone")))
