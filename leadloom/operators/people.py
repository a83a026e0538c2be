"""Contacts that are the same person, and the companies that known users moved to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.company import normalize_company
from ..functions.text import is_blank, strip_ws
from ..functions.urls import profile_url_valid, profile_username
from ..sources.contacts import CELL_COLUMNS
from .contacts import screen_reason
from .leads import bot_hit, distinct_events, valid_lead
from .reviews import connected_components


def _screened(contacts: DataFrame, *reasons: str) -> DataFrame:
    return contacts.filter(screen_reason(F.col("email"), F.col("first_name"), F.col("last_name")).isin(*reasons))


def _address(c: str) -> Column:
    a = F.lower(strip_ws(c))
    return F.when(a != "", F.concat(F.lit("mail:"), a))


def same_person(contacts: DataFrame) -> DataFrame:
    """(row, person, size): contacts that share an address or a profile, over any number of links.

    ``person`` is the lowest row of all contacts of that person, ``size`` their
    number.  Old and new addresses count alike.  Team, role and internal
    accounts are left out; a contact without an address takes part by its
    profile.

    Each address and profile links its contacts to the lowest row that has it,
    so one on very many rows gives as many links as rows, not their pairs.
    """
    profile = F.when(profile_url_valid("linkedin_url"),
                     F.concat(F.lit("profile:"), F.lower(profile_username("linkedin_url"))))
    people = _screened(contacts, "", "Missing Email").select(
        "row", F.array_distinct(F.array_compact(F.array(_address("email"), _address("new_email"), profile))).alias("keys"))
    keyed = people.select("row", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = keyed.join(first, "key").filter(F.col("row") > F.col("first"))
    found = connected_components(links.select(F.col("first").alias("src"), F.col("row").alias("dst")))
    members = (people.select("row").join(found.withColumnRenamed("node", "row"), "row", "left")
               .select("row", F.coalesce("component", "row").alias("person")))
    sizes = found.groupBy(F.col("component").alias("person")).agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "person", "left").select("row", "person", F.coalesce("size", F.lit(1)).alias("size"))


def merged_people(contacts: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one contact row per person, the rows merged away with their ``person``).

    The person's lowest row stays; each of its blank cells takes the first
    filled one of the person's other rows.
    """
    rows = contacts.join(members, "row")
    alone = rows.filter("size = 1").select("row", *CELL_COLUMNS)
    filled = [F.coalesce(F.min_by(c, F.when(~is_blank(c), F.col("row"))), F.min_by(c, "row")).alias(c) for c in CELL_COLUMNS]
    joined = rows.filter("size > 1").groupBy(F.col("person").alias("row")).agg(*filled)
    return alone.unionByName(joined), rows.filter("row != person").select("person", "row", *CELL_COLUMNS)


def with_new_employer(contacts: DataFrame) -> DataFrame:
    """Screened contacts with ``mover`` (changed to a named company) and ``reachable`` there."""
    mover = F.coalesce((F.col("job_changed") == "Yes") & (normalize_company("new_company") != ""), F.lit(False))
    return _screened(contacts, "").withColumns({
        "mover": mover, "reachable": mover & ~(is_blank("new_email") & is_blank("new_phone"))})


def company_reengagement(contacts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per company that a known user moved to: movers, how many can be reached, users and leads.

    ``contacts`` comes from :func:`with_new_employer`.  Companies are compared
    by normalised name.  Counts are summed by the name as written before names
    are normalised, so a company on very many rows is normalised once per
    spelling.
    """
    count = lambda c: F.count_if(c).alias
    people = (contacts.groupBy(F.when(F.col("mover"), F.col("new_company")).otherwise(F.col("company_name")).alias("name"))
              .agg(count(F.col("mover"))("movers"), count(F.col("reachable"))("reachable"), count(~F.col("mover"))("users")))
    leads = (distinct_events(submissions.filter("form = 'lead'"), ["submission_id", "ts", "name", "email", "company", "honeypot"])
             .filter(valid_lead() & ~bot_hit())
             .groupBy(F.col("company").alias("name")).agg(F.count(F.lit(1)).alias("leads"), F.max("ts").alias("last_lead")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("movers", "reachable", "users", "leads")]
    return (people.unionByName(leads, allowMissingColumns=True)
            .groupBy(normalize_company("name").alias("company"))
            .agg(*sums, F.max("last_lead").cast("timestamp").alias("last_lead"))
            .filter("company != '' and movers > 0"))
