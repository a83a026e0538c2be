"""Queries over people and their employers: merging a person's contact rows,
and the companies where known users can be won again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.company import COMPANY_SUFFIX_RULES
from ..operators import people as ops
from ..session import run_folder
from ..sources.tables import read_table
from .contacts import CONTACT_SCREEN_SQL, PROFILE_URL_KEYS_SQL
from .leads import LEAD_INTAKE_SQL


def run_contact_merge_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Find the sheet rows of each person and merge them.

    Writes below ``out``, by default a new job folder: ``members`` (the
    result), ``people`` (one contact row per person) and ``merged_away``.
    """
    contacts, out = read_table(spark, base, "contacts"), out or run_folder(spark, "contact_merge")
    ops.same_person(contacts).write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    people, merged_away = ops.merged_people(contacts, members)
    people.write.parquet(f"{out}/people")
    merged_away.write.parquet(f"{out}/merged_away")
    return members


CONTACT_MERGE_JOB_SQL = f"""
WITH RECURSIVE screened AS ({CONTACT_SCREEN_SQL}),
profiles AS ({PROFILE_URL_KEYS_SQL}),
people AS (SELECT c.*, CASE WHEN url_valid THEN lower(username) END AS profile
           FROM contacts c JOIN screened s USING (row) JOIN profiles USING (row)
           WHERE s.skip_reason IN ('', 'Missing Email')),
keys AS (SELECT row, 'mail:' || lower(trim(email)) AS key FROM people WHERE trim(email) <> ''
         UNION SELECT row, 'mail:' || lower(trim(new_email)) FROM people WHERE trim(new_email) <> ''
         UNION SELECT row, 'profile:' || profile FROM people WHERE profile IS NOT NULL),
reached AS (SELECT row, row AS other FROM people
            UNION SELECT r.row, b.row FROM reached r JOIN keys a ON a.row = r.other JOIN keys b ON b.key = a.key)
SELECT row, min(other) AS person, count(*) AS size FROM reached GROUP BY row
"""


def run_account_reengagement_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Companies that known users moved to, with who can be reached and who uses or asks for the product.

    Writes below ``out``, by default a new job folder: ``call_list`` (movers
    with an address or phone at their new company) and ``to_enrich`` (movers
    whom nobody can reach yet).
    """
    contacts = ops.with_new_employer(read_table(spark, base, "contacts"))
    out = out or run_folder(spark, "reengagement")
    movers = contacts.filter("mover")
    (movers.filter("reachable")
     .select("row", "first_name", "last_name", "new_company", "new_job_title", "new_email", "new_phone")
     .write.parquet(f"{out}/call_list"))
    (movers.filter(~F.col("reachable")).select("row", "first_name", "last_name", "linkedin_url", "new_company")
     .write.parquet(f"{out}/to_enrich"))
    return ops.company_reengagement(contacts, read_table(spark, base, "submissions"))


def _company_key_sql(name: str) -> str:
    sql = f"lower(trim(coalesce({name}, '')))"
    for rule in COMPANY_SUFFIX_RULES:
        sql = f"regexp_replace({sql}, '{rule}', '')"
    return rf"trim(regexp_replace({sql}, '\s+', ' ', 'g'))"


ACCOUNT_REENGAGEMENT_JOB_SQL = f"""
WITH screened AS ({CONTACT_SCREEN_SQL}), intake AS ({LEAD_INTAKE_SQL}),
kept AS (SELECT {_company_key_sql("company_name")} AS old_key, {_company_key_sql("new_company")} AS new_key,
                coalesce(job_changed = 'Yes', false) AS changed, new_email <> '' OR new_phone <> '' AS reachable
         FROM contacts JOIN screened USING (row) WHERE skip_reason = ''),
movers AS (SELECT new_key AS company, count(*) AS movers, count(*) FILTER (WHERE reachable) AS reachable
           FROM kept WHERE changed AND new_key <> '' GROUP BY new_key),
users AS (SELECT old_key AS company, count(*) AS users FROM kept WHERE NOT (changed AND new_key <> '') GROUP BY old_key),
leads AS (SELECT {_company_key_sql("company")} AS company, count(DISTINCT submission_id) AS leads, max(ts) AS last_lead
          FROM submissions JOIN intake USING (submission_id) WHERE valid AND NOT bot AND form = 'lead' GROUP BY 1)
SELECT company, movers, reachable, coalesce(users, 0) AS users, coalesce(leads, 0) AS leads, last_lead
FROM movers LEFT JOIN users USING (company) LEFT JOIN leads USING (company)
"""
