"""Job-change verdicts against a plain-Python reading of the rules."""

from __future__ import annotations

import difflib
import re

import pytest
from leadloom.sources.contacts import contact_scan

SUFFIXES = ["inc\\.?", "llc\\.?", "ltd\\.?", "corp\\.?", "corporation", "co\\.?", "company", "limited", "gmbh",
            "ag", "sa", "plc", "pvt\\.?\\s+ltd\\.?", "private\\s+limited", "technologies", "solutions?",
            "software", "group", "holdings?"]
ALIASES = [{"meta", "facebook", "meta platforms"}, {"alphabet", "google", "alphabet inc"}, {"x", "twitter", "x corp"}]


def _norm(name):
    s = (name or "").strip().lower()
    for suf in SUFFIXES:
        s = re.sub(r",?\s+" + suf + r"$", "", s)
    s = re.sub(r"\s+\(.*?\)$", "", s)
    return " ".join(s.split())


def _verdict(crm, prof, threshold=0.85):
    crm, prof = crm or "", prof or ""
    if not crm.strip() or not prof.strip():
        return False, 0.0, "missing"
    p, c = _norm(prof), _norm(crm)
    if p == c:
        return False, 1.0, "equal"
    if p in c or c in p:
        return False, 0.95, "substring"
    if any(p in g and c in g for g in ALIASES):
        return False, 0.98, "alias"
    s = difflib.SequenceMatcher(None, p, c).ratio()
    return (False, s, "ratio") if s >= threshold else (True, 1 - s, "ratio")


def test_normalisation_examples():
    assert _norm("Acme Pvt Ltd") == "acme pvt"
    assert _norm("Acme Inc (US)") == "acme inc"
    assert _norm("Acme Technology") == "acme technology"
    assert _norm("Acme Technologies") == "acme"


def test_contact_status_priority(spark):
    import datetime as dt

    from leadloom.operators.enrichment import contact_status
    url = "https://www.linkedin.com/in/ann-lee"
    long_err = "Upstream gateway refused the request because the quota for this key ran out"
    rows = [
        (1, url, "Invalid email", None, None, None, None, None, None, None, None),
        (2, url, "", "usable", "", True, "NewCo", "CFO", "+1 555 0100", "mobile_finder", "ann@newco.io"),
        (3, url, "", "usable", "", False, "OldCo", "CFO", "+1 555 0101", "bulk_finder", None),
        (4, url, "", "usable", "", True, "NewCo", None, None, None, None),
        (5, url, "", "private", "", None, None, None, None, None, None),
        (6, url, "", "error", "Profile not found", None, None, None, None, None, None),
        (7, url, "", "error", "Incomplete data, please retry", None, None, None, None, None, None),
        (8, url, "", "error", long_err, None, None, None, None, None, None),
        (9, url, "", "usable", "", False, "OldCo", "CFO", None, None, None),
        (10, "https://example.com/ann", "", "usable", "", True, "NewCo", "CFO", None, None, None),
    ]
    df = spark.createDataFrame(rows, "row bigint, linkedin_url string, skip_reason string, profile_status string, "
                                     "profile_error string, changed boolean, current_company string, "
                                     "current_title string, phone string, phone_provider string, email string")
    got = {r.row: r for r in contact_status(df, dt.date(2024, 6, 1)).collect()}
    status = {k: r.enrichment_status for k, r in got.items()}
    assert status == {1: "Invalid email", 2: "Email Found", 3: "Phone Found (bulk_finder)", 4: "Email Not Found",
                      5: "Profile Private", 6: "LinkedIn Not Found", 7: "Profile Data Incomplete - Retry",
                      8: "Error: " + long_err, 9: "LinkedIn Validated", 10: "Email Not Found"}
    assert (got[1].confirmed_linkedin, got[1].job_changed, got[1].new_email, got[1].linkedin_validation_date) == \
        (None, None, None, None)
    assert got[1].last_processed_date == "2024-06-01"
    assert (got[2].confirmed_linkedin, got[2].job_changed, got[2].new_company, got[2].new_job_title) == \
        ("Yes", "Yes", "NewCo", "CFO")
    assert (got[4].new_company, got[4].new_job_title) == ("NewCo", "")
    assert got[5].confirmed_linkedin is None and got[5].job_changed == "No"
    assert (got[9].confirmed_linkedin, got[9].job_changed, got[9].new_company) == ("Yes", "No", None)
    assert (got[10].confirmed_linkedin, got[10].job_changed) == ("No", "No")


def test_waterfalls(spark):
    from leadloom.operators.enrichment import email_waterfall, phone_waterfall
    work = spark.createDataFrame([
        (1, "k1", "phone", "general", "Acme Inc"),
        (2, "k2", "phone", "general", "Acme"), (2, "k2", "phone", "changer", "NewCo"),
        (2, "k2", "email", "changer", "NewCo"),
        (3, "k3", "phone", "general", "Acme"),
    ], "row bigint, url_key string, kind string, pass string, company string")
    cand = spark.createDataFrame([
        (1, 0, "bulk_finder", "phone", "+1 555 0001", None, "k1", "acme"),
        (2, 0, "mobile_finder", "phone", "+1 555 0002", "mobile", "k1", "acme"),
        (3, 0, "mobile_finder", "phone", "+1 555 0003", "mobile", "k2", "acme"),
        (4, 0, "bulk_finder", "phone", "+1 555 0004", None, "k2", "newco"),
        (5, 0, "mobile_finder", "email", "m@newco.io", None, "k2", "newco"),
        (6, 0, "bulk_finder", "email", "b@newco.io", None, "k2", "newco"),
        (7, 0, "mobile_finder", "phone", "+1 555 0007", "mobile", "k3", "other"),
    ], "seq bigint, ord int, provider string, value_kind string, value string, phone_type string, "
       "url_key string, company_key string")
    phones = {r.url_key: (r.phone, r.phone_type, r.provider) for r in phone_waterfall(work, cand).collect()}
    assert phones == {"k1": ("+1 555 0002", "mobile", "mobile_finder"),
                      "k2": ("+1 555 0004", "work", "bulk_finder")}
    emails = {r.url_key: (r.email, r.provider) for r in email_waterfall(work, cand).collect()}
    assert emails == {"k2": ("b@newco.io", "bulk_finder")}


def test_enrichment_match_by_url_then_name(spark):
    import datetime as dt

    from leadloom.operators.enrichment import enrichment_match
    when = dt.datetime(2024, 4, 1)
    req = (None, None, None, None)
    # Made-up finder responses for the test.
    responses = spark.createDataFrame([
        (1, "bulk_finder", "email", 1, req, '[{"linkedin_url": "https://www.linkedin.com/in/ann", "email": "a@x.io"}]', when),
        (2, "bulk_finder", "email", 1, req, '{"results": [{"first_name": "Bob", "last_name": "Ray", "email": "b@x.io"}]}', when),
        (3, "bulk_finder", "email", 1, req, '[{"first_name": "bob", "last_name": "ray", "email": "b2@x.io"}]', when),
        (4, "mobile_finder", "phone", 1, req, '[{"first_name": "Cy", "last_name": "Day", "mobile": "+1 555"}]', when),
    ], "seq bigint, provider string, kind string, attempt int, "
       "request struct<url:string,first_name:string,last_name:string,company:string>, payload string, "
       "received_at timestamp")
    contacts = spark.createDataFrame([(2, "linkedin.com/in/ann/", "Ann", "Lee"), (3, "", "Bob", "Ray"),
                                      (4, "", "Cy", "Day"), (5, None, None, None)],
                                     "row bigint, linkedin_url string, first_name string, last_name string")
    got = {r.row: (r.matched_by, r.seq, r.ord) for r in enrichment_match(contacts, responses).collect()}
    assert got == {2: ("url", 1, 0), 3: ("name", 3, 0)}


def test_run_summary_counts_each_contact_once(spark):
    from leadloom.operators.enrichment import run_summary
    rows = [("Missing Email", None, None, None, None, None, False),
            ("", "usable", "", True, "+1 555", "a@x.io", False),
            ("", "usable", "", False, "+1 556", None, True),
            ("", "private", "", None, None, None, False),
            ("", "error", "Profile not returned", None, None, None, False),
            (None, "usable", "", True, None, None, None)]
    df = spark.createDataFrame(rows, "skip_reason string, profile_status string, profile_error string, "
                                     "changed boolean, phone string, email string, discovered boolean")
    r = run_summary(df).first()
    assert (r.total, r.processed, r.skipped, r.job_changers, r.phones_found, r.emails_found) == (6, 5, 1, 2, 2, 1)
    assert (r.errors, r.profiles_validated, r.profiles_private, r.profiles_not_found, r.profiles_discovered) == \
        (1, 3, 1, 1, 1)


def test_enrichment_worklist_rules(spark):
    from leadloom.operators.enrichment import enrichment_worklist
    url = "https://www.linkedin.com/in/ann"
    rows = [(1, url, "", "OldCo", "NewCo", False),
            (2, url, "+1 555", "OldCo", "NewCo", True),
            (3, url, "", "OldCo", "NewCo", True),
            (4, "https://example.com/x", "", "OldCo", None, None),
            (5, url, " ", "OldCo", None, False)]
    df = spark.createDataFrame(rows, "row bigint, linkedin_url string, phone_number string, company_name string, "
                                     "current_company string, changed boolean")
    got = sorted((r.row, r.kind, r["pass"], r.company, r.url_key)
                 for r in enrichment_worklist(df).collect())
    key = "linkedin.com/in/ann"
    assert got == [(1, "phone", "general", "OldCo", key),
                   (2, "email", "changer", "NewCo", key), (2, "phone", "changer", "NewCo", key),
                   (3, "email", "changer", "NewCo", key), (3, "phone", "changer", "NewCo", key),
                   (3, "phone", "general", "OldCo", key)]
