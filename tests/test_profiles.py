"""Profiles from landed responses, joined to contacts.  All profiles and pages here are made up for the tests."""

from __future__ import annotations

import json

from leadloom.operators.enrichment import phone_waterfall
from leadloom.operators.profiles import (contact_profile_join, detect_job_change, profile_flatten, resolved_profiles,
                                         side_venture_flag)
from leadloom.plans.enrichment import profile_url_discover, refresh_stages
from leadloom.sources.contacts import CONTACT_COLUMNS

RESPONSES = ("seq bigint, provider string, kind string, attempt int, "
             "request struct<url:string,first_name:string,last_name:string,company:string>, payload string, received_at timestamp")
CONTACTS = "row bigint, " + ", ".join(f"{c} string" for c in CONTACT_COLUMNS[1:])
ANN = {"url": "https://www.linkedin.com/in/ann/", "name": "Ann", "experience": [
    {"company": "Old Co", "title": "Engineer", "end_date": "2020-01"},
    {"company": {"name": "Acme Inc"}, "title": "CTO", "end_date": "Present", "is_current": True},
    {"company_name": "Globex", "title": "Advisor", "is_current": True}]}
BOB = "https://linkedin.com/in/bob"


def _responses(spark, *payloads, provider="profile_api"):
    return spark.createDataFrame([(i, provider, "profile", 1, None, p if isinstance(p, str) else json.dumps(p), None)
                                  for i, p in enumerate(payloads)], RESPONSES)


def _contacts(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in CONTACT_COLUMNS) for r in rows], CONTACTS)


def test_flat_profiles_by_status(spark):
    got = profile_flatten(_responses(
        spark, [ANN, {"url": BOB, "error": "Timeout"}], {"url": BOB, "is_private": True, "name": "Bob"},
        {"url": BOB, "status": "error"}, {"url": BOB, "current_company": {"name": "Initech", "title": "CEO"}}, "not json"))
    rows = {(r.seq, r.ord): r for r in got.collect()}
    assert sorted(r.status for r in rows.values()) == ["error", "error", "private", "usable", "usable"]
    ann, *_ = [r for r in rows.values() if r.name == "Ann"]
    assert (ann.url_key, ann.current_company, ann.current_title) == ("linkedin.com/in/ann", "Acme Inc", "CTO")
    assert [e.is_current for e in ann.experiences] == [False, True, True]
    by_seq = {r.seq: r for r in rows.values() if r.url == BOB}
    assert (by_seq[0].error, by_seq[2].error) == ("Timeout", "Unknown error")
    assert by_seq[1].name is None and by_seq[1].is_private
    assert (by_seq[3].current_company, by_seq[3].current_title) == ("Initech", "CEO")


def test_contacts_get_their_trusted_profile_or_the_reason(spark):
    profiles = resolved_profiles(_responses(spark, {"url": BOB, "error": "timeout"}, ANN,
                                            {"url": BOB, "name": "Bob", "current_company_name": "Initech"}))
    contacts = _contacts(spark, {"row": 1, "linkedin_url": "no.linkedin.com/in/Ann"}, {"row": 2, "linkedin_url": ""},
                         {"row": 3, "linkedin_url": "linkedin.com/in/nobody"}, {"row": 4, "linkedin_url": BOB})
    got = {r.row: (r.profile_status, r.profile_error, r.current_company)
           for r in contact_profile_join(contacts, profiles).collect()}
    assert got == {1: ("usable", None, "Acme Inc"), 2: ("error", "No LinkedIn URL", None),
                   3: ("error", "Profile not returned", None), 4: ("usable", None, "Initech")}


def test_a_role_kept_at_the_old_company_leaves_the_verdict(spark):
    contacts = _contacts(spark, *({"row": i, "linkedin_url": ANN["url"], "company_name": c}
                                  for i, c in enumerate(["Globex Ltd", "Old Co", "Acme", ""])))
    pairs = contact_profile_join(contacts, resolved_profiles(_responses(spark, ANN)))
    flagged = side_venture_flag(detect_job_change(pairs, "current_company", "company_name"))
    assert {r.row: (r.changed, r.still_at_company) for r in flagged.collect()} == {
        0: (True, True), 1: (True, False), 2: (False, True), 3: (False, False)}


def test_profile_links_from_search_pages(spark):
    person = {"first_name": "Ann", "last_name": "Lee", "company_name": "Acme"}
    contacts = _contacts(spark, {**person, "row": 1}, {**person, "row": 2, "linkedin_url": "linkedin.com/in/ann"},
                         {**person, "row": 3, "last_name": ""}, {**person, "row": 4, "company_name": "Other"})
    link = '<a href="https://no.linkedin.com/in/ann-lee?x=1">Ann</a> <a href="https://linkedin.com/in/other">'
    pages = spark.createDataFrame([(8, "https://search.example/?q=ann+LEE%20acme&p=1", link), (9, "https://search.example/?q=ann+lee+acme", link[60:]),
                                   (7, "https://search.example/?q=Ann+Lee+Acme", "no link"), (6, None, link)],
                                  "page_id bigint, url string, html string")
    assert [tuple(r) for r in profile_url_discover(contacts, pages).collect()] == [
        (1, "https://no.linkedin.com/in/ann-lee", True)]


def test_a_refresh_shuffles_only_what_it_reads(spark):
    """Profile details that no later step reads stay out; repeated rows and empty links still count."""
    person = {"email": "ann@initech.io", "first_name": "Ann", "last_name": "Lee", "linkedin_url": BOB}
    contacts = _contacts(spark, *[{**person, "row": 1, "company_name": "Globex"}] * 2,
                         {**person, "row": 2, "company_name": "Initech"},
                         {**person, "row": 3, "company_name": "Globex", "linkedin_url": None},
                         {"row": 4, "linkedin_url": BOB}, {**person, "row": None, "company_name": "Initech"})
    found = [("mobile_finder", "Globex", {"mobile": "111"}), ("bulk_finder", "Initech Inc", {"phone": "+47 2222222222"}),
             ("bulk_finder", "initech", {"email": "bob@initech.io"})]
    finds = spark.createDataFrame([(i + 9, p, "person", 1, (BOB, None, None, c), json.dumps(v), None)
                                   for i, (p, c, v) in enumerate(found)], RESPONSES)
    profile = _responses(spark, {"url": BOB, "headline": "CEO", "current_company_name": "Initech", "title": "CEO"})
    outcomes = refresh_stages(contacts, profile.unionByName(finds), None, None)["outcomes"]
    assert "experiences" not in outcomes._jdf.queryExecution().executedPlan().toString()
    work = ("usable", False, "Initech", "+47 2222222222", None)
    got = [(r.row, r.profile_status, r.changed, r.current_company, r.phone, r.email) for r in outcomes.collect()]
    assert sorted(got, key=str) == sorted([
        *[(1, "usable", True, "Initech", "+47 2222222222", "bob@initech.io")] * 4, (2, *work),
        (3, "error", False, None, None, None), (4, None, None, None, None, None), (None, *[None] * 5)], key=str)


def test_phone_lookups_are_shuffled_once(spark):
    """Both passes may ask for one company; the lookups are grouped by the keys that join them to the finds."""
    lookups = spark.createDataFrame([(1, "k", "phone", "general", "Acme"), (2, "k", "phone", "changer", "Acme Inc"),
                                     (3, "k", "phone", "general", "Old"), (4, "", "phone", "general", None)],
                                    "row bigint, url_key string, kind string, pass string, company string")
    finds = spark.createDataFrame([(1, 0, "mobile_finder", "phone", "111", "mobile", "k", "old"),
                                   (2, 0, "bulk_finder", "phone", "222", None, "k", "acme"), (3, 0, "bulk_finder", "phone", "333", None, "", "")],
                                  "seq bigint, ord int, provider string, value_kind string, value string, phone_type string, "
                                  "url_key string, company_key string")
    got = phone_waterfall(lookups, finds.hint("merge"))
    assert [tuple(r) for r in got.collect()] == [("k", "222", "work", "bulk_finder")]
    plan = got._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 3  # lookups, finds, and the best find of each profile
