"""Merging a person's contact rows, companies to win again, and the lead funnel."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from leadloom.operators.people import company_reengagement, merged_people, same_person, with_new_employer
from leadloom.plans.leads import run_lead_funnel_job
from leadloom.plans.people import run_account_reengagement_job, run_contact_merge_job
from leadloom.session import run_folder
from leadloom.sources.contacts import CONTACT_COLUMNS
from leadloom.sources.tables import read_table

SCHEMA = "row bigint, " + ", ".join(f"{c} string" for c in CONTACT_COLUMNS[1:])
LEADS = "submission_id bigint, ts timestamp, form string, name string, email string, company string, honeypot string"


def _contacts(spark, *rows: dict):
    """Contacts made up for the test; cells not named are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in CONTACT_COLUMNS) for r in rows], SCHEMA)


def test_one_row_per_person_with_blank_cells_filled(spark):
    contacts = _contacts(
        spark,
        {"row": 5, "email": "Ann@A.example ", "first_name": "Ann", "job_title": ""},
        {"row": 3, "email": "", "new_email": "ann@a.example", "linkedin_url": "linkedin.com/in/Ann-A", "phone_number": "1"},
        {"row": 9, "email": "a@b.example", "linkedin_url": "https://no.linkedin.com/in/ann-a/", "job_title": "CEO",
         "phone_number": "2"},
        {"row": 7, "email": "info@a.example", "linkedin_url": "linkedin.com/in/ann-a"},
        {"row": 8, "email": None},
        {"row": 10, "email": None, "linkedin_url": "linkedin.com/company/ann-a"})
    members = same_person(contacts).checkpoint()
    assert sorted(map(tuple, members.collect())) == [(3, 3, 3), (5, 3, 3), (8, 8, 1), (9, 3, 3), (10, 10, 1)]
    people, merged_away = merged_people(contacts, members)
    ann = people.filter("row = 3").first()
    assert (ann.email, ann.first_name, ann.job_title, ann.phone_number) == ("Ann@A.example ", "Ann", "CEO", "1")
    assert sorted(r.row for r in people.collect()) == [3, 8, 10]
    assert sorted((r.person, r.row) for r in merged_away.collect()) == [(3, 5), (3, 9)]
    assert same_person(contacts.limit(0)).count() == 0


def test_merge_outputs_hold_every_row_once(spark, small_dir):
    out = run_folder(spark, "test_merge")
    members = run_contact_merge_job(spark, small_dir, out)
    written = [r.row for t in ("people", "merged_away") for r in spark.read.parquet(f"{out}/{t}").select("row").collect()]
    assert sorted(written) == sorted(r.row for r in members.collect())


def test_companies_to_win_again(spark):
    moved = {"email": "a@b.example", "first_name": "A", "last_name": "B", "job_changed": "Yes"}
    contacts = _contacts(
        spark,
        {**moved, "row": 1, "company_name": "Old", "new_company": "Acme Inc", "new_phone": "1"},
        {**moved, "row": 2, "company_name": "Acme", "new_company": "ACME", "new_email": ""},
        {**moved, "row": 3, "company_name": "acme ltd", "new_company": " "},
        {**moved, "row": 4, "email": "info@b.example", "new_company": "Other"},
        {**moved, "row": 5, "job_changed": "yes", "company_name": "Old", "new_company": "Other"})
    day = dt.datetime(2024, 5, 1)
    leads = [(1, day, "lead", "N", "n@x.example", "Acme", None), (1, day, "lead", "N", "n@x.example", "Acme", None),
             (2, day, "lead", "N", "n@x.example", "Acme", "bot"), (3, day, "lead", "", "n@x.example", "Acme", None)]
    got = company_reengagement(with_new_employer(contacts), spark.createDataFrame(leads, LEADS)).collect()
    assert [tuple(r) for r in got] == [("acme", 2, 1, 1, 1, day)]


def test_movers_are_on_one_list(spark, small_dir):
    out = run_folder(spark, "test_reengagement")
    companies = run_account_reengagement_job(spark, small_dir, out).collect()
    assert spark.read.parquet(f"{out}/call_list").count() == sum(r.reachable for r in companies)
    assert spark.read.parquet(f"{out}/to_enrich").count() == sum(r.movers - r.reachable for r in companies)


def _funnel(rows):
    """The funnel by a walk over all events in time order."""
    leads = sorted({r.submission_id: r for r in rows if r.form == "lead"}.values(), key=lambda r: (r.ts, r.submission_id))
    answers = {}
    for r in sorted((r for r in rows if r.form == "qualifier"), key=lambda r: (r.ts, r.submission_id)):
        answers[r.lead_ref] = r.answer
    attempts, admitted, out = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for r in leads:
        attempts[r.ip].append(r.ts)
        name, email = (r.name or "").strip(" "), (r.email or "").strip(" ").lower()
        local, at, domain = email.partition("@")
        if sum(r.ts - t < dt.timedelta(seconds=60) for t in attempts[r.ip]) > 5:
            stage = "blocked"
        elif not (0 < len(name) <= 100 and local and at and "@" not in domain and "." in domain):
            stage = "invalid"
        elif (r.honeypot or "").strip(" "):
            stage = "bots"
        elif sum(r.ts - t < dt.timedelta(hours=1) for t in admitted[email]) >= 3:
            stage = "limited"
        else:
            stage = "accepted"
            admitted[email].append(r.ts)
        counts = out[r.ts.date().replace(day=1), (r.source or "").strip(" ").lower() or "unknown"]
        counts.update(["leads", stage] + ["qualified"] * (stage == "accepted" and bool((answers.get(r.submission_id) or "").strip(" "))))
    return out


def test_lead_funnel_matches_a_walk(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        got = {(r.month, r.source): {k: v for k, v in r.asDict().items() if k not in ("month", "source") and v}
               for r in run_lead_funnel_job(spark, base).collect()}
        assert got == _funnel(read_table(spark, base, "submissions").collect())
