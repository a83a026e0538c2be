"""Email formats, tiers and the ordered search strategies on made-up prospects."""

from __future__ import annotations

from leadloom.operators.prospects import SEARCH_STRATEGIES, prospect_search_keys


def test_email_formats_and_strategy_order(spark):
    # Made-up prospects for the test.
    rows = [(1, "Ann Lee", "Ann.Lee@acme.io", "CFO at Acme Corp", "acme.io"),
            (2, "Ann Lee", "ann_lee@acme.io", None, "acme.io"),
            (3, "Ann Lee", "a.lee@acme.io", "VP Finance at Acme", "ACME.io "),
            (4, "Ann", "ann@acme.io", None, "acme.io"),
            (5, "Ann Lee", "hello@acme.io", None, "acme.io"),
            (6, None, None, None, "acme.io")]
    df = spark.createDataFrame(rows, "prospect_id bigint, name string, email string, headline string, "
                                     "company_domain string")
    got = {}
    for r in prospect_search_keys(df).collect():
        got.setdefault(r.prospect_id, []).append((r.priority, r.strategy, r.search_key, r.format, r.tier))
    formats = {k: (v[0][3], v[0][4]) for k, v in got.items()}
    assert formats == {1: ("first.last", "high"), 2: ("first_last", "high"), 3: ("f.last", "medium"),
                       4: ("first", "low"), 5: ("custom", "manual"), 6: ("custom", "manual")}
    for v in got.values():
        assert [(p, s) for p, s, *_ in sorted(v)] == list(enumerate(SEARCH_STRATEGIES, start=1))
    keys = [k for _, _, k, *_ in sorted(got[1])]
    assert keys == ["ann.lee@acme.io", "Ann Lee Acme Corp", "Ann Lee acme.io", "acme.io", "Acme Corp jobs"]
    assert [k for _, _, k, *_ in sorted(got[3])][3] == "acme.io"


def test_research_completeness_rule(spark):
    from leadloom.operators.prospects import research_completeness
    prospects = spark.createDataFrame([(1, "acme.io"), (2, " ACME.io"), (3, "empty.io")],
                                      "prospect_id bigint, company_domain string")
    # Made-up research facts for the test: 24 company fields, then one prospect's own.
    facts = [("acme.io", None, f"field{i}", "profile", "x") for i in range(20)]
    facts += [("Acme.io ", None, "hiring", "trigger", "New CFO"), ("acme.io", None, "pain", "pain_point", "Slow close"),
              ("acme.io", None, "cfo", "executive", "Ann"), ("acme.io", None, "sync", "use_case", "Reports"),
              ("acme.io", None, "blank", "profile", "  "), ("acme.io", None, None, "profile", "x")]
    facts += [(None, 1, "pain", "pain_point", "slow close "), (None, 1, "pain", "pain_point", "Manual exports"),
              (None, 1, "role", "person", "CFO"), (None, 1, "team", "person", "5"), (None, 2, "role", "person", "CFO")]
    df = spark.createDataFrame(facts, "company_domain string, prospect_id bigint, field string, kind string, value string")
    got = {r.prospect_id: tuple(r)[1:] for r in research_completeness(prospects, df).collect()}
    assert got == {1: (26, 1, 2, 1, 1, True), 2: (25, 1, 1, 1, 1, False), 3: (0, 0, 0, 0, 0, False)}


def test_headline_tags(spark):
    from leadloom.operators.prospects import INDUSTRY_PAINS, ROLE_PAINS, headline_tag
    # Made-up headlines for the test.
    rows = [(1, "VP Finance at Acme Corp | erp close automation and fp", "software"),
            (2, "Data Engineer at Beta | pipelines dbt", None),
            (3, "Founder", "retail"),
            (4, None, None)]
    got = {r.prospect_id: r for r in headline_tag(
        spark.createDataFrame(rows, "prospect_id bigint, headline string, industry string")).collect()}
    r = got[1]
    assert (r.role, r.seniority, r.role_family, r.company, r.industry) == (
        "VP Finance", "vp", "finance", "Acme Corp", "software")
    assert r.keywords == ["erp", "close", "automation", "and", "fp"]
    assert r.pains == ([p for f, p in ROLE_PAINS if f == "finance"]
                       + [p for i, p in INDUSTRY_PAINS if i == "software"])
    assert (got[2].role_family, got[2].seniority, got[2].keywords) == ("data", None, ["pipelines", "dbt"])
    assert (got[3].role, got[3].company, got[3].role_family) == (None, None, None)
    assert got[4].role is None and got[4].keywords == [] and got[4].pains == []
