"""Page audit on made-up pages with planted claims, against brute force."""

from __future__ import annotations

from leadloom.operators import audit as au

# Made-up page text for the test; the claim phrases are planted on purpose.
PAGES = [
    (1, "u1", "Intro line\nWe push data back to your ERP and write back daily.\nPush to push to PUSH TO"),
    (2, "u2", "\"Our team loves the two-way sync,\" said a customer.\nfooter: bidirectional everything"),
    (3, "u3", "You can export from the ledger and import to sheets.\nfooter: bidirectional everything"),
    (4, "u4", "Nothing to see here.\nfooter: bidirectional everything"),
    (5, "u5", None),
]


def _brute(pages):
    out = set()
    for pid, _, html in pages:
        for i, line in enumerate((html or "").split("\n")):
            low = line.lower()
            for phrase, cat, sev in au.DEFAULT_PHRASES:
                start = low.find(phrase)
                while start >= 0:
                    out.add((pid, i + 1, start, phrase, cat, sev, line.strip()[:200]))
                    start = low.find(phrase, start + 1)
    return out


def test_claim_scan_finds_every_hit(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    got = {tuple(r) for r in au.claim_scan(pages).collect()}
    assert got == _brute(PAGES)


def test_verdicts_and_reports(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    verified = au.claim_verify(au.claim_scan(pages, for_verdict=True), pages)
    v = {(r.page_id, r.line, r.phrase): r.verdict for r in verified.collect()}
    assert v[(1, 2, "push data back")] == "critical"
    assert v[(2, 1, "two-way sync")] == "generic testimonial"
    assert v[(2, 2, "bidirectional")] == "generic testimonial"  # boilerplate on 3 of 5 pages
    assert v[(3, 1, "import to")] == "export from"
    causes = {(r.kind, r.name): (r.pages, r.share) for r in au.audit_cause_report(verified).collect()}
    assert causes[("cause", "generic testimonial")][0] == 3
    assert causes[("category", "Explicit push language")][0] == 2
    seg = {r.segment: r for r in au.audit_segment_report(au.audit_rounds(pages), verified).collect()}
    assert (seg["ALL"].audited, seg["ALL"].flagged, seg["ALL"].critical) == (5, 4, 1)


def test_fetch_fallback_takes_cheapest_success(spark):
    long_text, short_text = "x" * 600, "x" * 100
    rows = [("u1", 1, 10, short_text), ("u1", 2, 11, long_text), ("u1", 3, 12, long_text),
            ("u2", 1, 20, short_text), ("u2", 2, 21, None),
            ("u3", 2, 30, long_text), ("u3", 2, 29, long_text), ("u3", 1, 31, None)]
    df = spark.createDataFrame(rows, "url string, tier int, fetch_id bigint, text string")
    got = {r.url: (r.tier, r.fetch_id, r.attempts, r.to_refetch, r.next_tier)
           for r in au.fetch_fallback(df).collect()}
    assert got == {"u1": (2, 11, 3, False, None), "u2": (None, None, 2, True, 3), "u3": (2, 29, 3, False, None)}


def test_a_claim_deep_in_a_line_is_judged_by_its_own_words(spark):
    # Made-up pages: attributes hold quotes, and the line starts with an unrelated quotation.
    header = '<p class="top">“Great”, a customer said.</p>' + "<i>plain words</i> " * 40
    pages = spark.createDataFrame([
        (1, header + '<p class="a">We write back to your ledger.</p>'),
        (2, '<p>“They write back at once”, a customer said.</p>')], "page_id long, html string")
    verified = au.claim_verify(au.claim_scan(pages, for_verdict=True), pages)
    assert {r.page_id: r.verdict for r in verified.collect()} == {1: "critical", 2: "generic testimonial"}


def test_overlapping_hits_and_letters_that_grow_in_lower_case(spark):
    phrases = [("no no", "a", "LOW"), ("no", "b", "LOW"), ("No No No", "c", "LOW")]
    pages = spark.createDataFrame([(1, "İ no no no\nnono", "x")], "page_id long, html string, line string")
    got = sorted((r.line, r.offset, r.phrase) for r in au.claim_scan(pages, phrases).collect())
    assert got == [(1, 2, "No No No"), (1, 2, "no"), (1, 2, "no no"), (1, 5, "no"), (1, 5, "no no"), (1, 8, "no"),
                   (2, 0, "no"), (2, 2, "no")]


# Made-up sentences of a product page with the cause that excuses their claim.
CLAIMS = [
    ("We write back to your ledger — no exports needed.", "critical"),
    ('Our "smart" tool can write back at night.', "critical"),
    ('<p class="a">“Great”, a customer said.</p><p>We write back to "any" ledger.</p>', "critical"),
    ("We write back. Export from your ledger comes next.", "critical"),
    ('"They write back at once," said a customer.', "generic testimonial"),
    ("<p>“The tools <b>write</b> well. They write back at once”, a customer said.</p>", "generic testimonial"),
    ("They write back at once. — Jane Doe, CFO", "generic testimonial"),
    ("<p>They write back at once — Jane, controller</p><p>More</p>", "generic testimonial"),
    ("<li>You export from the ledger and write back by hand.</li>", "export from"),
    ("Use a template to write back yourself.", "data preparation"),
    ("The API reference shows how to write back.", "api documentation"),
]


def test_a_claim_is_excused_by_its_own_quotation_or_sentence(spark):
    pages = spark.createDataFrame(list(enumerate(t for t, _ in CLAIMS)), "page_id long, html string")
    verified = au.claim_verify(au.claim_scan(pages, for_verdict=True), pages).collect()
    assert [v for _, v in sorted((r.page_id, r.verdict) for r in verified)] == [v for _, v in CLAIMS]
