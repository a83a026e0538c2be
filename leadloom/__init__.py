"""leadloom: Spark jobs for go-to-market data.

Functions from DataFrames to DataFrames that reconcile a CRM contact sheet with
landed profile snapshots, merge enrichment results from several providers, turn
HTML drafts into CMS post records, clean and deduplicate reviews, audit pages
for claim phrases, track competitor issues, score prospects and check written
content against editorial rules.  Nothing here calls the network: provider
responses, fetched pages and analyst labels arrive as tables.
"""

__version__ = "0.1.0"
