"""Constants shared by the jobs: run-date defaults, URL prefixes and codes."""

from __future__ import annotations

import datetime as dt

# Default run date and run time of the daily jobs; every job takes these as
# parameters and never reads the clock.
DEFAULT_AS_OF = dt.date(2020, 3, 5)
DEFAULT_RUN_TS = dt.datetime(2020, 3, 5, 13, 30, 0)

# Prefix that turns a vendor id into a link to the vendor's copy.
VENDOR_URL_PREFIX = "http://vendor.example/docview/"

# Base URL of the vendor's title/author search service.
GATEWAY_BASE_URL = "https://gateway.example/sru?"

# Shoulder for public-copy identifiers.
DEFAULT_SHOULDER = "ark:/99999/pub"

# Local ids look like PQETD:<feed name><digits>.
LOCAL_ID_PREFIX = "PQETD:"

# Feed names whose ETD deposit profile is <feed>_lib_etd_content and whose
# ingest jobs are synced into the deposit ledger.
ETD_FEEDS = ["uci", "ucm", "ucr", "ucsb", "ucsc", "ucsd", "ucsf", "ucla"]
ETD_PROFILE_SUFFIX = "_lib_etd_content"

# Campuses that deposit submissions without a profile of their own.
CAMPUSES_WITHOUT_DEPOSIT_PROFILE = ["ucd"]

# Campuses whose records are generated from submissions.
GENERATING_CAMPUSES = ["uci", "ucla", "ucsd"]

# Campuses whose vendor records have a rewrite rule.
REWRITING_CAMPUSES = ["uci", "ucmerced", "ucsc"]

# Embargo codes: label used in reports and the months it adds (report rule),
# plus the days it adds under the catalog rule.
EMBARGO_LABELS = {0: "none", 1: "6 months", 2: "1 year", 3: "2 years", 4: "flexible"}
EMBARGO_MONTHS = {1: 6, 2: 12, 3: 24}
EMBARGO_DAYS = {1: 550, 2: 730, 3: 1095}

# Longest abstract kept whole; longer ones are cut here and end in "...".
ABSTRACT_LIMIT = 9980
