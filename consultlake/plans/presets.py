"""Default configuration: agency and status rules, family names and guard bounds.

The rule lists below are the business rules of the Western Australian consultation listing: host
names and tags that name an agency, and the parent project ids of the transport portal.
"""

from __future__ import annotations

from consultlake.functions.rules import Rule, without

FLAT_FAMILY = "citizenspace"
PROJECT_FAMILY = "engagementhq"
REGION = "Western Australia"
DEFAULT_AGENCY = "Government of Western Australia"
UNKNOWN_STATUS = "unknown"
PUBLISHED_STATUSES = ("open", "closed")

# Published column names, in published order.
PUBLISHED_COLUMNS = (
    "source", "name", "description", "status", "agency", "tags", "region", "url",
    "publishdate", "expirydate",
)

# Inclusive bounds on the number of rows a run may publish.
MIN_ROWS = 10
MAX_ROWS = 50_000

# Flat-feed agency rules: a host name anywhere in the record's own link.
FLAT_AGENCY_RULES = (
    Rule("Department of Health", has={"url": ["consultation.health.wa.gov.au"]}),
    Rule("Department of Water and Environmental Regulation", has={"url": ["consult.dwer.wa.gov.au"]}),
    Rule("Department of Energy, Mines, Industry Regulation and Safety",
         has={"url": ["consultation.dmirs.wa.gov.au"]}),
)

# Project agency rules, in priority order; the default is DEFAULT_AGENCY.
PROJECT_AGENCY_RULES = (
    Rule("Department of Primary Industries and Regional Development",
         has={"url": ["engageagric.engagementhq.com", "yoursay.dpird.wa.gov.au"]}),
    Rule("Department of Planning, Lands and Heritage", has={"url": ["haveyoursaywa.engagementhq.com"]}),
    Rule("Department of Transport", equals={"parent_id": ["38135"]},
         has={"tags": ["dot", "dtmi", "taxi", "charter", "on-demand", "passenger transport"]}),
    Rule("Main Roads Western Australia", equals={"parent_id": ["37726"]},
         has={"tags": ["mrwa", "main roads", "hvs", "heavy vehicle"]}),
    Rule("METRONET", equals={"parent_id": ["38267"]}, has={"tags": ["metronet"]}),
    Rule("Westport", equals={"parent_id": ["37724"]}, has={"tags": ["westport"]}),
    Rule("Transperth", equals={"parent_id": ["37725"]}, has={"tags": ["transperth"]}),
    Rule("Public Transport Authority", has={"tags": ["pta"]}),
)

# Tag words that the latest change of the project agency rules added, and the rules before it.
ADDED_AGENCY_TAGS = ("dtmi", "taxi", "charter", "on-demand", "passenger transport", "hvs", "heavy vehicle")
PREVIOUS_PROJECT_AGENCY_RULES = tuple(without(rule, "tags", ADDED_AGENCY_TAGS) for rule in PROJECT_AGENCY_RULES)

# Project status rules; otherwise the lower-cased state, or UNKNOWN_STATUS.
PROJECT_STATUS_RULES = (
    Rule("closed", has={"tags": ["close"]}),
    Rule("open", equals_ignore_case={"state": ["published"]}),
    Rule("closed", equals_ignore_case={"state": ["archived"]}),
)

# Token patterns tried in order on a homepage: (regex, group).
TOKEN_PATTERNS = (
    (r"eyJ[A-Za-z0-9._-]+", 0),
    (r'data-thunder="([^"]*)"', 1),
)
