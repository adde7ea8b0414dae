"""Values the analyses are defined by: trade-code windows, taxon groups, codes and labels."""

from __future__ import annotations

# One HS (Harmonized System) version per year, bounds inclusive; None means unbounded.
HS_VERSION_WINDOWS: tuple[tuple[str, int | None, int | None], ...] = (
    ("HS96", None, 2003),
    ("HS02", 2004, 2009),
    ("HS07", 2010, 2012),
    ("HS12", 2013, 2020),
    ("HS17", 2021, 2023),
)

# End use kept by the shark extraction.
DIRECT_HUMAN_CONSUMPTION = "direct human consumption"

# Superclass of sharks, rays and chimaeras, and the coarse label added to the name set.
SHARK_SUPERCLASS = "chondrichthyes"
SHARK_EXTRA_NAMES: tuple[str, ...] = ("elasmobranchii",)

# Ray orders that the allocation folds into rajiformes.
ORDERS_FOLDED_INTO_RAJIFORMES: tuple[str, ...] = (
    "myliobatiformes",
    "rhinopristiformes",
    "torpediniformes",
)
RAJIFORMES = "rajiformes"

# Channel values: domestic use, and the substring that marks exports.
DOMESTIC = "domestic"
FOREIGN = "foreign"
FOREIGN_STEP_2 = "foreign step 2"
UNKNOWN_SOURCE = "unknown"

# Data-source labels of the allocated flows.
DISAGGREGATED_LABEL = "disaggregated from trade data"
LATENT_LABEL = "added from latent landings"

# Allocation period, thresholds and the tolerance of the "still has landings" test.
ALLOCATION_YEARS = (2012, 2019)
MIN_MEAN_FLOW_T = 1.0
MIN_LANDINGS_T = 0.1
LEDGER_EPS = 1e-9

# Export summary period and the span over which average export shares are taken.
EXPORT_SUMMARY_YEARS = (2013, 2023)
SHARE_AVERAGE_YEARS = (1996, 2023)
SERIES_YEARS = (1996, 2023)

# Ten major shark-producing countries compared in the export-share charts.
FOCUS_COUNTRIES: tuple[str, ...] = (
    "ECU", "BRA", "SYC", "ESP", "ARG", "IDN", "KOR", "CHN", "IND", "TWN",
)

# The four small-shark genera sold together (tope, dogfish, catshark, smooth-hound).
GENUS_GROUP: tuple[str, ...] = ("galeorhinus", "squalus", "scyliorhinus", "mustelus")

# Silky shark.
SILKY_SHARK = "carcharhinus falciformis"

# Substrings that pick the tope-shark and skate case studies.
TOPE_PATTERN = "galeorhinus"
SKATE_PATTERN = "skate"

# Red List categories scored 0 (least concern) to 4 (critically endangered).
RED_LIST_SCORES: tuple[tuple[str, float], ...] = (
    ("LC", 0.0),
    ("NT", 1.0),
    ("VU", 2.0),
    ("EN", 3.0),
    ("CR", 4.0),
)
# Display order of the categories, most threatened first.
RED_LIST_ORDER: tuple[str, ...] = ("CR", "EN", "VU", "NT", "LC")

# Label of merged minor categories in charts.
OTHER = "Other"

# Stage labels of the taxon -> producer -> consumer flow links.
TRADE_LINK_STAGES: tuple[tuple[str, str], ...] = (
    ("sciname_hs_modified", "Taxa"),
    ("source_country_iso3c", "Producer"),
    ("consumer_iso3c", "Consumer"),
)
SPECIES_LINK_STAGES: tuple[tuple[str, str], ...] = (
    ("sciname", "Species"),
    ("source_country_iso3c", "Producer"),
    ("consumer_iso3c", "Consumer"),
)
STATUS_LINK_STAGES: tuple[tuple[str, str], ...] = (
    ("status", "RL Cat"),
    ("source_country_iso3c", "Source"),
    ("consumer_iso3c", "Consumer"),
)
