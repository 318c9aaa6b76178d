"""Fixed values that decide what the reports compute.

They are the defaults of operator parameters; callers can pass their own.
"""

import re

# Text tokens that mean "no value" in a raw extract (the missing-value
# tokens a pandas CSV reader recognises by default).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The statute family under study and its selector labels.
FAMILY_CODE = "790.07"
FAMILY_REGEX = rf"^{re.escape(FAMILY_CODE)}(\(|$)"
FAMILY_SELECTION = f"All {FAMILY_CODE}"
DEFAULT_SELECTION = f"{FAMILY_CODE}(2)"
PINNED_SELECTIONS = (FAMILY_SELECTION, f"{FAMILY_CODE}(1)", DEFAULT_SELECTION)
CHAPTER_PREFIX = "790"
ALL_AGENCIES = "All Agencies"

# Salts of the pseudonym tokens and the number of hex digits kept.
DEFENDANT_SALT = "defendant"
DOB_SALT = "dob"
TOKEN_HEX_DIGITS = 8

# Placeholders for absent values.
NO_STATUTE_DESCRIPTION = "No Description Available"
NO_CHARGE_DESCRIPTION = "No Charge Description Available"
UNKNOWN_AGENCY = "Unknown Agency"
UNKNOWN_OFFICER = "Unknown Officer"
UNKNOWN = "Unknown"

# Code-to-label maps of the demographic columns.
RACE_LABELS = {"B": "Black", "W": "White", "O": "Other", "H": "Hispanic", "A": "Asian"}
GENDER_LABELS = {"M": "Male", "F": "Female"}

# Age bands: left-closed [low, high) edges and their labels, in display order.
AGE_EDGES = (0, 18, 25, 35, 45, 55, 100)
AGE_LABELS = ("Under 18", "18-25", "26-35", "36-45", "46-55", "56+")
AGE_ORDER = AGE_LABELS + (UNKNOWN,)
YOUNG_BANDS = ("18-25", "26-35")

# Accepted date layouts (Spark datetime patterns), tried in order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yyyy H:mm")

# Description rewrites, applied in this order, case-sensitive.
DESCRIPTION_REWRITES = (("POSS.", "POSSESSION"), ("W/", "WITH"), ("W/O", "WITHOUT"), ("&", "AND"))
DISPLAY_MAX_LENGTH = 50
LABEL_MAX_LENGTH = 50

# Keyword screens of the defendant timeline.
EXCLUDE_KEYWORDS = ("SHOOTING", "TRAFFICKING", "TRAFFIC", "PERSON FOUND TO HAVE", "BY A PERSON FOUND")
TOPIC_KEYWORDS = ("MARIJUANA", "CANNABIS", "THC", "WEED", "893.13")
TOPIC_CODE = "893.13"
TOPIC_MARKER = "\U0001F33F "

# Report sizes and alert thresholds.
TOP_CODES = 20
TOP_OFFICERS = 20
TIMELINE_DEFENDANTS = 50
TIMELINE_EVENTS = 5
PAGE_SIZE = 20
ALERT_THRESHOLD = 60.0

# Characters Python's str.strip() removes: Unicode whitespace plus the
# information separators U+001C..U+001F, in code point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as one regex class that both Java regex and RE2 accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
