"""Fixed values the reports and jobs rely on."""

# Display name of the statement group for lines without a known doctor ("doctor not specified").
UNKNOWN_DOCTOR_NAME = "ไม่ระบุแพทย์"

# Group key of lines that have neither a doctor code nor a doctor name.
UNKNOWN_DOCTOR_KEY = "_unknown"

# Officer name stamped on changes made without a signed-in officer.
SYSTEM_OFFICER = "system"

# Officer name stamped on worksheet edits made without a signed-in officer.
WORKSHEET_DEFAULT_OFFICER = "admin"

# Department codes used in doctor and position tags, by staff category.
DEPARTMENT_CODES = {
    "doctor": "1",
    "dentist": "2",
    "anesthesia": "3",
    "surgery": "4",
    "ttm": "5",
    "pt": "6",
    "nurse_ipd": "7",
    "nurse_opd": "8",
}

# Valid department tokens in canonical tags: one digit 1 to 8.
DEPARTMENT_TOKEN_PATTERN = "^[1-8]$"

# Characters that may not appear in a statement sheet name.
SHEET_NAME_FORBIDDEN = "\\/?*[]:"

# Longest statement sheet name, in characters.
SHEET_NAME_MAX = 31

# Sheet name used when cleaning leaves nothing.
SHEET_NAME_DEFAULT = "Sheet"

# Years added to the Gregorian year for Thai Buddhist-era dates.
BUDDHIST_ERA_OFFSET = 543

# Default number of rows shown by list pages.
DEFAULT_PAGE_ROWS = 100
