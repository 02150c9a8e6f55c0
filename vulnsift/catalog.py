"""Fixed vocabulary of the scanner: class names, verdict texts and sentinel values."""

from __future__ import annotations

# Training folders and their integer labels, in label order.
CATEGORY_LABELS = {
    "safe": 0,
    "sql_injection": 1,
    "command_injection": 2,
    "unsafe_eval": 3,
    "xss": 4,
}

# Verdict shown for a file whose cleaned code is empty.
UNSCANNABLE = "Unable to scan (Empty file or only contains comments)"
# Verdict of the safe class; every other verdict is a finding.
SAFE_VERDICT = "Safe Code"
# Verdict for a predicted label missing from the class catalogue.
UNKNOWN_VERDICT = "Unknown"
# Target and file name used for pasted snippets.
PASTED_TARGET = "Pasted Code"
PASTED_FILE = "pasted_snippet.py"
# Only repository URLs with this exact prefix are accepted.
GITHUB_PREFIX = "https://github.com/"

CODE_ENDPOINT = "/api/scan/code"
REPO_ENDPOINT = "/api/scan/repo"

FINDING_TYPE = "array<struct<file:string,vulnerability:string,confidence:double>>"

# Verdict texts of the four vulnerability classes, as logged in scan results.
SQL_VERDICT = "SQL Injection"
COMMAND_VERDICT = "Command Injection"
EVAL_VERDICT = "Unsafe eval() usage"
XSS_VERDICT = "Cross-Site Scripting (XSS)"
