"""Small business rules as column expressions: risk tiers, percentages, URL parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnsift.catalog import GITHUB_PREFIX, SAFE_VERDICT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repository_risk(n_findings: Column | str) -> Column:
    """Dashboard tier: no finding SAFE, one or two MEDIUM, more HIGH."""
    n = _col(n_findings)
    return (F.when(n == 0, "SAFE").when(n <= 2, "MEDIUM").otherwise("HIGH"))


def file_risk(verdict: Column | str) -> Column:
    """Per-file level: Low for safe code, HIGH for any other verdict, null without verdict."""
    v = _col(verdict)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v == SAFE_VERDICT, "Low") \
        .otherwise("HIGH")


def percent_text(confidence: Column | str, digits: int) -> Column:
    """``confidence * 100`` with fixed decimals, then ``%``.

    ``format_number`` rounds the exact binary value half-even, as Python's ``'%.1f'`` does;
    the value stays below 1000, so no grouping separator appears.
    """
    return F.concat(F.format_number(_col(confidence) * 100, digits), F.lit("%"))


def confidence_band(confidence: Column | str) -> Column:
    """Ten bands of width 0.1; 1.0 falls in the top band, and no confidence in none."""
    c = _col(confidence)
    return F.when(c.isNotNull(), F.least(F.lit(9), F.floor(F.round(c * 100) / 10)).cast("int"))


def repo_coordinates(url: Column | str) -> dict[str, Column]:
    """Owner, repository and archive URL by the scanner's parsing rule.

    Trailing slashes go, every ``.git`` substring is deleted, the rest is split on ``/`` and
    the last two parts are taken. The quirks of that rule are kept on purpose.
    """
    u = _col(url)
    accepted = u.isNotNull() & u.startswith(GITHUB_PREFIX)
    trimmed = F.replace(F.regexp_replace(u, "/+\\z", ""), F.lit(".git"), F.lit(""))
    parts = F.split(trimmed, "/", -1)
    parsable = F.size(parts) >= 5
    owner = F.element_at(parts, -2)
    repo = F.element_at(parts, -1)
    status = (F.when(~accepted | u.isNull(), "rejected")
              .when(~parsable, "unparseable").otherwise("ok"))
    ok = status == "ok"
    return {
        "status": status,
        "owner": F.when(ok, owner),
        "repo": F.when(ok, repo),
        "archive_url": F.when(ok, F.concat(F.lit("https://api.github.com/repos/"), owner,
                                            F.lit("/"), repo, F.lit("/zipball/HEAD"))),
    }


def github_owner(target: Column | str) -> Column:
    """Text after ``https://github.com/`` up to the next ``/``."""
    rest = F.substring(_col(target), len(GITHUB_PREFIX) + 1, 1 << 30)
    return F.substring_index(rest, "/", 1)
