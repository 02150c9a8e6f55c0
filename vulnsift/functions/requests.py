"""Parsing and validating API request bodies with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnsift.catalog import CODE_ENDPOINT, GITHUB_PREFIX, REPO_ENDPOINT


def is_json_object(body: str = "body") -> Column:
    """True when the body is exactly one JSON value, an object; its keys may repeat.

    An array around the body has one element more when one follows the body. Where the body itself
    ends the array, what follows makes no difference.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit(",0]")))
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_wrong"}
    well_formed = F.from_json(F.col(body), "code STRING, _wrong STRING", strict)["_wrong"].isNull()
    return F.coalesce(F.col(body).rlike(r"^[ \t\n\r]*\{") & well_formed & (alone == 1) & (followed == 2), F.lit(False))


def string_field(body: str, key: str) -> Column:
    """Value of ``key`` when it is a JSON string (escapes decoded), else ''; of repeated keys the last counts."""
    value = F.from_json(F.col(body), f"`{key}` VARIANT")[key]
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(is_json_object(body), F.coalesce(text, F.lit(""))).otherwise(F.lit(""))


def reject_reason(endpoint: str = "endpoint", body: str = "body", code: str = "code",
                  url: str = "url") -> Column:
    """Why the service refuses a request, or null when it accepts it.

    Whitespace-only code is accepted; URLs must start with exactly the GitHub prefix.
    """
    ep, c, u = F.col(endpoint), F.col(code), F.col(url)
    return (F.when(~is_json_object(body), "invalid_body")
            .when((ep == CODE_ENDPOINT) & (c == ""), "no_code")
            .when((ep == REPO_ENDPOINT) & ((u == "") | ~u.startswith(GITHUB_PREFIX)), "bad_url"))
