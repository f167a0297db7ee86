"""Identifiers of jobs, models and tuning runs.

Every id is built from a run time and a token passed in as data, never from
the clock or a random generator inside a task, so a retried task produces
the same ids.  Formats:

* job:     ``<yyyyMMdd_HHmmss>_<token>``
* model:   ``<yyyyMMddHHmm>-<token>``
* tuning:  ``sarima_model_<code>_<yyyyMMddHHmmss>_<token>_tuned``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiweek.functions.dates import utc_text
from epiweek.functions.text import col_

UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z"


def job_run_ts(job_id: str | Column) -> Column:
    """UTC run time encoded in a job id prefix, null when not a real time."""
    prefix = F.substring(col_(job_id), 1, 15)
    return F.when(prefix.rlike("^[0-9]{8}_[0-9]{6}\\z"),
                  F.try_to_timestamp(F.concat(prefix, F.lit("+0000")),
                                     F.lit("yyyyMMdd_HHmmssZ")))


def job_token(job_id: str | Column) -> Column:
    """Text after the second underscore of a job id."""
    return F.get(F.split(col_(job_id), "_", 3), F.lit(2))


def is_uuid(token: str | Column) -> Column:
    return F.coalesce(col_(token).rlike(UUID_PATTERN), F.lit(False))


def job_id(run_ts: str | Column, token: str | Column) -> Column:
    return F.concat(utc_text(run_ts, "yyyyMMdd_HHmmss"), F.lit("_"), col_(token))


def model_id(run_ts: str | Column, token: str | Column) -> Column:
    return F.concat(utc_text(run_ts, "yyyyMMddHHmm"), F.lit("-"), col_(token))


def tuning_id(code: str | Column, run_ts: str | Column, token: str | Column) -> Column:
    return F.concat(F.lit("sarima_model_"), col_(code), F.lit("_"),
                    utc_text(run_ts, "yyyyMMddHHmmss"), F.lit("_"), col_(token),
                    F.lit("_tuned"))


def derived_token(token: str | Column, key: str | Column) -> Column:
    """A uuid-shaped token unique to (run token, key), stable across retries."""
    h = F.sha2(F.concat_ws(":", col_(token), col_(key)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
