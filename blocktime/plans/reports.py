"""Metrics reporting for job runs."""

import json
import logging
from typing import Any

Report = dict[str, Any]

_LOG = logging.getLogger("blocktime")


def report(job: str, **metrics: Any) -> Report:
    """Log a job's metrics as one line of JSON and return them."""
    _LOG.info("%s %s", job, as_json(metrics))
    return metrics


def as_json(metrics: Report) -> str:
    return json.dumps(metrics, default=str, ensure_ascii=False)
