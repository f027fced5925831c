"""SQL statements of what the jobs in :mod:`meterflow.jobs` and
:mod:`meterflow.streaming.jobs` return, for DuckDB over the same tables.

Each statement reads the tables as views named ``readings``,
``feed_messages``, ``sensor_pages`` and ``minute_rollups`` and states a job's
result independently of Spark; the tests compare the two.  The SQL lives in
``.sql`` files beside the job modules; shared parts (the minute rollup, the
current catalog, decoded messages) are substituted into ``${name}`` slots.
Jobs whose result is open by definition (approximate, or "any copy") or not
fixed (console output, watermark timing) have no statement; the exact
``latency_quantiles.sql`` and ``daily_sensors.sql`` state the exact values
the tests hold the approximate jobs to, within their error bounds.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from meterflow import jobs
from meterflow.operators.resume import DEFAULT_BASE


def _sql(name: str, package: str = "meterflow", **slots) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    out = Template(text).safe_substitute({k: str(v) for k, v in slots.items()})
    if "${" in out:
        raise KeyError(f"unfilled slot in {name}.sql")
    return out


def _rollup(source: str = "readings", width: int = 60, legacy: bool = False, filter: str = "") -> str:
    counters = ("FwdWh",) * 3 if legacy else ("FwdVAh", "FwdVARhC", "FwdVARhR")
    return _sql("minute_rollup", source=source, width=width, rate=1, filter=filter,
                vah=counters[0], varhc=counters[1], varhr=counters[2])


def exact_statement(name: str) -> str:
    """An exact statement that an approximate job is held to within its bound."""
    return _sql(name)
