"""Running checked job invocations.

An invocation list is first resolved by
:func:`cellfeed.operators.requests.resolve_requests`; each accepted run is then
dispatched to its job.  Rejected runs touch no table.  The invocation list is
control data (one row per submitted command), so the accepted runs are
brought to the driver to launch their jobs one after another.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from cellfeed.operators.requests import resolve_requests
from cellfeed.plans.importing import run_import
from cellfeed.plans.records import run_count, run_flatten, run_route
from cellfeed.sources.files import read_folder
from cellfeed.sources.tables import read_cells


def folder_name(name: str) -> str:
    """A table's name or path as the name of one folder: a name may have a namespace, as in ``ns:flat``."""
    return quote(name, safe="")


def table_locator(warehouse: str) -> Callable[[str], str]:
    """Table names resolve below ``warehouse``; absolute paths and URIs stay as they are."""

    def locate(name: str) -> str:
        return name if re.match(r"/|[A-Za-z][A-Za-z0-9+.-]*:/", name) else f"{warehouse.rstrip('/')}/{folder_name(name)}"

    return locate


def dispatch(spark: SparkSession, runs: DataFrame, locate: Callable[[str], str]) -> list[dict]:
    """Run every accepted invocation; return one report for each.

    ``locate`` finds what runs read and write.  A run may read what an earlier
    one wrote; :mod:`cellfeed.plans.together` is faster where none does.

    A report's ``outcome`` is ``done`` or ``failed``.  A run that fails is
    reported with its error and does not stop the others.
    """
    reports = []
    for r in resolve_requests(runs, keep=("program",)).where("accepted").orderBy("run_id").toLocalIterator():
        report = {"run_id": r.run_id, "outcome": "done", "error": None, "counters": None}
        try:
            source = (read_folder if r.program == "import_lines" else read_cells)(spark, locate(r.source))
            report["counters"] = _run_one(source, r, locate)
        except (PySparkException, Py4JJavaError) as failure:
            report |= {"outcome": "failed", "error": str(failure).splitlines()[0]}
        reports.append(report)
    return reports


def _run_one(source: DataFrame, r: Row, locate: Callable[[str], str]) -> dict:
    column, target = (r.family, r.qualifier), locate(r.target)
    if r.program == "import_lines":
        return run_import(source, target, *column)
    if r.program == "flatten_json":
        return run_flatten(source, target, f"{target}_rejects", *column).counters
    if r.program == "route_json":
        return run_route(source, target, locate(r.link_target), f"{target}_rejects", *column).counters
    return run_count(source, target, f"{target}_rejects", *column).counters
