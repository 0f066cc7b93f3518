"""Schema drift: compare landed columns with a feed contract and cast to it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import FeedSpec
from farebox.functions.casts import conform_cast

log = logging.getLogger(__name__)

OK, CAST, CASE, MISSING, EXTRA = "ok", "cast", "case", "missing", "extra"


class ContractError(ValueError):
    """A landed file lacks a contract column."""


def drift(fields: list[tuple[str, str]], contract: tuple[tuple[str, str], ...]) -> list[dict]:
    """How a file's (name, type) columns differ from a contract.

    One entry per column found in the file or the contract, with status
    ``ok`` (same name and type), ``cast`` (same name, other type), ``case``
    (name differs only in case), ``missing`` or ``extra``. Pure metadata.
    """
    by_name = {n: t for n, t in fields}
    by_lower: dict[str, list[str]] = {}
    for n, _ in fields:
        by_lower.setdefault(n.lower(), []).append(n)
    matched: set[str] = set()
    out = []
    for name, ctype in contract:
        if name in by_name:
            matched.add(name)
            status = OK if by_name[name] == ctype else CAST
            out.append(dict(column_name=name, file_type=by_name[name], contract_type=ctype, status=status))
            continue
        alike = [n for n in by_lower.get(name.lower(), []) if n not in matched]
        if alike:
            matched.add(alike[0])
            out.append(dict(column_name=alike[0], file_type=by_name[alike[0]], contract_type=ctype, status=CASE))
        else:
            out.append(dict(column_name=name, file_type=None, contract_type=ctype, status=MISSING))
    for name, ftype in fields:
        if name not in matched:
            out.append(dict(column_name=name, file_type=ftype, contract_type=None, status=EXTRA))
    return out


def schema_fields(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def conforms(schema: T.StructType, contract: tuple[tuple[str, str], ...]) -> bool:
    """Every contract column present under its exact name and type."""
    have = dict(schema_fields(schema))
    return all(have.get(n) == t for n, t in contract)


def conform(df: DataFrame, contract: tuple[tuple[str, str], ...], label: str = "",
            passthrough: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Cast ``df`` to ``contract``, keeping the file's own column order.

    A conforming frame is returned as it is. Otherwise each contract column
    is cast in place with :func:`conform_cast`; a column named in another
    case comes out with the contract's spelling; extra columns are kept; a
    missing contract column raises :class:`ContractError`. One projection,
    no shuffle: the plan stays a scan plus a project.
    """
    fields = schema_fields(df.schema)
    report = drift(fields, contract)
    missing = [r["column_name"] for r in report if r["status"] == MISSING]
    if missing:
        raise ContractError(f"{label or 'frame'} lacks contract columns {missing}")
    changed = [r for r in report if r["status"] in (CAST, CASE)]
    if not changed:
        return df
    log.warning("schema drift in %s: %s", label or "frame",
                ", ".join(f"{r['column_name']} {r['file_type']}->{r['contract_type']}" for r in changed))
    target = {}
    for r in report:
        if r["status"] in (OK, CAST, CASE):
            target[r["column_name"]] = r
    cols = []
    for name, _ in fields:
        r = target.get(name)
        if r is None or name in passthrough:
            cols.append(F.col(name))
            continue
        contract_name = next(n for n, t in contract if n.lower() == name.lower())
        if r["status"] == OK:
            cols.append(F.col(name))
        else:
            cols.append(conform_cast(name, r["contract_type"]).alias(contract_name))
    return df.select(*cols)


def conform_feed(df: DataFrame, feed: FeedSpec, label: str = "") -> DataFrame:
    return conform(df, feed.contract, label or feed.name)
