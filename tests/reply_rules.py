"""A plain-Python statement of the reply rules, used to check the Spark parser row by row."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


#: Kept in some printed form.
ANY = object()


class Reject(Exception):
    pass


def _number(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Reject
    if isinstance(v, (int, float)):
        if v == 0:
            return None
        d = Decimal(str(v))
    elif isinstance(v, str) and NUMERIC.match(v):
        d = Decimal(str(float(v.strip())))
    else:
        raise Reject
    r = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return r if INT_MIN <= r <= INT_MAX else None


def _label(v):
    if v is None or v == "":
        return "unknown"
    return v if isinstance(v, str) else ANY


def parse(reply, error):
    """(outcome, fields) for one reply, following the documented rules."""
    if error is not None:
        return "client_error", None
    if reply is None:
        return "not_json", None
    body = reply.replace("```json", "").replace("```", "").strip()
    if not (body.startswith("{") and body.endswith("}")):
        return "not_json", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    try:
        skills = obj.get("skills")
        if skills is None:
            skills = []
        elif isinstance(skills, list):
            if any(isinstance(s, (dict, list)) for s in skills):
                raise Reject
            skills = [s if isinstance(s, str) else json.dumps(s) for s in skills if s is not None]
        else:
            raise Reject
        nums = {k: _number(obj.get(k)) for k in ("salary_min", "salary_max", "experience_years")}
        labels = {k: _label(obj.get(k)) for k in ("seniority", "work_mode", "contract_type")}
        visa = obj.get("sponsors_visa")
        if visa is None:
            visa = False
        elif not isinstance(visa, bool):
            visa = ANY
    except Reject:
        return "bad_field", None
    return "accepted", (
        skills, nums["salary_min"], nums["salary_max"], labels["seniority"],
        labels["work_mode"], nums["experience_years"], visa, labels["contract_type"],
    )
