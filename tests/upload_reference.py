"""A plain-Python statement of how uploaded salary files are judged, for tests."""

from __future__ import annotations

import csv
import io
import re

INTEGER_COLUMNS = ["id", "work_year", "salary_in_usd", "remote_ratio"]
_INT = re.compile(r"^([+-]?[0-9]+)(?:\.0*)?$")


def parse_file(content: str) -> tuple[list[str], list[list[str]]]:
    """Header and non-blank data records of one CSV text."""
    if content.startswith("\ufeff"):
        content = content[1:]
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_int(raw):
    """(value, ok) of one integer field."""
    if raw is None or raw == "":
        return None, True
    m = _INT.match(raw.strip())
    if not m:
        return None, False
    v = int(m.group(1))
    if not -(2**63) <= v < 2**63:
        return None, False
    return v, True


def judge(files: list[tuple], salary_ids: set) -> dict[tuple, tuple]:
    """(file_id, record_no) -> (id, reason) for files of (file_id, received_at, content)."""
    out = {}
    seen = set(salary_ids)
    for file_id, _received, content in sorted(files, key=lambda f: (f[1], f[0])):
        header, recs = parse_file(content)
        for no, fields in enumerate(recs, start=1):
            checks = {}
            for c in INTEGER_COLUMNS:
                if c in header:
                    i = header.index(c)
                    checks[c] = parse_int(fields[i] if i < len(fields) else None)
            rid = checks.get("id", (None, True))[0]
            if len(fields) != len(header):
                reason = "malformed"
            elif any(not ok for _v, ok in checks.values()):
                reason = "bad_type"
            elif rid is not None and rid in seen:
                reason = "duplicate_key"
            else:
                reason = None
                if rid is not None:
                    seen.add(rid)
            out[(file_id, no)] = (rid, reason)
    return out
