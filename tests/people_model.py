"""Sequential model of the roster load: one line at a time, as the rules read."""

from __future__ import annotations

import re

from scoopline import rules


def stored_branch_ids(branches):
    """branches: rows (branch_id, name, street, number, floor, unit)."""
    seen = {}
    ok = set()
    for bid, name, street, number, floor, unit in sorted(branches, key=lambda r: r[0]):
        if number is not None and number <= 0:
            continue
        key = (name, street, number, floor or "", unit or "")
        if None not in key[:3] and key in seen:
            continue
        if None not in key[:3]:
            seen[key] = bid
        ok.add(bid)
    return ok


def load(roster, branches, names):
    """roster rows: (line_no, dni, full_name, mail, branch_ref, active, role, is_manager)."""
    ok = stored_branch_ids(branches)
    hq_ids = [b for b in ok if names.get(b) == rules.HQ_NAME]
    hq = min(hq_ids) if hq_ids else None
    person, emp, adm, prov = {}, {}, set(), set()
    mails = set()
    out = {}
    for line_no, dni, name, mail, ref, active, role, is_manager in sorted(roster, key=lambda r: r[0]):
        t = (ref or "").strip()
        branch = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
        if branch is None:
            out[line_no] = ("rejected", "bad_branch"); continue
        if branch not in ok:
            out[line_no] = ("rejected", "unknown_branch"); continue
        if name is None:
            out[line_no] = ("rejected", "missing_name"); continue
        new = dni not in person
        if new and mail is not None and mail in mails:
            out[line_no] = ("rejected", "duplicate_mail"); continue
        if role == rules.ROLE_ADMIN and dni in adm:
            out[line_no] = ("rejected", "duplicate_admin"); continue
        stored = branch if new else person[dni][1]
        if role in (rules.ROLE_ADMIN, rules.ROLE_PROVIDER) and stored != hq:
            out[line_no] = ("rejected", "not_hq"); continue
        changed = False
        if new:
            person[dni] = (name, branch, mail, True if active is None else active)
            if mail is not None:
                mails.add(mail)
            changed = True
        if role == rules.ROLE_EMPLOYEE and dni not in emp:
            emp[dni] = True if is_manager is None else is_manager; changed = True
        if role == rules.ROLE_ADMIN and dni not in adm:
            adm.add(dni); changed = True
        if role == rules.ROLE_PROVIDER and dni not in prov:
            prov.add(dni); changed = True
        out[line_no] = ("loaded", None) if changed else ("skipped", None)
    return out, person, emp, adm, prov
