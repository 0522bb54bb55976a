"""Sequential model of the change-log replay: one change at a time, in seq order."""

from __future__ import annotations

from scoopline import rules

E, A, P, D, C = rules.ORDER_STATES


def transition(o, oa, n, na):
    if o is not None and o == n and oa == na:
        return n, None
    if o == E and oa is None and na is not None and n == E:
        return A, None
    if o == E and n == C and not (oa is None and na is not None):
        return None, "issued_cancel_needs_admin"
    if n == C and o in (A, P, D):
        return None, "cancel_after_approval"
    if n in (P, D) and o is not None and o != A:
        return None, "needs_approved"
    if o == C and n is not None and n != C:
        return None, "cancelled_final"
    if n == E and o is not None and o != E:
        return None, "no_return_to_issued"
    if o == D and n is not None and n != D:
        return None, "delivered_final"
    return n, None


def replay(headers, deliveries, changes, person, emp, adm, prov):
    """headers: {order_id: (state, admin, branch, issuer)}; deliveries: rows (order, prov, recv, at);
    changes: rows (seq, order, kind, new_state, set_admin, admin, provider, receiver).
    Returns ({seq: (verdict, reason, state_after, admin_after)}, {order: (state, admin, prov, recv)})."""
    orders = {o: dict(st=s, adm=a, branch=b, issuer=i, d=None) for o, (s, a, b, i) in headers.items()}
    for o, pv, rv, at in sorted(deliveries, key=lambda r: (r[3], r[1], r[2])):
        if o in orders and orders[o]["d"] is None:
            orders[o]["d"] = (pv, rv)
    default_prov = min(prov) if prov else rules.DEFAULT_PROVIDER_DNI
    seen = set()
    out = {}
    for seq, o, kind, ns, sa, ad, pv, rv in sorted(changes, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        kind = (kind or "").strip().lower()
        od = orders.get(o)
        reason = None
        if kind == "update":
            if od is None:
                reason = "no_order"
            else:
                oa = od["adm"]
                n = ns if ns is not None else od["st"]
                na = ad if sa else oa
                res, reason = transition(od["st"], oa, n, na)
                if reason is None and sa:
                    iss = od["issuer"]
                    ok = iss is None or (iss in person and person[iss][3] and emp.get(iss) is True
                                         and person[iss][1] == od["branch"])
                    if not ok:
                        reason = "issuer_not_manager"
                    elif na is not None and not (na in person and person[na][3] and na in adm):
                        reason = "admin_not_active"
                backfill = reason is None and res == D and od["d"] is None
                recv = None
                if backfill:
                    cands = [p for p in emp if person[p][3] and person[p][1] == od["branch"]]
                    recv = min(cands) if cands else None
                    if recv is None:
                        reason = "no_receiver"
                if reason is None:
                    od["st"], od["adm"] = res, na
                    if backfill:
                        od["d"] = (default_prov, recv)
        elif kind == "delivery":
            r_ok = rv in person and person[rv][3] and rv in emp
            if not r_ok:
                reason = "receiver_not_active_employee"
            elif od is None or person[rv][1] != od["branch"]:
                reason = "receiver_wrong_branch"
            elif od["st"] == C:
                reason = "order_cancelled"
            elif od["d"] is not None:
                reason = "duplicate_delivery"
            elif od["st"] is not None and od["st"] not in (A, D):
                reason = "needs_approved"
            else:
                od["d"] = (pv, rv)
                if od["st"] == A:
                    od["st"] = D
        else:
            reason = "unknown_kind"
        out[seq] = ("ok" if reason is None else "rejected", reason,
                    od["st"] if od else None, od["adm"] if od else None)
    final = {o: (v["st"], v["adm"]) + (v["d"] or (None, None)) for o, v in orders.items()}
    return out, final
