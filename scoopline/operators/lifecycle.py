"""Order lifecycle: the state machine, delivery checks and replay of the change log.

Everything that does not depend on the order's current state (roles of the
issuer, admin and receiver, the backfill receiver of a branch, whether the
order exists) is computed first with joins over whole tables. Only the
state-dependent part is sequential: the change log is sorted by order and
``seq`` and read in one pass (``replay``). A rejected change leaves the state
as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..session import cut_lineage, spread
from .people import People, role_flags
from .replay import VERDICT_SCHEMA, judge
from .reports import distinct_changes
from .scans import rank_within

E, A, P, D, C = rules.ISSUED, rules.APPROVED, rules.PREPARED, rules.DELIVERED, rules.CANCELLED


def _null_s() -> Column:
    return F.lit(None).cast("string")


def _eq(a: Column, b) -> Column:
    """Comparison that is false (not null) when a side is null."""
    return F.coalesce(a == b, F.lit(False))


def _in(a: Column, *vals) -> Column:
    return F.coalesce(a.isin(*vals), F.lit(False))


def transition(o: Column, oa: Column, n: Column, na: Column) -> tuple[Column, Column]:
    """``(result_state, reason)`` of moving from (o, oa) to (n, na); reason null when allowed.

    Rules in order: no change passes; an issued order that gets its first
    admin is approved; an issued order may be cancelled only while getting
    its first admin; approved, prepared or delivered orders cannot be
    cancelled; only approved orders move to prepared or delivered; cancelled
    and delivered are final; nothing returns to issued. A rule about a null
    old state never holds.
    """
    noop = _eq(o, n) & oa.eqNullSafe(na)
    first_admin = oa.isNull() & na.isNotNull()
    rewrite = _eq(o, E) & first_admin & _eq(n, E)
    reason = (F.when(noop | rewrite, _null_s())
              .when(_eq(o, E) & _eq(n, C) & ~first_admin, F.lit("issued_cancel_needs_admin"))
              .when(_eq(n, C) & _in(o, A, P, D), F.lit("cancel_after_approval"))
              .when(_in(n, P, D) & o.isNotNull() & ~_eq(o, A), F.lit("needs_approved"))
              .when(_eq(o, C) & n.isNotNull() & ~_eq(n, C), F.lit("cancelled_final"))
              .when(_eq(n, E) & o.isNotNull() & ~_eq(o, E), F.lit("no_return_to_issued"))
              .when(_eq(o, D) & n.isNotNull() & ~_eq(n, D), F.lit("delivered_final")))
    result = F.when(rewrite, F.lit(A)).otherwise(n)
    return result, reason


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes by ``seq`` with ``kind`` trimmed and lower-cased."""
    return distinct_changes(changes).withColumn("kind", F.lower(F.trim("kind")))


def validate_transitions(changes: DataFrame, headers: DataFrame) -> DataFrame:
    """Judge each update against the order's stored state and admin."""
    upd = normalized_changes(changes).filter(F.col("kind") == "update")
    h = headers.select("order_id", F.col("state").alias("o"), F.col("admin_dni").alias("oa"))
    j = upd.join(h, "order_id", "inner")
    n = F.coalesce(F.col("new_state"), F.col("o"))
    na = F.when(F.col("set_admin"), F.col("admin_dni")).otherwise(F.col("oa"))
    result, reason = transition(F.col("o"), F.col("oa"), n, na)
    return j.select("seq", "order_id", F.col("o").alias("old_state"),
                    F.when(reason.isNull(), result).alias("result_state"),
                    F.coalesce(reason, F.lit("ok")).alias("verdict"))


DELIVERY_KEY = ["order_id", "provider_dni", "receiver_dni", "received_at"]


def _receiver_facts(people: People) -> DataFrame:
    f = role_flags(people)
    return f.select(F.col("dni").alias("_r"), (F.col("active") & F.col("is_employee")).alias("_r_emp"),
                    F.col("branch_id").alias("_r_branch"))


def validate_delivery_order(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    d = deliveries.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    h = headers.select(F.col("order_id").alias("_o"), F.col("state").alias("_st"))
    j = d.join(h, F.col("order_id") == F.col("_o"), "left")
    reason = (F.when(F.col("_o").isNull(), F.lit("no_order"))
              .when(_eq(F.col("_st"), C), F.lit("order_cancelled")))
    return j.select(*DELIVERY_KEY, "n_rows", F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
                    .alias("verdict"), reason.alias("reason"))


def receiver_reason(order_exists: Column, order_branch: Column) -> Column:
    """Reason a receiver (joined as ``_r_emp``, ``_r_branch``) is refused, or null."""
    return (F.when(~F.coalesce(F.col("_r_emp"), F.lit(False)), F.lit("receiver_not_active_employee"))
            .when(~order_exists | ~_eq(F.col("_r_branch"), order_branch), F.lit("receiver_wrong_branch")))


def validate_delivery_receiver(deliveries: DataFrame, headers: DataFrame, people: People) -> DataFrame:
    d = deliveries.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    h = headers.select(F.col("order_id").alias("_o"), F.col("branch_id").alias("_ob"))
    j = (d.join(h, F.col("order_id") == F.col("_o"), "left")
         .join(_receiver_facts(people), F.col("receiver_dni") == F.col("_r"), "left"))
    reason = receiver_reason(F.col("_o").isNotNull(), F.col("_ob"))
    return j.select(*DELIVERY_KEY, "n_rows", F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
                    .alias("verdict"), reason.alias("reason"))


def mark_orders_delivered(deliveries: DataFrame, headers: DataFrame, people: People) -> DataFrame:
    """Apply delivery inserts in receipt order; each accepted one sets its order to delivered.

    Receiver and order checks do not depend on earlier inserts, so the
    accepted delivery of an order is its first row that passes them, when
    the order is approved, delivered or has a null state; later passing rows
    are duplicates and, for other states, every passing row needs approval.
    """
    d = deliveries.select(*DELIVERY_KEY).distinct()
    h = headers.select(F.col("order_id").alias("_o"), F.col("branch_id").alias("_ob"),
                       F.col("state").alias("_st"))
    j = (d.join(h, F.col("order_id") == F.col("_o"), "left")
         .join(_receiver_facts(people), F.col("receiver_dni") == F.col("_r"), "left"))
    static = F.coalesce(receiver_reason(F.col("_o").isNotNull(), F.col("_ob")),
                        F.when(F.col("_o").isNull(), F.lit("no_order")),
                        F.when(_eq(F.col("_st"), C), F.lit("order_cancelled")))
    j = j.withColumn("_static", static).withColumn(
        "_k", F.struct("received_at", "provider_dni", "receiver_dni"))
    firsts = (j.filter(F.col("_static").isNull()).groupBy("order_id").agg(F.min("_k").alias("_first")))
    j = j.join(firsts, "order_id", "left")
    can = F.col("_st").isNull() | _in(F.col("_st"), A, D)
    reason = (F.when(F.col("_static").isNotNull(), F.col("_static"))
              .when(F.col("_k") > F.col("_first"), F.when(can, F.lit("duplicate_delivery"))
                    .otherwise(F.lit("needs_approved")))
              .when(~can, F.lit("needs_approved")))
    accepted_by_now = can & F.col("_first").isNotNull() & (F.col("_k") >= F.col("_first"))
    new_state = F.when(_eq(F.col("_st"), A), F.lit(D)).otherwise(F.col("_st"))
    state_after = F.when(accepted_by_now, new_state).otherwise(F.col("_st"))
    return j.select(*DELIVERY_KEY, F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("verdict"),
                    reason.alias("reason"), state_after.alias("state_after"))


def branch_receivers(people: People) -> DataFrame:
    """Smallest dni of an active employee per branch, the receiver of backfilled deliveries."""
    f = role_flags(people)
    return (f.filter(F.col("active") & F.col("is_employee") & F.col("branch_id").isNotNull())
            .groupBy("branch_id").agg(F.min("dni").alias("bf_receiver")))


def default_provider(people: People, placeholder: str = rules.DEFAULT_PROVIDER_DNI) -> Column:
    """Scalar: smallest provider dni, active or not, else the placeholder."""
    return people.provider.select(F.coalesce(F.min("dni"), F.lit(placeholder))).scalar()


def backfill_deliveries(headers: DataFrame, deliveries: DataFrame, people: People,
                        as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """A delivery for every delivered order without one, or a rejection when nobody can receive it."""
    missing = (headers.filter(F.col("state") == D).select("order_id", "branch_id")
               .join(deliveries.select("order_id"), "order_id", "left_anti"))
    j = missing.join(branch_receivers(people), "branch_id", "left")
    ok = F.col("bf_receiver").isNotNull()
    return j.select("order_id", F.when(ok, default_provider(people)).alias("provider_dni"),
                    F.when(ok, F.col("bf_receiver")).alias("receiver_dni"),
                    F.when(ok, F.lit(as_of).cast("timestamp_ntz")).alias("received_at"),
                    F.when(ok, F.lit("backfilled")).otherwise(F.lit("rejected")).alias("verdict"),
                    F.when(~ok, F.lit("no_receiver")).alias("reason"))


@dataclass
class Replay:
    """Result of a replay: final state per order and one verdict row per change."""

    orders: DataFrame
    results: DataFrame


def replay_changes(changes: DataFrame, headers: DataFrame, deliveries: DataFrame, people: People,
                   as_of=rules.DEFAULT_AS_OF) -> Replay:
    """Apply each order's changes in ``seq`` order.

    Facts that no change alters (roles of the issuer, admin and receiver, the
    backfill receiver of the branch, whether the order exists) are joined to
    the changes first. One streaming pass over the sorted changes then gives
    the verdicts, which are stored once; final states are read off them.
    """
    log = normalized_changes(changes)
    flags = role_flags(people)
    adm_ok = flags.select(F.col("dni").alias("_a"), (F.col("active") & F.col("is_admin")).alias("_a_ok"))
    iss = flags.select(F.col("dni").alias("_i"), F.col("branch_id").alias("_ib"),
                       (F.col("active") & F.col("is_employee") & F.col("is_manager")).alias("_i_ok"))
    first_d = deliveries.groupBy("order_id").agg(
        F.min(F.struct("received_at", "provider_dni", "receiver_dni")).alias("_d"))
    issuer_ok = F.col("issuer_dni").isNull() | F.coalesce(F.col("_i_ok") & (F.col("_ib") == F.col("branch_id")),
                                                          F.lit(False))
    stored = cut_lineage(
        headers.select("order_id", "state", "admin_dni", "branch_id", "issuer_dni")
        .join(iss, F.col("issuer_dni") == F.col("_i"), "left")
        .join(branch_receivers(people), "branch_id", "left").join(first_d, "order_id", "left")
        .select("order_id", F.lit(True).alias("has_order"), F.col("state").alias("stored_state"),
                F.col("admin_dni").alias("stored_admin"), "branch_id", issuer_ok.alias("issuer_ok"),
                F.when(F.col("_d").isNotNull(), F.struct(*(F.col(f"_d.{c}").alias(c) for c in (
                    "provider_dni", "receiver_dni", "received_at")))).alias("stored_delivery"),
                F.struct(default_provider(people).alias("provider_dni"), F.col("bf_receiver").alias("receiver_dni"),
                         F.lit(as_of).cast("timestamp_ntz").alias("received_at")).alias("backfill")), "replay-orders")
    has_order = F.coalesce("has_order", F.lit(False))
    facts = (log.join(adm_ok, F.col("admin_dni") == F.col("_a"), "left")
             .join(_receiver_facts(people), F.col("receiver_dni") == F.col("_r"), "left")
             .join(stored, "order_id", "left")
             .select("order_id", "seq", "ts", "kind", "new_state", "set_admin", "admin_dni", "provider_dni",
                     "receiver_dni", has_order.alias("has_order"), "stored_state", "stored_admin", "stored_delivery",
                     "backfill", "issuer_ok", (F.col("admin_dni").isNull() | F.coalesce("_a_ok", F.lit(False)))
                     .alias("admin_ok"), receiver_reason(has_order, F.col("branch_id")).alias("receiver_reason")))
    results = cut_lineage(spread(facts, "order_id").sortWithinPartitions("order_id", "seq")
                          .mapInArrow(judge, VERDICT_SCHEMA), "replay-verdicts")
    results = results.withColumn("changed", (F.col("verdict") == "ok")
                                 & ~F.col("state_before").eqNullSafe(F.col("state_after")))
    last = results.groupBy("order_id").agg(F.max_by(F.struct(
        F.col("state_after").alias("state"), F.col("admin_after").alias("admin_dni"),
        F.struct(F.col("provider_after").alias("provider_dni"), F.col("receiver_after").alias("receiver_dni"),
                 F.col("received_after").alias("received_at")).alias("delivery")), "seq").alias("last"))
    seen = F.col("last").isNotNull()

    def final(now: str, before: str) -> Column:
        return F.when(seen, F.col(f"last.{now}")).otherwise(F.col(before))

    orders = stored.join(last, "order_id", "full").select(
        "order_id", has_order.alias("has_order"), "stored_state", final("state", "stored_state").alias("state"),
        final("admin_dni", "stored_admin").alias("admin_dni"),
        *(final(f"delivery.{c}", f"stored_delivery.{c}").alias(c)
          for c in ("provider_dni", "receiver_dni", "received_at")))
    return Replay(orders, results)


def tables_after(replayed: Replay, headers: DataFrame, deliveries: DataFrame) -> dict[str, DataFrame]:
    """Order and delivery tables as the replay leaves them, and the refused changes."""
    now = replayed.orders.filter("has_order").select("order_id", "state", "admin_dni")
    added = replayed.results.filter("new_delivery").select(
        "order_id", F.col("provider_after").alias("provider_dni"), F.col("receiver_after").alias("receiver_dni"),
        F.col("received_after").alias("received_at"))
    return {"order_header": headers.drop("state", "admin_dni").join(now, "order_id"),
            "delivery": deliveries.select(*DELIVERY_KEY).unionByName(added),
            "rejected_changes": replayed.results.filter("verdict = 'rejected'").select("seq", "order_id", "reason")}


def replay_order_changes(replayed: Replay) -> DataFrame:
    """One row per change: verdict, first reason and the order's state and admin after it."""
    return replayed.results.select("seq", "order_id", "verdict", "reason", "state_after", "admin_after")


def order_state_history(replayed: Replay, headers: DataFrame) -> DataFrame:
    """Intervals of each stored order's state, from its issue through every accepted state change."""
    h = headers.select("order_id", "issued_at")
    base = replayed.orders.filter(F.col("has_order")).join(h, "order_id", "inner")
    first = base.select("order_id", F.lit(0).alias("step"), F.col("stored_state").alias("state"),
                        F.col("issued_at").alias("valid_from"), F.lit(None).cast("bigint").alias("via_seq"))
    moves = (replayed.results.filter(F.col("changed"))
             .join(base.select("order_id"), "order_id", "left_semi")
             .select("order_id", F.col("seq").alias("via_seq"), F.col("state_after").alias("state"),
                     F.col("ts").alias("valid_from")))
    moves = rank_within(moves, ["order_id"], ["via_seq"], rank_col="step").select(
        "order_id", "step", "state", "valid_from", "via_seq")
    allsteps = first.unionByName(moves.withColumn("step", F.col("step").cast("int")))
    nxt = allsteps.select("order_id", (F.col("step") - 1).alias("step"), F.col("valid_from").alias("valid_to"))
    return allsteps.join(nxt, ["order_id", "step"], "left").select(
        "order_id", F.col("step").cast("int"), "state", "valid_from", "valid_to", "via_seq")


def cancel_rate_by_branch(replayed: Replay, headers: DataFrame) -> DataFrame:
    final = replayed.orders.filter(F.col("has_order")).select("order_id", F.col("state").alias("final_state"))
    j = headers.select("order_id", "branch_id", "state").join(final, "order_id", "left")
    return j.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(_eq(F.col("state"), C)).alias("stored_cancelled"),
        F.count_if(_eq(F.coalesce(F.col("final_state"), F.col("state")), C)).alias("final_cancelled")
    ).withColumn("final_rate", F.col("final_cancelled") / F.col("n_orders"))
