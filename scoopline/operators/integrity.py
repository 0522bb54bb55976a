"""Keys, checks and references of the order database, as bulk jobs over whole tables.

Checks return the violating rows with a reason instead of failing a write;
maintenance jobs (delete with cascade, re-key with cascade, insert if
absent, surrogate keys, defaults) rewrite whole tables with joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..session import cut_lineage
from .people import People, role_flags
from .scans import rank_within


def _violations(df: DataFrame, table: str, ids: dict[str, Column], checks: list[tuple[str, Column]]) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))
    cols = [ids.get(k, F.lit(None).cast("bigint")).alias(k) for k in ("branch_id", "order_id", "product_id")]
    return (df.select(F.lit(table).alias("table_name"), *cols, F.explode(reasons).alias("reason"))
            .groupBy("table_name", "branch_id", "order_id", "product_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _nn(*cols: str) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNull()) for c in cols]


def check_row_constraints(branches: DataFrame, headers: DataFrame, lines: DataFrame,
                          deliveries: DataFrame) -> DataFrame:
    """Rows breaking a not-null, positive-value or allowed-state rule, with every reason."""
    b = _violations(branches, "branches", {"branch_id": F.col("branch_id")},
                    _nn("name", "street", "locality", "postcode") + [("number_positive", F.col("number") <= 0)])
    h = _violations(headers, "order_headers", {"order_id": F.col("order_id")},
                    _nn("state", "issued_at", "branch_id", "issuer_dni")
                    + [("state_domain", ~F.col("state").isin(*rules.ORDER_STATES))])
    ln = _violations(lines, "order_lines", {"order_id": F.col("order_id"), "product_id": F.col("product_id")},
                     _nn("order_id", "product_id", "quantity") + [("quantity_positive", F.col("quantity") <= 0)])
    d = _violations(deliveries, "deliveries", {"order_id": F.col("order_id")},
                    _nn("order_id", "provider_dni", "receiver_dni", "received_at"))
    return b.unionByName(h).unionByName(ln).unionByName(d)


def _dupes(df: DataFrame, table: str, cols: list[str], empty_if_null: tuple[str, ...] = ()) -> DataFrame:
    parts = [F.coalesce(F.col(c), F.lit("")) if c in empty_if_null else F.col(c) for c in cols]
    strict = [F.col(c) for c in cols if c not in empty_if_null]
    keyed = df.select(*[p.cast("string").alias(f"_p{i}") for i, p in enumerate(parts)])
    if strict:
        keyed = keyed.filter(reduce(lambda a, b: a & b, [F.col(f"_p{cols.index(c)}").isNotNull()
                                                          for c in cols if c not in empty_if_null]))
    name = f"{table}.{','.join(cols)}"
    return (keyed.groupBy(*[f"_p{i}" for i in range(len(cols))]).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("key_name"),
                    F.concat_ws("|", *[F.col(f"_p{i}") for i in range(len(cols))]).alias("key_value"), "n_rows"))


def check_unique_keys(branches: DataFrame, headers: DataFrame, lines: DataFrame, deliveries: DataFrame,
                      roster: DataFrame) -> DataFrame:
    """Key values held by two or more rows; a key with a null part never collides."""
    parts = [
        _dupes(branches, "branches", ["branch_id"]),
        _dupes(branches, "branches", ["name", "street", "number", "floor", "unit"], ("floor", "unit")),
        _dupes(headers, "order_headers", ["order_id"]),
        _dupes(deliveries, "deliveries", ["order_id"]),
        _dupes(lines, "order_lines", ["product_id", "order_id"]),
        _dupes(roster, "roster", ["dni"]),
        _dupes(roster, "roster", ["mail"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, table: str, col: str, parent_keys: DataFrame) -> DataFrame:
    # Counting first leaves one row per value for the join, however many rows refer to it.
    counted = child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.join(parent_keys.toDF("key"), "key", "left_anti")
            .select(F.lit(f"{table}.{col}").alias("reference"), F.col("key").cast("string").alias("value"), "n_rows"))


def check_foreign_keys(headers: DataFrame, lines: DataFrame, deliveries: DataFrame, changes: DataFrame,
                       branches: DataFrame, products: DataFrame, people: People) -> DataFrame:
    """Orphan references: distinct values that point to no parent row, with referencing row counts."""
    flags = role_flags(people)
    orders = headers.select("order_id")
    emp = flags.filter("is_employee").select("dni")
    adm = flags.filter("is_admin").select("dni")
    prov = flags.filter("is_provider").select("dni")
    parts = [
        _orphans(lines, "order_lines", "order_id", orders),
        _orphans(deliveries, "deliveries", "order_id", orders),
        _orphans(changes, "order_changes", "order_id", orders),
        _orphans(headers, "order_headers", "branch_id", branches.select("branch_id")),
        _orphans(lines, "order_lines", "product_id", products.select("product_id")),
        _orphans(headers, "order_headers", "issuer_dni", emp),
        _orphans(deliveries, "deliveries", "receiver_dni", emp),
        _orphans(headers, "order_headers", "admin_dni", adm),
        _orphans(changes, "order_changes", "admin_dni", adm),
        _orphans(deliveries, "deliveries", "provider_dni", prov),
        _orphans(changes, "order_changes", "provider_dni", prov),
        _orphans(changes, "order_changes", "receiver_dni", emp),
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_database(row_checks: DataFrame, unique_checks: DataFrame, foreign_checks: DataFrame) -> DataFrame:
    """One summary row per check, table and reason with violation and affected-row counts."""
    r = row_checks.groupBy("table_name", "reason").agg(F.sum("n_rows").alias("n_violations"),
                                                       F.sum("n_rows").alias("n_rows"))
    r = r.select(F.lit("row").alias("check"), "table_name", "reason", "n_violations", "n_rows")
    u = (unique_checks.groupBy("key_name").agg(F.count(F.lit(1)).alias("n_violations"), F.sum("n_rows").alias("n_rows"))
         .select(F.lit("unique").alias("check"), F.split("key_name", "\\.")[0].alias("table_name"),
                 F.col("key_name").alias("reason"), "n_violations", "n_rows"))
    f = (foreign_checks.groupBy("reference").agg(F.count(F.lit(1)).alias("n_violations"), F.sum("n_rows").alias("n_rows"))
         .select(F.lit("foreign").alias("check"), F.split("reference", "\\.")[0].alias("table_name"),
                 F.col("reference").alias("reason"), "n_violations", "n_rows"))
    return r.unionByName(u).unionByName(f).select("check", "table_name", "reason",
                                                  F.col("n_violations").cast("long"), F.col("n_rows").cast("long"))


def first_wins(rows: DataFrame, order: str, keys: list[list[str]]) -> DataFrame:
    """Rows kept when rows are inserted in ``order`` and a row is skipped if a kept earlier row has an equal key.

    Each key is a list of columns; a key with a null part never collides.
    Returns ``rows`` with ``dup_key``: the index of the first colliding key,
    or null for kept rows. Solved as a fixpoint: start from the first row
    per value of the first key and recompute until the kept set is stable;
    each pass fixes at least the earliest wrong row.
    """
    def blocked(kept: DataFrame) -> DataFrame:
        outs = []
        for i, cols in enumerate(keys):
            nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            firsts = kept.filter(nn).groupBy(*cols).agg(F.min(order).alias("_first"))
            outs.append(rows.filter(nn).join(firsts, cols, "inner")
                        .filter(F.col("_first") < F.col(order)).select(order, F.lit(i).alias("dup_key")))
        return reduce(DataFrame.unionByName, outs).groupBy(order).agg(F.min("dup_key").alias("dup_key"))

    kept = cut_lineage(rows.join(blocked(rows), order, "left_anti").select(*rows.columns), "first-wins")
    while True:
        nxt = cut_lineage(rows.join(blocked(kept), order, "left_anti").select(*rows.columns), "first-wins")
        diff = (nxt.select(F.col(order).alias("_n"))
                .join(kept.select(F.col(order).alias("_k")), F.col("_n") == F.col("_k"), "full_outer")
                .filter(F.col("_n").isNull() | F.col("_k").isNull()).limit(1).count())
        kept = nxt
        if diff == 0:
            break
    return rows.join(blocked(kept), order, "left")


def apply_defaults(df: DataFrame, table: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Add omitted columns with their declared defaults; explicit nulls stay null."""
    defaults = {
        "person": {"active": F.lit(True)},
        "employee": {"is_manager": F.lit(False)},
        "order_header": {"state": F.lit(rules.ISSUED), "issued_at": F.lit(as_of).cast("timestamp_ntz")},
        "delivery": {"received_at": F.lit(as_of).cast("timestamp_ntz")},
    }[table]
    for c, v in defaults.items():
        if c not in df.columns:
            df = df.withColumn(c, v)
    return df


def insert_if_absent(table: DataFrame, batch: DataFrame, key: list[str], order: list[str],
                     table_order: list[str]) -> DataFrame:
    """Table rows unchanged plus batch rows whose key is new; within the batch the first row wins.

    Adds ``origin``: ``table`` or ``batch``. Where the table holds a key more
    than once, its first row by ``table_order`` stands for it.
    """
    def firsts(rows: DataFrame, by: list[str]) -> DataFrame:
        rest = [c for c in rows.columns if c not in by and c not in key]
        return rows.groupBy(*key).agg(F.min(F.struct(*by, *rest)).alias("_first")).select(*key, "_first.*")

    t = firsts(table, table_order)
    new = firsts(batch, order).join(t.select(*key), key, "left_anti")
    cols = table.columns
    return (t.select(*cols, F.lit("table").alias("origin"))
            .unionByName(new.select(*cols, F.lit("batch").alias("origin"))))


def delete_with_cascade(headers: DataFrame, lines: DataFrame, deliveries: DataFrame, people: People,
                        order_keys: DataFrame, person_keys: DataFrame) -> DataFrame:
    """Delete orders, then people, with their dependent rows; refuse keys still referenced.

    Orders cascade to their lines and deliveries and nothing restricts them.
    A person cascades to its employee, admin and provider rows; it is refused
    when a remaining order names it as issuer (employee) or admin, or a
    remaining delivery as receiver (employee) or provider.
    """
    del_orders = order_keys.select("order_id").distinct().join(headers.select("order_id"), "order_id", "left_semi")
    n_lines = lines.join(del_orders, "order_id", "left_semi").groupBy("order_id").agg(F.count(F.lit(1)).alias("_l"))
    n_dels = deliveries.join(del_orders, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_d"))
    orders_out = (del_orders.join(n_lines, "order_id", "left").join(n_dels, "order_id", "left")
                  .select(F.lit("order").alias("kind"), F.col("order_id").cast("string").alias("key"),
                          F.lit("deleted").alias("outcome"),
                          (F.coalesce("_l", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("long").alias("n_cascaded"),
                          F.lit(None).cast("string").alias("blocked_by")))
    rem_headers = headers.join(del_orders, "order_id", "left_anti")
    rem_deliveries = deliveries.join(del_orders, "order_id", "left_anti")
    flags = role_flags(people)
    req = person_keys.select("dni").distinct().join(flags, "dni", "inner")
    holds = reduce(DataFrame.unionByName, [
        rem_headers.select(F.col("issuer_dni").alias("dni"), F.lit("order_headers.issuer_dni").alias("ref"),
                           F.lit("employee").alias("role")),
        rem_headers.select(F.col("admin_dni").alias("dni"), F.lit("order_headers.admin_dni").alias("ref"),
                           F.lit("admin").alias("role")),
        rem_deliveries.select(F.col("receiver_dni").alias("dni"), F.lit("deliveries.receiver_dni").alias("ref"),
                              F.lit("employee").alias("role")),
        rem_deliveries.select(F.col("provider_dni").alias("dni"), F.lit("deliveries.provider_dni").alias("ref"),
                              F.lit("provider").alias("role")),
    ]).filter(F.col("dni").isNotNull()).distinct()
    blocks = (holds.join(req, "dni", "inner")
              .filter(((F.col("role") == "employee") & F.col("is_employee"))
                      | ((F.col("role") == "admin") & F.col("is_admin"))
                      | ((F.col("role") == "provider") & F.col("is_provider")))
              .groupBy("dni").agg(F.min("ref").alias("blocked_by")))
    n_roles = (F.col("is_employee").cast("int") + F.col("is_admin").cast("int")
               + F.col("is_provider").cast("int")).cast("long")
    persons_out = req.join(blocks, "dni", "left").select(
        F.lit("person").alias("kind"), F.col("dni").alias("key"),
        F.when(F.col("blocked_by").isNull(), F.lit("deleted")).otherwise(F.lit("refused")).alias("outcome"),
        F.when(F.col("blocked_by").isNull(), n_roles).otherwise(F.lit(0).cast("long")).alias("n_cascaded"),
        "blocked_by")
    return orders_out.unionByName(persons_out)


def rekey_people(people: People, headers: DataFrame, deliveries: DataFrame, changes: DataFrame,
                 new_key: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change stored dnis to ``new_key`` (an expression of column ``dni``) and carry them everywhere.

    A change is refused when its new value equals another stored dni or the
    new value of another change. Returns (counts of rewritten cells per
    table and column, rewritten tables).
    """
    persons = people.person.select("dni")
    changes_map = persons.select("dni", new_key.alias("new_dni")).filter(F.col("new_dni") != F.col("dni"))
    collide_stored = changes_map.join(persons.select(F.col("dni").alias("new_dni")), "new_dni", "left_semi")
    shared = changes_map.groupBy("new_dni").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    refused = (collide_stored.select("dni", F.lit("collides_with_stored").alias("reason"))
               .unionByName(changes_map.join(shared, "new_dni", "left_semi")
                            .select("dni", F.lit("collides_with_change").alias("reason")))
               .groupBy("dni").agg(F.min("reason").alias("reason")))
    accepted = changes_map.join(refused, "dni", "left_anti")
    m = accepted.select(F.col("dni").alias("_old"), F.col("new_dni").alias("_new"))

    moved = cut_lineage(m, "changed-keys")

    def rewrite(df: DataFrame, table: str, cols: list[str]) -> tuple[DataFrame, DataFrame]:
        """The table with new keys, and the number of rewritten cells per column, counted in one pass."""
        hits = []
        for c in cols:
            df = df.join(moved.select(F.col("_old").alias(c), F.col("_new").alias(f"_new_{c}")), c, "left")
            hits.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.count(f"_new_{c}").alias("n_changed")))
        counts = df.agg(F.array(*hits).alias("hits")).select(F.inline("hits"))
        return df.select(*(F.coalesce(f"_new_{c}", c).alias(c) if c in cols else c for c in names[table])), counts

    sources = {"person": (people.person, ["dni"]), "employee": (people.employee, ["dni"]),
               "admin": (people.admin, ["dni"]), "provider": (people.provider, ["dni"]),
               "order_headers": (headers, ["issuer_dni", "admin_dni"]),
               "deliveries": (deliveries, ["provider_dni", "receiver_dni"]),
               "order_changes": (changes, ["admin_dni", "provider_dni", "receiver_dni"])}
    names = {table: df.columns for table, (df, _) in sources.items()}
    rewritten = {table: rewrite(df, table, cols) for table, (df, cols) in sources.items()}
    tables = {table: out for table, (out, _) in rewritten.items()}
    counts_df = reduce(DataFrame.unionByName, [counts for _, counts in rewritten.values()])
    tables["refused"] = refused
    return counts_df, tables


def dense_ids(df: DataFrame, order: list[str], start: Column | int = 1, id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, ... by ``order`` (plus ``start`` - 1) without a single-task global window."""
    ranked = rank_within(df.withColumn("_all", F.lit(0)), ["_all"], order, rank_col="_rank").drop("_all")
    s = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn(id_col, (F.col("_rank") + s - 1).cast("long")).drop("_rank")
