"""Data-quality checks of the raw, typed and star layers.

A check result is a row ``(table_name, check_name, passed, severity,
details)`` with ``details`` a JSON object of the counts.  All per-table
checks of a table come from one fused aggregate over one scan; each result
row is produced from that single aggregate row with ``inline``.  Cross-table
checks (orphans, ranges, lifecycle order, transform NULLs) each run one join
or aggregate.  Only these few result rows ever leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import is_blank
from strata.operators.joins import orphan_rows
from strata.operators.profile import contract_rules, key_struct, rule_counts, table_profile
from strata.plans.model import (
    LOAD_COLUMNS,
    RAW_COLUMNS,
    RAW_KEYS,
    RAW_TABLES,
    STAR_KEYS,
    STAR_RANGES,
    STAR_REFERENCES,
    STAR_RETENTION,
    TYPED,
    TYPED_RANGES,
    TYPED_REFERENCES,
    TYPED_TABLES,
)
from strata.plans.snapshots import with_table
from strata.plans.typed import RAW_PREFIX
from strata.plans.warehouse import Warehouse
from strata.sources.writes import written

RESULT_COLUMNS = ["table_name", "check_name", "passed", "severity", "details"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _result(table: str | Column, check: str | Column, passed: Column, severity: str | Column, details: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        passed.alias("passed"),
        (F.lit(severity) if isinstance(severity, str) else severity).alias("severity"),
        F.to_json(details).alias("details"),
    )


def _results(wide: DataFrame, entries: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*entries)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


# --------------------------------------------------------------------------- contracts


def contract_violations(typed) -> DataFrame:
    """Per typed table and rule: rows breaking nullability, key uniqueness or
    state width (zero counts included)."""
    frames = []
    for name in TYPED_TABLES:
        spec = TYPED[name]
        rules = contract_rules(list(spec.required), list(spec.key), spec.widths)
        frames.append(rule_counts(typed[name], rules).select(F.lit(name).alias("table_name"), "rule", "violations"))
    return _union(frames)


def contract_failures(typed, name: str) -> DataFrame:
    spec = TYPED[name]
    return rule_counts(typed[name], contract_rules(list(spec.required), list(spec.key), spec.widths))


# Rules of the star tables: columns that must be filled, and state widths.
STAR_REQUIRED = {
    "dim_customers": ["customer_unique_id", "customer_city", "customer_state", "total_orders"],
    "dim_products": ["product_id"],
    "dim_sellers": ["seller_id", "seller_city", "seller_state"],
    "fact_order_items": [
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        "order_purchase_date",
        "order_status",
        "price",
        "freight_value",
        "total_value",
    ],
}
STAR_WIDTHS = {"dim_customers": {"customer_state": 2}, "dim_sellers": {"seller_state": 2}}

# Decimal text that has over ten digits before the point once rounded to cents.
TOO_LARGE = r"^[+-]?0*([1-9][0-9]{10,}(\.[0-9]*)?|9999999999\.99[5-9][0-9]*)$"

RUN_STATUSES = ["started", "success", "success_with_warnings", "failed"]
LOAD_STATUSES = ["pending", "loaded", "failed"]


def warehouse_contract_violations(typed, star, events: DataFrame) -> DataFrame:
    """Per table and rule: rows breaking the rules of star tables, amounts too
    large for their column, and ledger events of an unknown layer or status.

    ``typed`` must keep the raw text of its columns.  Each table is read by one
    aggregate; rules that no row breaks count 0."""
    rules = {t: (star[t], contract_rules(c, STAR_KEYS[t], STAR_WIDTHS.get(t, {}))) for t, c in STAR_REQUIRED.items()}
    for t in ("order_items", "order_payments"):
        amounts = [c.name for c in TYPED[t].columns if c.cast == "money"]
        rules[t] = (typed[t], [(f"precision_{c}", F.count_if(F.trim(RAW_PREFIX + c).rlike(TOO_LARGE))) for c in amounts])
    known = F.when(F.col("target").isNull(), F.col("status").isin(*RUN_STATUSES)).otherwise(
        F.col("status").isin(*LOAD_STATUSES) | ((F.col("status") == "dq_rejected") & (F.col("layer") != "bronze"))
    )
    rules["load_events"] = (
        events.dropDuplicates(["event_id"]),
        [("allowed_layer", F.count_if(~F.col("layer").isin("bronze", "silver", "gold"))), ("allowed_status", F.count_if(~known))],
    )
    return _union([rule_counts(df, r).select(F.lit(t).alias("table_name"), "rule", "violations") for t, (df, r) in rules.items()])


# --------------------------------------------------------------------------- typed per-table


def _cast_loss_exprs(name: str) -> list[tuple[str, str, Column]]:
    spec = TYPED[name]
    return [
        (c.name, c.source, F.count_if(~is_blank(F.col(RAW_PREFIX + c.name)) & F.col(c.name).isNull()))
        for c in spec.cast_columns
    ]


def cast_loss_report(typed) -> DataFrame:
    """Per cast column: raw values that were non-blank but became NULL."""
    frames = []
    for name in TYPED_TABLES:
        exprs = _cast_loss_exprs(name)
        if not exprs:
            continue
        wide = typed[name].agg(*[e.alias(f"_c{i}") for i, (_, _, e) in enumerate(exprs)])
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f"cast_nulls_{col}").alias("check_name"),
                F.lit(src).alias("bronze_column"),
                F.col(f"_c{i}").alias("cast_failures"),
                (F.col(f"_c{i}") == 0).alias("passed"),
                F.lit("warning").alias("severity"),
            )
            for i, (col, src, _) in enumerate(exprs)
        ]
        frames.append(wide.select(F.inline(F.array(*rows))))
    return _union(frames)


def _counts(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.lit(label).alias("_side"))


def _pair_counts(num: DataFrame, den: DataFrame) -> DataFrame:
    """One row ``num_rows, den_rows`` from two tables, in one aggregate."""
    both = _counts(num, "n").unionByName(_counts(den, "d"))
    return both.agg(
        F.count_if(F.col("_side") == "n").alias("num_rows"),
        F.count_if(F.col("_side") == "d").alias("den_rows"),
    )


def retention_ratios(wh: Warehouse, typed, star=None) -> DataFrame:
    """Typed rows against raw rows (errors) and star rows against typed rows
    (warnings), each against its minimum ratio."""
    frames = []
    for name in TYPED_TABLES:
        raw = wh.raw_at(name, typed.effective(name))
        frames.append(
            _pair_counts(typed[name], raw).select(
                F.lit(name).alias("table_name"),
                F.lit("row_count_vs_bronze").alias("check_name"),
                "num_rows",
                "den_rows",
                F.lit(TYPED[name].retention).alias("_min"),
                F.lit("error").alias("severity"),
            )
        )
    if star is not None:
        for gold, silver, minimum in STAR_RETENTION:
            frames.append(
                _pair_counts(star[gold], typed[silver]).select(
                    F.lit(gold).alias("table_name"),
                    F.lit(f"row_count_vs_silver_{silver}").alias("check_name"),
                    "num_rows",
                    "den_rows",
                    F.lit(minimum).alias("_min"),
                    F.lit("warning").alias("severity"),
                )
            )
    r = _ratio(F.col("num_rows"), F.col("den_rows"))
    return _union(frames).select(
        "table_name",
        "check_name",
        F.col("num_rows").alias("numerator_rows"),
        F.col("den_rows").alias("denominator_rows"),
        F.bround(r, 4).alias("ratio"),
        (r >= F.col("_min")).alias("passed"),
        "severity",
        "_min",
    )


# --------------------------------------------------------------------------- cross-table


def ref_check_name(child: str, col: str, parent: str) -> str:
    return f"ref_integrity_{child}_{col}_to_{parent}"


def referential_orphans(typed) -> DataFrame:
    """One row per relationship and orphan key value with its child row count
    (a NULL key is an orphan)."""
    frames = []
    for child, col, parent, pcol, severity in TYPED_REFERENCES:
        orphans = orphan_rows(typed[child].select(col), typed[parent], col, pcol)
        frames.append(
            orphans.groupBy(F.col(col).alias("child_key")).agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(ref_check_name(child, col, parent)).alias("relationship"),
                "child_key",
                "orphan_rows",
                F.lit(severity).alias("severity"),
            )
        )
    return _union(frames)


def _orphan_counts(typed) -> DataFrame:
    frames = []
    for child, col, parent, pcol, severity in TYPED_REFERENCES:
        orphans = orphan_rows(typed[child].select(col), typed[parent], col, pcol)
        frames.append(
            orphans.agg(F.count(F.lit(1)).alias("n")).select(
                F.struct(
                    F.lit(child).alias("table_name"),
                    F.lit(ref_check_name(child, col, parent)).alias("check_name"),
                    (F.col("n") == 0).alias("passed"),
                    F.lit(severity).alias("severity"),
                    F.to_json(
                        F.struct(
                            F.col("n").alias("orphan_count"),
                            F.lit(parent).alias("parent_table"),
                            F.lit(pcol).alias("parent_col"),
                        )
                    ).alias("details"),
                ).alias("r")
            ).select("r.*")
        )
    return _union(frames)


def _range_rows(layer: str, frames_by_table, rules) -> DataFrame:
    out = []
    tables = sorted({t for t, *_ in rules}, key=[t for t, *_ in rules].index)
    for table in tables:
        mine = [r for r in rules if r[0] == table]
        wide = frames_by_table[table].agg(
            *[F.count_if(~F.expr(cond)).alias(f"_v{i}") for i, (_, _, cond, _) in enumerate(mine)]
        )
        out.append(
            wide.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(layer).alias("layer"),
                                F.lit(table).alias("table_name"),
                                F.lit(f"range_{col}").alias("check_name"),
                                F.col(f"_v{i}").alias("violations"),
                                (F.col(f"_v{i}") == 0).alias("passed"),
                                F.lit(sev).alias("severity"),
                                F.lit(cond).alias("condition"),
                            )
                            for i, (_, col, cond, sev) in enumerate(mine)
                        ]
                    )
                )
            )
        )
    return _union(out)


def range_violations(typed, star=None) -> DataFrame:
    """Rows breaking value-range rules; a NULL never violates."""
    frames = [_range_rows("silver", typed, TYPED_RANGES)]
    if star is not None:
        frames.append(_range_rows("gold", star, STAR_RANGES))
    return _union(frames).drop("condition")


def timestamp_order_violations(orders: DataFrame) -> DataFrame:
    """Orders whose lifecycle times run backwards between adjacent steps
    (purchase, approval, carrier, customer); a pair with a NULL is skipped."""
    bad = (
        (F.col("order_purchase_ts") > F.col("order_approved_at"))
        | (F.col("order_approved_at") > F.col("delivered_carrier_at"))
        | (F.col("delivered_carrier_at") > F.col("delivered_customer_at"))
    )
    return orders.agg(F.count_if(bad).alias("violations")).select(
        "violations", (F.col("violations") == 0).alias("passed"), F.lit("warning").alias("severity")
    )


def transform_null_check(typed, star) -> DataFrame:
    """Star rows whose derived column is NULL although all its inputs are
    present, matching each row to its typed source on the key."""
    fact = star["fact_order_items"]
    items = typed["order_items"].select("order_id", "order_item_id", "price", "freight_value")
    f_items = fact.select("order_id", "order_item_id", F.col("total_value")).join(
        items, ["order_id", "order_item_id"]
    )
    total = f_items.agg(
        F.count_if(F.col("total_value").isNull() & F.col("price").isNotNull() & F.col("freight_value").isNotNull()).alias("n")
    ).select(F.lit("transform_null_fact_order_items_total_value").alias("check_name"), "n")
    orders = typed["orders"].select("order_id", "customer_id", "order_purchase_ts")
    f_orders = fact.select("order_id", "order_purchase_date", "customer_unique_id").join(orders, "order_id")
    date = f_orders.agg(
        F.count_if(F.col("order_purchase_date").isNull() & F.col("order_purchase_ts").isNotNull()).alias("n")
    ).select(F.lit("transform_null_fact_order_items_order_purchase_date").alias("check_name"), "n")
    people = typed["customers"].select("customer_id", F.col("customer_unique_id").alias("_cu"))
    f_people = f_orders.join(people, "customer_id")
    person = f_people.agg(
        F.count_if(F.col("customer_unique_id").isNull() & F.col("_cu").isNotNull()).alias("n")
    ).select(F.lit("transform_null_fact_order_items_customer_unique_id").alias("check_name"), "n")
    products = typed["products"].select(
        "product_id",
        F.col("product_length_cm").alias("_l"),
        F.col("product_height_cm").alias("_h"),
        F.col("product_width_cm").alias("_w"),
    )
    d_products = star["dim_products"].select("product_id", "product_volume_cm3").join(products, "product_id")
    volume = d_products.agg(
        F.count_if(
            F.col("product_volume_cm3").isNull() & F.col("_l").isNotNull() & F.col("_h").isNotNull() & F.col("_w").isNotNull()
        ).alias("n")
    ).select(F.lit("transform_null_dim_products_product_volume_cm3").alias("check_name"), "n")
    return _union([total, date, person, volume]).select(
        "check_name",
        F.col("n").alias("unexpected_nulls"),
        (F.col("n") == 0).alias("passed"),
        F.lit("warning").alias("severity"),
    )


# --------------------------------------------------------------------------- layer reports


def _key_aggs(key: list[str], with_unique: bool = True) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(key)]
    if with_unique:
        aggs.append(F.count_distinct(key_struct(key)).alias("_keys"))
    return aggs


def _key_entries(table: str, key: list[str], with_unique: bool = True) -> list[Column]:
    """not_empty, pk_null_<col> and pk_unique_<cols> from :func:`_key_aggs`."""
    entries = [
        _result(table, "not_empty", F.col("_rows") > 0, "error", F.struct(F.col("_rows").alias("row_count")))
    ]
    for i, c in enumerate(key):
        entries.append(
            _result(
                table,
                f"pk_null_{c}",
                F.col(f"_n{i}") == 0,
                "error",
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("_rows").alias("total"),
                    F.col(f"_n{i}").alias("null_count"),
                ),
            )
        )
    if with_unique:
        dupes = F.col("_rows") - F.col("_keys")
        entries.append(
            _result(
                table,
                f"pk_unique_{'_'.join(key)}",
                dupes == 0,
                "error",
                F.struct(F.array(*[F.lit(c) for c in key]).alias("pk_cols"), dupes.alias("duplicate_rows")),
            )
        )
    return entries


def _key_checks(df: DataFrame, table: str, key: list[str], with_unique: bool = True) -> DataFrame:
    """not_empty, pk_null_<col> and pk_unique_<cols> from one aggregate."""
    return _results(df.agg(*_key_aggs(key, with_unique)), _key_entries(table, key, with_unique))


def typed_table_checks(wh: Warehouse, typed, name: str) -> DataFrame:
    """Per-table checks of one typed table: key checks and cast losses from
    one aggregate over the table, and the retention ratio against its raw
    table from one aggregate over both."""
    spec = TYPED[name]
    df = typed[name]
    key = list(spec.key)
    exprs = _cast_loss_exprs(name)
    wide = df.agg(*_key_aggs(key), *[e.alias(f"_c{i}") for i, (_, _, e) in enumerate(exprs)])
    entries = _key_entries(name, key) + [
        _result(
            name,
            f"cast_nulls_{col}",
            F.col(f"_c{i}") == 0,
            "warning",
            F.struct(
                F.lit(col).alias("column"),
                F.lit(src).alias("bronze_column"),
                F.col(f"_c{i}").alias("cast_failures"),
            ),
        )
        for i, (col, src, _) in enumerate(exprs)
    ]
    frames = [_results(wide, entries)]
    raw = wh.raw_at(name, typed.effective(name))
    counts = _pair_counts(df, raw)
    r = _ratio(F.col("num_rows"), F.col("den_rows"))
    frames.append(
        _results(
            counts,
            [
                _result(
                    name,
                    "row_count_vs_bronze",
                    r >= F.lit(spec.retention),
                    "error",
                    F.struct(
                        F.col("den_rows").alias("bronze_rows"),
                        F.col("num_rows").alias("silver_rows"),
                        F.bround(r, 4).alias("ratio"),
                    ),
                )
            ],
        )
    )
    return _union(frames)


def typed_cross_checks(typed) -> DataFrame:
    """Orphans, value ranges and lifecycle order across typed tables."""
    ranges = range_violations(typed).select(
        "table_name",
        "check_name",
        "passed",
        "severity",
        F.to_json(F.struct("violations")).alias("details"),
    )
    order = timestamp_order_violations(typed["orders"]).select(
        F.lit("orders").alias("table_name"),
        F.lit("timestamp_order").alias("check_name"),
        "passed",
        "severity",
        F.to_json(F.struct("violations")).alias("details"),
    )
    return _union([_orphan_counts(typed), ranges, order])


def typed_layer_checks(wh: Warehouse, typed) -> DataFrame:
    """Per-table and cross-table checks of the typed layer in one report."""
    frames = [typed_table_checks(wh, typed, n) for n in TYPED_TABLES]
    frames.append(typed_cross_checks(typed))
    return _union(frames).select(*RESULT_COLUMNS)


def star_key_counts(rows: DataFrame, name: str) -> DataFrame:
    """One row: a star table's rows, distinct keys (``_keys``), NULLs per key
    column and rows with any NULL in the key (``_null_keys``)."""
    key = STAR_KEYS[name]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return rows.agg(*_key_aggs(key), F.count_if(any_null).alias("_null_keys"))


def star_table_checks(counts: DataFrame, name: str) -> DataFrame:
    """Key checks of a star table from its :func:`star_key_counts`."""
    return _results(counts, _key_entries(name, STAR_KEYS[name]))


def star_cross_checks(typed, star) -> DataFrame:
    fact = star["fact_order_items"]
    frames = []
    for col, dim, dcol in STAR_REFERENCES:
        orphans = orphan_rows(fact.select(col), star[dim], col, dcol)
        frames.append(
            _results(
                orphans.agg(F.count(F.lit(1)).alias("n")),
                [
                    _result(
                        "fact_order_items",
                        f"ref_integrity_{col}_to_{dim}",
                        F.col("n") == 0,
                        "error",
                        F.struct(
                            F.col("n").alias("orphan_count"),
                            F.lit(dim).alias("parent_table"),
                            F.lit(dcol).alias("parent_col"),
                        ),
                    )
                ],
            )
        )
    retention = (
        _union(
            [
                _pair_counts(star[g], typed[s]).select(
                    F.lit(g).alias("table_name"),
                    F.lit(f"row_count_vs_silver_{s}").alias("check_name"),
                    "num_rows",
                    "den_rows",
                    F.lit(m).alias("min_ratio"),
                )
                for g, s, m in STAR_RETENTION
            ]
        )
    )
    r = _ratio(F.col("num_rows"), F.col("den_rows"))
    frames.append(
        retention.select(
            "table_name",
            "check_name",
            (r >= F.col("min_ratio")).alias("passed"),
            F.lit("warning").alias("severity"),
            F.to_json(
                F.struct(
                    F.col("num_rows").alias("gold_rows"),
                    F.col("den_rows").alias("silver_rows"),
                    F.bround(r, 4).alias("ratio"),
                    "min_ratio",
                )
            ).alias("details"),
        )
    )
    frames.append(
        _range_rows("gold", star, STAR_RANGES).select(
            "table_name",
            "check_name",
            "passed",
            "severity",
            F.to_json(F.struct("condition", "violations")).alias("details"),
        )
    )
    tn = transform_null_check(typed, star)
    frames.append(
        tn.select(
            F.regexp_extract("check_name", r"^transform_null_(fact_order_items|dim_products)_", 1).alias("table_name"),
            "check_name",
            "passed",
            "severity",
            F.to_json(F.struct("unexpected_nulls")).alias("details"),
        )
    )
    return _union(frames)


def star_layer_checks(typed, star) -> DataFrame:
    """Per-table and cross-table checks of the star layer in one report.

    Every star table is read by several checks, so each is built once and
    written to the shared folder first."""
    names = dict.fromkeys([*STAR_KEYS, *(dim for _, dim, _ in STAR_REFERENCES)])
    star = {name: written(star[name], name) for name in names}
    frames = [star_table_checks(star_key_counts(star[n], n), n) for n in STAR_KEYS]
    frames.append(star_cross_checks(typed, star))
    return _union(frames).select(*RESULT_COLUMNS)


# --------------------------------------------------------------------------- raw layer


def _raw_tables_at(wh: Warehouse, snapshot_id: str) -> DataFrame:
    """One row per raw table with rows at the snapshot, from one scan each:
    ``table_name, actual, key_nulls`` (a column and its NULL count each)."""
    frames = []
    for t in RAW_TABLES:
        wide = wh.raw_at(t, snapshot_id).agg(*_key_aggs(RAW_KEYS[t], with_unique=False))
        nulls = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(RAW_KEYS[t])]
        frames.append(wide.select(F.lit(t).alias("table_name"), F.col("_rows").alias("actual"), F.array(*nulls).alias("key_nulls")))
    return _union(frames).where(F.col("actual") > 0)


def _against_manifest(wh: Warehouse, snapshot_id: str) -> DataFrame:
    """:func:`_raw_tables_at` with the manifest's ``expected`` rows and the verdict on them."""
    expected = (
        with_table(wh.manifest().where(F.col("snapshot_id") == F.lit(snapshot_id)))
        .groupBy("table_name")
        .agg(
            F.when(F.count_if(F.col("row_count").isNull()) == 0, F.sum("row_count")).alias("expected")
        )
    )
    unknown = F.col("expected").isNull()
    return _raw_tables_at(wh, snapshot_id).join(expected, "table_name", "left").withColumns(
        {
            "passed": unknown | (F.col("expected") == F.col("actual")),
            "severity": F.when(unknown, F.lit("warning")).otherwise(F.lit("error")),
        }
    )


def manifest_row_count_check(wh: Warehouse, snapshot_id: str) -> DataFrame:
    """Loaded raw rows at a snapshot against the manifest's expected count
    (NULL expected when any of the table's files has no count)."""
    return _against_manifest(wh, snapshot_id).select("table_name", "expected", "actual", "passed", "severity")


def _raw_columns(wh: Warehouse) -> Column:
    """Map from each raw table to its stored columns and the required ones it lacks."""
    entries = []
    for t in RAW_TABLES:
        stored = sorted(wh.store.read(f"raw_{t}").columns) if wh.store.exists(f"raw_{t}") else []
        missing = sorted(set(RAW_KEYS[t] + LOAD_COLUMNS) - set(stored))
        listed = [F.array(*map(F.lit, names)).cast("array<string>") for names in (missing, stored)]
        entries += [F.lit(t), F.struct(listed[0].alias("missing_columns"), listed[1].alias("actual_columns"))]
    return F.create_map(*entries)


def raw_layer_checks(wh: Warehouse, snapshot_id: str) -> DataFrame:
    """not_empty, manifest row count, required columns and key NULLs for each
    raw table with rows at the snapshot."""
    unknown = F.col("expected").isNull()
    count_details = F.struct(
        unknown.alias("skipped"),
        F.when(unknown, F.lit("no expected row count in manifest")).alias("reason"),
        "expected",
        "actual",
    )

    def key_nulls(entry: Column) -> Column:
        found = entry["null_count"]
        details = F.struct(
            entry["column"].alias("column"),
            F.col("actual").alias("total"),
            found.alias("null_count"),
            F.bround(found / F.col("actual"), 4).alias("null_rate"),
        )
        return _result(F.col("table_name"), F.concat(F.lit("pk_null_"), entry["column"]), found == 0, "error", details)

    table = F.col("table_name")
    entries = F.array(
        _result(table, "not_empty", F.col("actual") > 0, "error", F.struct(F.col("actual").alias("row_count"))),
        _result(table, "row_count", F.col("passed"), F.col("severity"), count_details),
        _result(table, "schema", F.size("columns.missing_columns") == 0, "error", F.col("columns")),
    )
    tables = _against_manifest(wh, snapshot_id).withColumn("columns", _raw_columns(wh)[table])
    return tables.select(F.inline(F.concat(entries, F.transform("key_nulls", key_nulls)))).select(*RESULT_COLUMNS)


# --------------------------------------------------------------------------- profiles


def raw_table_profile(wh: Warehouse, approx_rsd: float | None = None) -> DataFrame:
    """Per raw table, snapshot and business column: rows, NULLs and surplus
    rows per raw key (or, with ``approx_rsd``, a distinct-value estimate)."""
    frames = []
    for t in RAW_TABLES:
        prof = table_profile(wh.raw(t), ["_snapshot_id"], RAW_COLUMNS[t], RAW_KEYS[t], approx_rsd)
        frames.append(prof.select(F.lit(t).alias("table_name"), F.col("_snapshot_id").alias("snapshot_id"), *prof.columns[1:]))
    return _union(frames)
