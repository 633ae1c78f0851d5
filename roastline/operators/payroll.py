"""Payroll: pay rates, daily piecework and commission, rewards and monthly settlements.

Pay rates resolve to a single row that is broadcast into the jobs that need it; its
size is fixed at one row whatever the data volume. Daily pay and settlements are
aggregated per employee and day or month before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.functions.columns import attach_one_row, between_dates, month_of, plain_decimal, utc_date, with_position
from roastline.sources.changes import effective_changes, field, last_per_target, parsed_changes
from roastline.sources.schemas import AMOUNT, DAILY_PAY, MONEY, QTY, RATE

#: Rates used when no active, numeric rate is configured: (role, config type) -> rate.
FALLBACK_RATES = {
    ("operator", "piece_rate"): "0.5",
    ("salesperson", "retail_commission"): "0.02",
    ("salesperson", "wholesale_commission"): "0.01",
}
_RATE_COLUMNS = {
    ("operator", "piece_rate"): "piece_rate",
    ("salesperson", "retail_commission"): "retail_commission_rate",
    ("salesperson", "wholesale_commission"): "wholesale_commission_rate",
}
def _newest_first() -> list:
    return [F.col("created_at").desc(), F.col("id").desc()]


def _zero(dtype) -> Column:
    return F.lit(0).cast(dtype)


# --------------------------------------------------------------------------- rates


def list_pay_config(config: DataFrame) -> DataFrame:
    """Every rate row, active or not, newest first."""
    cols = ["id", "role", "config_type", "config_value", "description", "is_active", "created_at"]
    return with_position(config.select(*cols), _newest_first()).drop("created_at")


def resolve_pay_rates(config: DataFrame) -> DataFrame:
    """One row of the three payroll rates: the lowest-id active row per role and type.

    Its trimmed value must read as a plain decimal number; otherwise, or when no row
    is active, the fallback rate applies.
    """
    picks = []
    for (role, ctype), name in _RATE_COLUMNS.items():
        match = (F.col("role") == role) & (F.col("config_type") == ctype) & F.col("is_active")
        picks.append(F.min_by(F.col("config_value"), F.when(match, F.col("id"))).alias(name))
    first = config.agg(*picks)
    return first.select(
        *[
            F.coalesce(plain_decimal(F.col(name)), F.lit(FALLBACK_RATES[key]).cast(RATE)).cast(RATE).alias(name)
            for key, name in _RATE_COLUMNS.items()
        ]
    )


def with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the one-row rate table to every row (a broadcast of exactly one row)."""
    return attach_one_row(df, rates)


def upsert_pay_config(config: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply pay-rate inserts and updates; non-numeric rates are rejected.

    An update replaces value, description and the active flag: omitting is_active
    disables the rate. Role and type stay as first inserted.
    """
    c = parsed_changes(changes, "pay_rate", ("insert", "update"))
    insert = F.col("action") == "insert"
    valid = c.where(
        F.col("p").isNotNull()
        & F.coalesce(F.trim(field("config_value")).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))
        & (~insert | (field("role").isNotNull() & field("config_type").isNotNull()))
    )
    rows = valid.select(
        "target_id",
        "seq",
        "action",
        field("role").alias("role"),
        field("config_type").alias("config_type"),
        field("config_value").alias("config_value"),
        field("description").alias("description"),
        F.when(insert, F.lit(True)).otherwise(F.coalesce(field("is_active") == "true", F.lit(False))).alias("is_active"),
    )
    effective = effective_changes(rows, config.select("id"))
    last = last_per_target(effective, ["config_value", "description", "is_active"])
    inserted = last_per_target(effective.where(insert), ["role", "config_type"])
    base = config.select("id", "role", "config_type").join(inserted.select("id"), "id", "left_anti").unionByName(inserted)
    changed = last.join(base, "id")
    cols = ["id", "role", "config_type", "config_value", "description", "is_active"]
    kept = config.join(last.select("id"), "id", "left_anti").select(*cols)
    return kept.unionByName(changed.select(*cols))


# --------------------------------------------------------------------------- daily pay


def daily_piecework(batches: DataFrame, rates: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Output and unrounded piecework pay per roast day and operator (role not checked)."""
    per = (
        batches.where(between_dates(F.col("roast_date"), start, end))
        .groupBy("roast_date", "operator_id")
        .agg(F.sum("product_output").cast(QTY).alias("total_output"))
    )
    return with_rates(per, rates.select("piece_rate")).select(
        "roast_date",
        "operator_id",
        "total_output",
        (F.col("total_output") * F.col("piece_rate")).cast(AMOUNT).alias("piecework_pay"),
    )


def daily_commission(orders: DataFrame, rates: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Retail and wholesale sales and commission per order day and salesperson, unrounded.

    Only exact 'retail' and 'wholesale' types count in a channel.
    """
    amt, kind = F.col("total_amount"), F.col("order_type")
    per = (
        orders.where(between_dates(F.col("order_date"), start, end))
        .groupBy("order_date", "salesperson_id")
        .agg(
            F.coalesce(F.sum(F.when(kind == "retail", amt)), _zero(MONEY)).cast(MONEY).alias("retail_sales"),
            F.coalesce(F.sum(F.when(kind == "wholesale", amt)), _zero(MONEY)).cast(MONEY).alias("wholesale_sales"),
        )
    )
    r = (F.col("retail_sales") * F.col("retail_commission_rate")).cast(AMOUNT)
    w = (F.col("wholesale_sales") * F.col("wholesale_commission_rate")).cast(AMOUNT)
    return (
        with_rates(per, rates)
        .withColumn("retail_commission", r)
        .withColumn("wholesale_commission", w)
        .select(
            "order_date",
            "salesperson_id",
            "retail_sales",
            "wholesale_sales",
            "retail_commission",
            "wholesale_commission",
            (F.col("retail_commission") + F.col("wholesale_commission")).cast(AMOUNT).alias("total_commission"),
        )
    )


def daily_pay(
    batches: DataFrame,
    orders: DataFrame,
    rates: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Daily pay summary rows: operator piecework rows and salesperson commission rows.

    Someone who both roasted and sold on a day has two rows, one per role.
    """
    ops = daily_piecework(batches, rates, start, end).select(
        F.col("roast_date").alias("summary_date"),
        F.col("operator_id").alias("employee_id"),
        F.lit("operator").alias("role"),
        "total_output",
        "piecework_pay",
        _zero(MONEY).alias("retail_sales"),
        _zero(MONEY).alias("wholesale_sales"),
        _zero(AMOUNT).alias("retail_commission"),
        _zero(AMOUNT).alias("wholesale_commission"),
        _zero(AMOUNT).alias("total_commission"),
    )
    sales = daily_commission(orders, rates, start, end).select(
        F.col("order_date").alias("summary_date"),
        F.col("salesperson_id").alias("employee_id"),
        F.lit("salesperson").alias("role"),
        _zero(QTY).alias("total_output"),
        _zero(AMOUNT).alias("piecework_pay"),
        "retail_sales",
        "wholesale_sales",
        "retail_commission",
        "wholesale_commission",
        "total_commission",
    )
    return ops.unionByName(sales).select(*DAILY_PAY.fieldNames())


def replace_dates(stored: DataFrame, fresh: DataFrame, start: str, end: str) -> DataFrame:
    """Stored summary with every row of [start, end] replaced by ``fresh``.

    Dates that now have no rows lose their old rows too, which an overwrite of only
    the partitions present in ``fresh`` would miss.
    """
    outside = stored.where(~between_dates(F.col("summary_date"), start, end))
    return outside.unionByName(fresh.select(*stored.columns))


def late_entries(entries: DataFrame, business_date: str) -> DataFrame:
    """Entries that arrived (UTC) after the month of their business date had ended."""
    return entries.where(utc_date(F.col("created_at")) > F.last_day(business_date))


def back_pay(batches: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """What late batches and orders add to each employee's pay for the month they belong to."""
    batches, orders = late_entries(batches, "roast_date"), late_entries(orders, "order_date")
    keys = [month_of(F.col("summary_date")).alias("settlement_month"), "employee_id"]
    pay = daily_pay(batches, orders, rates).groupBy(*keys).agg(
        F.sum("total_output").alias("late_output"), F.sum(F.col("piecework_pay") + F.col("total_commission")).alias("back_pay")
    )
    sales = orders.groupBy(month_of(F.col("order_date")).alias("settlement_month"), F.col("salesperson_id").alias("employee_id")).agg(
        F.sum("total_amount").alias("late_sales")
    )
    return pay.join(sales, ["settlement_month", "employee_id"], "left").select(
        "settlement_month", "employee_id", F.col("late_output").cast(QTY).alias("late_output"),
        F.coalesce("late_sales", F.lit(0)).cast(MONEY).alias("late_sales"), F.col("back_pay").cast(AMOUNT).alias("back_pay"),
    )


def list_daily_pay(summary: DataFrame, employees: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Summary rows with the employee's current name and role, newest first."""
    df = summary.where(between_dates(F.col("summary_date"), start, end)).withColumnRenamed("role", "recorded_role")
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), "role")
    joined = df.join(names, "employee_id", "left")
    listed = with_position(
        joined, [F.col("summary_date").desc(), F.col("employee_id").desc(), F.col("recorded_role").asc()]
    )
    return listed.select(
        "summary_date", "employee_id", "recorded_role", "employee_name", "role", "total_output",
        "piecework_pay", "retail_sales", "wholesale_sales", "total_commission", "position",
    )


def daily_pay_preview(summary_for_day: DataFrame, employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Pay preview per named employee and role for one day's summary rows."""
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"))
    op = F.col("role") == "operator"
    sp = F.col("role") == "salesperson"
    return with_rates(summary_for_day.join(names, "employee_id"), rates.select("piece_rate")).select(
        "employee_id",
        "role",
        "employee_name",
        F.when(op, F.col("total_output")).otherwise(_zero(QTY)).alias("total_output"),
        F.when(op, F.col("piece_rate")).alias("piece_rate"),
        F.when(op, F.col("piecework_pay")).otherwise(_zero(AMOUNT)).alias("piecework_pay"),
        F.when(sp, F.col("retail_sales") + F.col("wholesale_sales")).otherwise(_zero(MONEY)).cast(MONEY).alias("total_sales"),
        F.when(sp, F.col("total_commission")).otherwise(_zero(AMOUNT)).alias("total_commission"),
    )


# --------------------------------------------------------------------------- rewards


def post_rewards(rewards: DataFrame, employees: DataFrame) -> DataFrame:
    """Accept rewards of known employees with a valid type and non-negative amount; sign them."""
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    kind = F.col("reward_type")
    ok = (
        F.col("_known").isNotNull()
        & kind.isin("bonus", "penalty")
        & F.col("amount").isNotNull()
        & (F.col("amount") >= 0)
    )
    return (
        rewards.join(known, "employee_id", "left")
        .withColumn("accepted", F.coalesce(ok, F.lit(False)))
        .select(
            "id",
            "accepted",
            F.when(F.col("accepted"), F.when(kind == "bonus", F.col("amount")).otherwise(-F.col("amount")))
            .cast(MONEY)
            .alias("signed_amount"),
        )
    )


def list_rewards(rewards: DataFrame, employees: DataFrame, start: str | None = None, end: str | None = None, employee_id: int | None = None) -> DataFrame:
    """Rewards in a date range with employee names, newest first."""
    df = rewards.where(between_dates(F.col("reward_date"), start, end))
    if employee_id is not None:
        df = df.where(F.col("employee_id") == F.lit(employee_id))
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"))
    joined = df.join(names, "employee_id", "left")
    listed = with_position(joined, [F.col("reward_date").desc(), F.col("created_at").desc(), F.col("id").desc()])
    return listed.select(
        "id", "employee_id", "employee_name", "reward_type", "amount", "reward_date", "reason", "position"
    )


def monthly_reward_totals(rewards: DataFrame) -> DataFrame:
    """Bonus and penalty totals per employee and month of reward_date."""
    amt, kind = F.col("amount"), F.col("reward_type")
    return rewards.groupBy("employee_id", month_of(F.col("reward_date")).alias("month")).agg(
        F.coalesce(F.sum(F.when(kind == "bonus", amt)), _zero(MONEY)).cast(MONEY).alias("total_bonus"),
        F.coalesce(F.sum(F.when(kind == "penalty", amt)), _zero(MONEY)).cast(MONEY).alias("total_penalty"),
    )


# --------------------------------------------------------------------------- settlements


def month_range(first: str, last: str) -> list[str]:
    """Months 'yyyy-MM' from first to last inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_settlement(employees: DataFrame, summary: DataFrame, reward_totals: DataFrame, months: list[str]) -> DataFrame:
    """Gross pay per month for every currently active employee, idle staff included.

    Daily rows and rewards are aggregated per employee and month before they meet the
    employee list, and each employee is expanded to the requested months in place.
    """
    staff = employees.where(F.col("status") == "active").select(
        F.col("id").alias("employee_id"),
        "role",
        F.explode(F.array(*[F.lit(m) for m in months])).alias("settlement_month"),
    )
    per_month = (
        summary.withColumn("settlement_month", month_of(F.col("summary_date")))
        .where(F.col("settlement_month").isin(*months))
        .groupBy("employee_id", "settlement_month")
        .agg(
            F.sum("piecework_pay").alias("_pw"),
            F.sum("total_commission").alias("_cm"),
            F.sum("total_output").alias("_out"),
            F.sum(F.col("retail_sales") + F.col("wholesale_sales")).alias("_sales"),
        )
    )
    rewards = reward_totals.withColumnRenamed("month", "settlement_month")
    joined = staff.join(per_month, ["employee_id", "settlement_month"], "left").join(
        rewards, ["employee_id", "settlement_month"], "left"
    )
    out = joined.select(
        "settlement_month",
        "employee_id",
        "role",
        _zero(AMOUNT).alias("base_salary"),
        F.coalesce("_pw", _zero(AMOUNT)).cast(AMOUNT).alias("piecework_pay"),
        F.coalesce("_cm", _zero(AMOUNT)).cast(AMOUNT).alias("total_commission"),
        F.coalesce("total_bonus", _zero(MONEY)).cast(MONEY).alias("total_bonus"),
        F.coalesce("total_penalty", _zero(MONEY)).cast(MONEY).alias("total_penalty"),
        F.coalesce("_out", _zero(QTY)).cast(QTY).alias("total_output"),
        F.coalesce("_sales", _zero(MONEY)).cast(MONEY).alias("total_sales"),
    )
    gross = (
        F.col("base_salary") + F.col("piecework_pay") + F.col("total_commission")
        + F.col("total_bonus") - F.col("total_penalty")
    )
    return out.withColumn("gross_salary", gross.cast(AMOUNT))


def as_drafts(settlements: DataFrame) -> DataFrame:
    """New settlements: draft, no adjustment, final salary equal to gross."""
    return (
        settlements.withColumn("manual_adjustment", _zero(AMOUNT))
        .withColumn("adjust_reason", F.lit(None).cast("string"))
        .withColumn("final_salary", F.col("gross_salary"))
        .withColumn("status", F.lit("draft"))
    )


def settlement_changes(changes: DataFrame, action: str) -> DataFrame:
    """Settlement changes of one action, addressed by (payload month, target employee)."""
    c = parsed_changes(changes, "settlement", (action,))
    return c.where(F.col("p").isNotNull() & field("month").isNotNull()).select(
        field("month").alias("settlement_month"),
        F.col("target_id").alias("employee_id"),
        "seq",
        "p",
    )


def latest_adjustments(changes: DataFrame, protect_locked: bool = False) -> DataFrame:
    """The last adjust change per settlement key with its parsed fields.

    With ``protect_locked``, adjustments logged after the key's first lock do not count.
    """
    logged = settlement_changes(changes, "adjust")
    if protect_locked:
        keys = ["settlement_month", "employee_id"]
        first_lock = settlement_changes(changes, "lock").groupBy(*keys).agg(F.min("seq").alias("_locked_at"))
        logged = logged.join(first_lock, keys, "left").where(F.col("_locked_at").isNull() | (F.col("seq") < F.col("_locked_at")))
    adj = logged.select(
        "settlement_month",
        "employee_id",
        "seq",
        F.coalesce(field("manual_adjustment").try_cast(AMOUNT), _zero(AMOUNT)).alias("manual_adjustment"),
        F.coalesce(field("adjust_reason"), F.lit("")).alias("adjust_reason"),
        field("final_salary").try_cast(AMOUNT).alias("_final"),
    )
    packed = F.struct("manual_adjustment", "adjust_reason", "_final")
    return adj.groupBy("settlement_month", "employee_id").agg(F.max_by(packed, F.col("seq")).alias("_a")).select(
        "settlement_month", "employee_id", "_a.*"
    )


def locked_keys(changes: DataFrame) -> DataFrame:
    return settlement_changes(changes, "lock").select("settlement_month", "employee_id").distinct()


def adjust_settlements(settlements: DataFrame, changes: DataFrame, protect_locked: bool = False) -> DataFrame:
    """Apply the last adjustment per settlement; final salary defaults to gross + adjustment.

    Returns only the settlements touched by an adjustment. Locked rows are adjusted too,
    unless ``protect_locked`` ends adjustments at the lock.
    """
    adj = latest_adjustments(changes, protect_locked)
    touched = settlements.join(adj, ["settlement_month", "employee_id"])
    final = F.coalesce(F.col("_final"), F.col("gross_salary") + F.col("manual_adjustment")).cast(AMOUNT)
    return touched.select(
        "settlement_month", "employee_id", "manual_adjustment", "adjust_reason", final.alias("final_salary")
    )


def apply_settlement_changes(settlements: DataFrame, changes: DataFrame, protect_locked: bool = False) -> DataFrame:
    """Apply logged adjustments and locks to settlements; nothing unlocks.

    Adjustments apply to locked rows too, so the order of locks and adjustments does
    not matter: the last adjustment per key and the presence of any lock decide. With
    ``protect_locked``, only adjustments logged before the lock count.
    """
    keys = ["settlement_month", "employee_id"]
    adj = latest_adjustments(changes, protect_locked).select(
        *keys,
        F.col("manual_adjustment").alias("_adj_manual"),
        F.col("adjust_reason").alias("_adj_reason"),
        F.col("_final").alias("_adj_final"),
        F.lit(True).alias("_adj_hit"),
    )
    locks = locked_keys(changes).withColumn("_lock", F.lit(True))
    joined = settlements.join(adj, keys, "left").join(locks, keys, "left")
    hit = F.coalesce(F.col("_adj_hit"), F.lit(False))
    replaced = {
        "manual_adjustment": F.when(hit, F.col("_adj_manual")).otherwise(F.col("manual_adjustment")),
        "adjust_reason": F.when(hit, F.col("_adj_reason")).otherwise(F.col("adjust_reason")),
        "final_salary": F.when(
            hit, F.coalesce(F.col("_adj_final"), F.col("gross_salary") + F.col("_adj_manual"))
        )
        .otherwise(F.col("final_salary"))
        .cast(AMOUNT),
        "status": F.when(F.col("_lock"), F.lit("locked")).otherwise(F.col("status")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in settlements.columns])


def merge_settlements(stored: DataFrame, computed: DataFrame, protect_locked: bool = False) -> DataFrame:
    """Upsert computed settlements into stored ones on (month, employee).

    A stored key takes the fresh measures and gross salary but keeps role, manual
    adjustment, reason, final salary and status, even when locked. A new key enters
    as a draft with final salary equal to gross. Stored keys not recomputed stay. With
    ``protect_locked``, locked rows keep their measures too.
    """
    keys = ["settlement_month", "employee_id"]
    measures = ["piecework_pay", "total_commission", "total_bonus", "total_penalty", "total_output", "total_sales", "gross_salary"]
    kept_fields = ["role", "base_salary", "manual_adjustment", "adjust_reason", "final_salary", "status"]
    fresh = computed.select(*keys, *measures)
    if protect_locked:
        fresh = fresh.join(stored.where(F.col("status") == "locked").select(*keys), keys, "left_anti")
    refreshed = stored.select(*keys, *kept_fields).join(fresh, keys)
    untouched = stored.join(fresh.select(*keys), keys, "left_anti")
    new = as_drafts(computed.join(stored.select(*keys), keys, "left_anti"))
    cols = stored.columns
    return untouched.select(*cols).unionByName(refreshed.select(*cols)).unionByName(new.select(*cols))


def lock_settlements(settlements: DataFrame, changes: DataFrame) -> DataFrame:
    """Lock settlements named by lock changes; repeats are harmless and nothing unlocks."""
    locks = locked_keys(changes).withColumn("_lock", F.lit(True))
    keys = ["settlement_month", "employee_id"]
    return settlements.join(locks, keys, "left").select(
        *keys, F.when(F.col("_lock"), F.lit("locked")).otherwise(F.col("status")).alias("status")
    )


def list_settlements(settlements: DataFrame, employees: DataFrame, month: str | None = None, status: str | None = None) -> DataFrame:
    """Settlements with the employee's name and current role beside the recorded role."""
    df = settlements
    if month is not None:
        df = df.where(F.col("settlement_month") == month)
    if status is not None:
        df = df.where(F.col("status") == status)
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), F.col("role").alias("_current_role"))
    return df.join(names, "employee_id", "left").select(
        "settlement_month",
        "employee_id",
        "employee_name",
        F.col("_current_role").alias("role"),
        F.col("role").alias("recorded_role"),
        "gross_salary",
        "manual_adjustment",
        "final_salary",
        "status",
    )


def payroll_totals(settlements: DataFrame, month: str) -> DataFrame:
    """Headcount and pay sums per recorded role plus an overall row (role NULL), always present."""
    df = settlements.where(F.col("settlement_month") == month)
    sums = [
        ("base_salary", AMOUNT), ("piecework_pay", AMOUNT), ("total_commission", AMOUNT),
        ("total_bonus", MONEY), ("total_penalty", MONEY), ("final_salary", AMOUNT),
    ]
    measures = [F.count(F.lit(1)).alias("headcount")] + [
        F.coalesce(F.sum(c), _zero(t)).cast(t).alias(c) for c, t in sums
    ]
    per_role = df.groupBy("role").agg(*measures)
    overall = df.agg(*measures).select(F.lit(None).cast("string").alias("role"), "*")
    return per_role.unionByName(overall)
