"""Payroll jobs: pay rates, rewards, daily pay and monthly settlements."""

from __future__ import annotations

import calendar
import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import payroll
from roastline.sources.tables import ShopTables
from roastline.sources.writers import is_committed, merge_table, read_written, replace_partitions, write_table

MONTH_START, MONTH_END = "2025-12-01", "2025-12-31"
#: Months the month-end close covers, and the month the settlement listings show.
FIRST_MONTH, LAST_MONTH = "2024-01", "2025-12"
LISTED_MONTH = "2025-11"


def _rates(t: ShopTables) -> DataFrame:
    return payroll.resolve_pay_rates(t.salary_config)


def list_pay_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.list_pay_config(ShopTables(spark, tables_dir).salary_config)


LIST_PAY_CONFIG_SQL = """
SELECT id, role, config_type, config_value, description, is_active,
       CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position
FROM salary_config
"""


def upsert_pay_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return payroll.upsert_pay_config(t.salary_config, t.admin_changes)


def resolve_pay_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rates(ShopTables(spark, tables_dir))


_RATE_SQL = """coalesce((SELECT CASE WHEN regexp_full_match(trim(config_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                          THEN CAST(trim(config_value) AS DECIMAL(12, 6)) END
           FROM salary_config WHERE role = '{role}' AND config_type = '{ctype}' AND is_active
           ORDER BY id LIMIT 1), {fallback})"""

RESOLVE_PAY_RATES_SQL = "SELECT " + ", ".join(
    [
        _RATE_SQL.format(role="operator", ctype="piece_rate", fallback="0.5") + " AS piece_rate",
        _RATE_SQL.format(role="salesperson", ctype="retail_commission", fallback="0.02")
        + " AS retail_commission_rate",
        _RATE_SQL.format(role="salesperson", ctype="wholesale_commission", fallback="0.01")
        + " AS wholesale_commission_rate",
    ]
)


def post_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return payroll.post_rewards(t.salary_rewards, t.employees)


POST_REWARDS_SQL = """
SELECT r.id,
       coalesce(e.id IS NOT NULL AND r.reward_type IN ('bonus', 'penalty') AND r.amount >= 0, false) AS accepted,
       CASE WHEN e.id IS NOT NULL AND r.reward_type IN ('bonus', 'penalty') AND r.amount >= 0
            THEN CASE WHEN r.reward_type = 'bonus' THEN r.amount ELSE -r.amount END END AS signed_amount
FROM salary_rewards r LEFT JOIN employees e ON e.id = r.employee_id
"""


def list_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 rewards, newest first."""
    t = ShopTables(spark, tables_dir)
    return payroll.list_rewards(t.salary_rewards, t.employees, MONTH_START, MONTH_END)


LIST_REWARDS_SQL = """
SELECT r.id, r.employee_id, e.name AS employee_name, r.reward_type, r.amount, r.reward_date, r.reason,
       CAST(row_number() OVER (ORDER BY r.reward_date DESC, r.created_at DESC, r.id DESC) AS INTEGER) AS position
FROM salary_rewards r LEFT JOIN employees e ON e.id = r.employee_id
WHERE r.reward_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""


def monthly_reward_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.monthly_reward_totals(ShopTables(spark, tables_dir).salary_rewards)


MONTHLY_REWARD_TOTALS_SQL = """
SELECT employee_id, strftime(reward_date, '%Y-%m') AS month,
       coalesce(sum(amount) FILTER (WHERE reward_type = 'bonus'), 0) AS total_bonus,
       coalesce(sum(amount) FILTER (WHERE reward_type = 'penalty'), 0) AS total_penalty
FROM salary_rewards GROUP BY ALL
"""


def daily_piecework(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 piecework per operator and day."""
    t = ShopTables(spark, tables_dir)
    return payroll.daily_piecework(t.between("roasting_batches", "roast_date", MONTH_START, MONTH_END), _rates(t), MONTH_START, MONTH_END)


def daily_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 commission per salesperson and day."""
    t = ShopTables(spark, tables_dir)
    return payroll.daily_commission(t.shop_orders, _rates(t), MONTH_START, MONTH_END)


def close_daily_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pay summary for every business date with batches or orders."""
    t = ShopTables(spark, tables_dir)
    return payroll.daily_pay(t.roasting_batches, t.shop_orders, _rates(t))


def back_pay_for_late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay that is still owed for batches and orders entered after their month was settled."""
    t = ShopTables(spark, tables_dir)
    return payroll.back_pay(t.roasting_batches, t.shop_orders, _rates(t))


def publish_late_entry_pay(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Replace the dates of late entries in the daily pay summary at ``out_dir``; a second run changes nothing."""
    t = ShopTables(spark, tables_dir)
    late = payroll.late_entries(t.roasting_batches, "roast_date").select(F.col("roast_date").alias("day"))
    late = late.unionByName(payroll.late_entries(t.shop_orders, "order_date").select(F.col("order_date").alias("day"))).distinct()
    days = sorted(r["day"] for r in late.collect())
    of = lambda df, column: df.where(F.col(column).isin(days))
    replace_partitions(payroll.daily_pay(of(t.roasting_batches, "roast_date"), of(t.shop_orders, "order_date"), _rates(t)), out_dir, "summary_date", days)


def refresh_daily_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt summary rows for December 2025."""
    t = ShopTables(spark, tables_dir)
    return payroll.daily_pay(t.between("roasting_batches", "roast_date", MONTH_START, MONTH_END), t.shop_orders, _rates(t), MONTH_START, MONTH_END)


def list_daily_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2025 daily pay rows with current names and roles, newest first."""
    t = ShopTables(spark, tables_dir)
    summary = payroll.daily_pay(t.between("roasting_batches", "roast_date", MONTH_START, MONTH_END), t.shop_orders, _rates(t), MONTH_START, MONTH_END)
    return payroll.list_daily_pay(summary, t.employees, MONTH_START, MONTH_END)


def daily_pay_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsaved pay of the latest sales day per named employee and role."""
    t = ShopTables(spark, tables_dir)
    latest = t.shop_orders.agg(F.max("order_date").alias("_day"))
    orders = t.shop_orders.join(F.broadcast(latest), F.col("order_date") == F.col("_day"), "left_semi")
    batches = t.roasting_batches.join(F.broadcast(latest), F.col("roast_date") == F.col("_day"), "left_semi")
    rates = _rates(t)
    return payroll.daily_pay_preview(payroll.daily_pay(batches, orders, rates), t.employees, rates)


def _months() -> list[str]:
    return payroll.month_range(FIRST_MONTH, LAST_MONTH)


def settlements_of(t: ShopTables, rewards: DataFrame | None = None, months: list[str] | None = None) -> DataFrame:
    """Computed settlements of the months (all by default), before adjustments and locks."""
    months = months or _months()
    start, end = f"{months[0]}-01", f"{months[-1]}-{calendar.monthrange(*map(int, months[-1].split('-')))[1]}"
    batches, orders = t.between("roasting_batches", "roast_date", start, end), t.between("shop_orders", "order_date", start, end)
    totals = payroll.monthly_reward_totals(t.between("salary_rewards", "reward_date", start, end) if rewards is None else rewards)
    return payroll.monthly_settlement(t.employees, payroll.daily_pay(batches, orders, _rates(t)), totals, months)


def _closed_settlements(t: ShopTables, rewards: DataFrame | None = None, months: list[str] | None = None) -> DataFrame:
    drafts = payroll.as_drafts(settlements_of(t, rewards, months))
    return payroll.apply_settlement_changes(drafts, t.admin_changes)


def monthly_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements_of(ShopTables(spark, tables_dir))


def close_month_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    closed = _closed_settlements(ShopTables(spark, tables_dir))
    return closed.select(
        "settlement_month", "employee_id", "gross_salary", "manual_adjustment", "adjust_reason", "final_salary", "status"
    )


def merge_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh settlements merged into ones stored before rewards were posted and December closed."""
    t = ShopTables(spark, tables_dir)
    stored = _closed_settlements(
        t, rewards=t.salary_rewards.where(F.lit(False)), months=payroll.month_range(FIRST_MONTH, "2025-11")
    )
    merged = payroll.merge_settlements(stored, settlements_of(t))
    return merged.select("settlement_month", "employee_id", "gross_salary", "manual_adjustment", "final_salary", "status")


def adjust_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return payroll.adjust_settlements(settlements_of(t), t.admin_changes)


def lock_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    drafts = payroll.as_drafts(settlements_of(t))
    return payroll.lock_settlements(drafts, t.admin_changes)


def list_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """November 2025 settlements with current names and roles."""
    t = ShopTables(spark, tables_dir)
    return payroll.list_settlements(_closed_settlements(t, months=[LISTED_MONTH]), t.employees, month=LISTED_MONTH)


def payroll_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """November 2025 totals per recorded role and overall."""
    return payroll.payroll_totals(_closed_settlements(ShopTables(spark, tables_dir), months=[LISTED_MONTH]), LISTED_MONTH)


def publish_daily_pay_refresh(
    spark: SparkSession, tables_dir: str, stored_dir: str | None, out_dir: str, start: str = MONTH_START, end: str = MONTH_END
) -> None:
    """Rebuild every date of an inclusive range in the daily pay summary at ``out_dir``.

    If the summary is stored there already, only the dates of the range are written; else
    the table starts with the rows of ``stored_dir``, if given, outside the range. Dates
    that now have no rows lose their stored rows too; rerunning with the same inputs gives
    the same table.
    """
    t = ShopTables(spark, tables_dir)
    fresh = payroll.daily_pay(t.between("roasting_batches", "roast_date", start, end), t.between("shop_orders", "order_date", start, end), _rates(t), start, end)
    if stored_dir == out_dir and is_committed(spark, out_dir):
        first, last = date.fromisoformat(start), date.fromisoformat(end)
        days = (first + timedelta(days=n) for n in range((last - first).days + 1))
        replace_partitions(fresh, out_dir, "summary_date", days)
        return
    stored = read_written(spark, stored_dir) if stored_dir else fresh.limit(0)
    write_table(payroll.replace_dates(stored, fresh, start, end), out_dir)


def publish_rewards(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write accepted rewards to ``posted`` and rejected ones to ``quarantine`` under ``out_dir``, with all their columns."""
    t = ShopTables(spark, tables_dir)
    decided = payroll.post_rewards(t.salary_rewards, t.employees)
    for folder, rows in (("posted", decided.where("accepted")), ("quarantine", decided.where("NOT accepted"))):
        write_table(t.salary_rewards.join(rows.select("id"), "id", "left_semi"), os.path.join(out_dir, folder))


def publish_settlements(spark: SparkSession, tables_dir: str, stored_dir: str | None, out_dir: str) -> None:
    """Write the monthly settlements, merged into stored ones if there are any, with logged adjustments and locks.

    The table has every column that the next run needs as its stored one; rerunning
    with the same inputs writes the same table. With one folder as both, runs at the same
    time merge one after the other and lose nothing.
    """
    t = ShopTables(spark, tables_dir)
    fresh = settlements_of(t)

    def merged(stored: DataFrame | None) -> DataFrame:
        drafts = payroll.as_drafts(fresh) if stored is None else payroll.merge_settlements(stored, fresh)
        return payroll.apply_settlement_changes(drafts, t.admin_changes)

    if stored_dir == out_dir:
        merge_table(spark, out_dir, merged)
    else:
        write_table(merged(read_written(spark, stored_dir) if stored_dir else None), out_dir)


_RATES_CTE = "rates AS (" + RESOLVE_PAY_RATES_SQL + ")"

_PIECEWORK_SQL = """
SELECT b.roast_date, b.operator_id, sum(b.product_output) AS total_output,
       CAST(sum(b.product_output) * (SELECT piece_rate FROM rates) AS DECIMAL(24, 6)) AS piecework_pay
FROM (SELECT DISTINCT * FROM roasting_batches) b {where} GROUP BY ALL
"""

_COMMISSION_SQL = """
SELECT order_date, salesperson_id, retail_sales, wholesale_sales,
       CAST(retail_sales * (SELECT retail_commission_rate FROM rates) AS DECIMAL(24, 6)) AS retail_commission,
       CAST(wholesale_sales * (SELECT wholesale_commission_rate FROM rates) AS DECIMAL(24, 6)) AS wholesale_commission,
       CAST(retail_sales * (SELECT retail_commission_rate FROM rates)
            + wholesale_sales * (SELECT wholesale_commission_rate FROM rates) AS DECIMAL(24, 6)) AS total_commission
FROM (SELECT order_date, salesperson_id,
             coalesce(sum(total_amount) FILTER (WHERE order_type = 'retail'), 0) AS retail_sales,
             coalesce(sum(total_amount) FILTER (WHERE order_type = 'wholesale'), 0) AS wholesale_sales
      FROM shop_orders {where} GROUP BY ALL)
"""

_DECEMBER = "WHERE {col} BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"

DAILY_PIECEWORK_SQL = "WITH " + _RATES_CTE + _PIECEWORK_SQL.format(where=_DECEMBER.format(col="roast_date"))
DAILY_COMMISSION_SQL = "WITH " + _RATES_CTE + _COMMISSION_SQL.format(where=_DECEMBER.format(col="order_date"))


def _daily_pay_ctes(where_batches: str, where_orders: str) -> str:
    """CTEs rates, p, c and pay: the daily pay summary as plain SQL."""
    return (
        _RATES_CTE
        + ", p AS (" + _PIECEWORK_SQL.format(where=where_batches) + ")"
        + ", c AS (" + _COMMISSION_SQL.format(where=where_orders) + ")"
        + """, pay AS (
SELECT roast_date AS summary_date, operator_id AS employee_id, 'operator' AS role, total_output, piecework_pay,
       0 AS retail_sales, 0 AS wholesale_sales, 0 AS retail_commission, 0 AS wholesale_commission,
       0 AS total_commission
FROM p
UNION ALL
SELECT order_date, salesperson_id, 'salesperson', 0, 0, retail_sales, wholesale_sales, retail_commission,
       wholesale_commission, total_commission
FROM c)
"""
    )


BACK_PAY_FOR_LATE_ENTRIES_SQL = "WITH " + _RATES_CTE + """,
late AS (
  SELECT strftime(roast_date, '%Y-%m') AS settlement_month, operator_id AS employee_id, product_output AS output, 0 AS sales,
         product_output * (SELECT piece_rate FROM rates) AS pay
  FROM (SELECT DISTINCT * FROM roasting_batches) WHERE CAST(created_at AS DATE) > last_day(roast_date)
  UNION ALL
  SELECT strftime(order_date, '%Y-%m'), salesperson_id, 0, total_amount,
         CASE order_type WHEN 'retail' THEN total_amount * (SELECT retail_commission_rate FROM rates)
                         WHEN 'wholesale' THEN total_amount * (SELECT wholesale_commission_rate FROM rates) ELSE 0 END
  FROM shop_orders WHERE CAST(created_at AS DATE) > last_day(order_date))
SELECT settlement_month, employee_id, sum(output) AS late_output, sum(sales) AS late_sales, sum(pay) AS back_pay
FROM late GROUP BY ALL
"""

CLOSE_DAILY_PAY_SQL = "WITH " + _daily_pay_ctes("", "") + "SELECT * FROM pay"
REFRESH_DAILY_PAY_SQL = (
    "WITH " + _daily_pay_ctes(_DECEMBER.format(col="roast_date"), _DECEMBER.format(col="order_date")) + "SELECT * FROM pay"
)

LIST_DAILY_PAY_SQL = "WITH " + _daily_pay_ctes(_DECEMBER.format(col="roast_date"), _DECEMBER.format(col="order_date")) + """
SELECT p.summary_date, p.employee_id, p.role AS recorded_role, e.name AS employee_name, e.role, p.total_output,
       p.piecework_pay, p.retail_sales, p.wholesale_sales, p.total_commission,
       CAST(row_number() OVER (ORDER BY p.summary_date DESC, p.employee_id DESC, p.role ASC) AS INTEGER) AS position
FROM pay p LEFT JOIN employees e ON e.id = p.employee_id
"""

DAILY_PAY_PREVIEW_SQL = "WITH " + _daily_pay_ctes("", "") + """
SELECT p.employee_id, p.role, e.name AS employee_name,
       CASE WHEN p.role = 'operator' THEN p.total_output ELSE 0 END AS total_output,
       CASE WHEN p.role = 'operator' THEN (SELECT piece_rate FROM rates) END AS piece_rate,
       CASE WHEN p.role = 'operator' THEN p.piecework_pay ELSE 0 END AS piecework_pay,
       CASE WHEN p.role = 'salesperson' THEN p.retail_sales + p.wholesale_sales ELSE 0 END AS total_sales,
       CASE WHEN p.role = 'salesperson' THEN p.total_commission ELSE 0 END AS total_commission
FROM pay p JOIN employees e ON e.id = p.employee_id
WHERE p.summary_date = (SELECT max(order_date) FROM shop_orders)
"""

_SETTLEMENT_CTES = _daily_pay_ctes("", "") + """,
months AS (SELECT strftime(CAST(d AS DATE), '%Y-%m') AS settlement_month
           FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d)),
staff AS (SELECT id AS employee_id, role FROM employees WHERE status = 'active'),
pm AS (SELECT employee_id, strftime(summary_date, '%Y-%m') AS settlement_month, sum(piecework_pay) AS pw,
              sum(total_commission) AS cm, sum(total_output) AS outp, sum(retail_sales + wholesale_sales) AS sales
       FROM pay GROUP BY ALL),
rw AS (SELECT employee_id, strftime(reward_date, '%Y-%m') AS settlement_month,
              coalesce(sum(amount) FILTER (WHERE reward_type = 'bonus'), 0) AS bonus,
              coalesce(sum(amount) FILTER (WHERE reward_type = 'penalty'), 0) AS penalty
       FROM salary_rewards GROUP BY ALL),
ms AS (
  SELECT m.settlement_month, s.employee_id, s.role, 0 AS base_salary, coalesce(pw, 0) AS piecework_pay,
         coalesce(cm, 0) AS total_commission, coalesce(bonus, 0) AS total_bonus, coalesce(penalty, 0) AS total_penalty,
         coalesce(outp, 0) AS total_output, coalesce(sales, 0) AS total_sales,
         coalesce(pw, 0) + coalesce(cm, 0) + coalesce(bonus, 0) - coalesce(penalty, 0) AS gross_salary
  FROM staff s CROSS JOIN months m
  LEFT JOIN pm ON pm.employee_id = s.employee_id AND pm.settlement_month = m.settlement_month
  LEFT JOIN rw ON rw.employee_id = s.employee_id AND rw.settlement_month = m.settlement_month),
chg AS (
  SELECT seq, action, target_id AS employee_id, json_extract_string(payload, '$.month') AS settlement_month, payload
  FROM admin_changes
  WHERE entity = 'settlement' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
adj AS (
  SELECT settlement_month, employee_id,
         arg_max(coalesce(TRY_CAST(json_extract_string(payload, '$.manual_adjustment') AS DECIMAL(24, 6)), 0), seq) AS a_m,
         arg_max(coalesce(json_extract_string(payload, '$.adjust_reason'), ''), seq) AS a_r,
         arg_max(coalesce(json_extract_string(payload, '$.final_salary'), ''), seq) AS a_f
  FROM chg WHERE action = 'adjust' AND settlement_month IS NOT NULL GROUP BY ALL),
lk AS (SELECT DISTINCT settlement_month, employee_id FROM chg WHERE action = 'lock' AND settlement_month IS NOT NULL),
closed AS (
  SELECT ms.*,
         CASE WHEN adj.employee_id IS NOT NULL THEN adj.a_m ELSE 0 END AS manual_adjustment,
         CASE WHEN adj.employee_id IS NOT NULL THEN adj.a_r END AS adjust_reason,
         CASE WHEN adj.employee_id IS NOT NULL
              THEN coalesce(TRY_CAST(nullif(adj.a_f, '') AS DECIMAL(24, 6)), ms.gross_salary + adj.a_m)
              ELSE ms.gross_salary END AS final_salary,
         CASE WHEN lk.employee_id IS NOT NULL THEN 'locked' ELSE 'draft' END AS status
  FROM ms LEFT JOIN adj ON adj.settlement_month = ms.settlement_month AND adj.employee_id = ms.employee_id
  LEFT JOIN lk ON lk.settlement_month = ms.settlement_month AND lk.employee_id = ms.employee_id)
"""

MONTHLY_SETTLEMENT_SQL = "WITH " + _SETTLEMENT_CTES + "SELECT * FROM ms"

CLOSE_MONTH_SETTLEMENTS_SQL = "WITH " + _SETTLEMENT_CTES + """
SELECT settlement_month, employee_id, gross_salary, manual_adjustment, adjust_reason, final_salary, status FROM closed
"""

ADJUST_SETTLEMENTS_SQL = "WITH " + _SETTLEMENT_CTES + """
SELECT settlement_month, employee_id, manual_adjustment, adjust_reason, final_salary
FROM closed WHERE (settlement_month, employee_id) IN (SELECT (settlement_month, employee_id) FROM adj)
"""

LOCK_SETTLEMENTS_SQL = "WITH " + _SETTLEMENT_CTES + "SELECT settlement_month, employee_id, status FROM closed"

LIST_SETTLEMENTS_SQL = "WITH " + _SETTLEMENT_CTES + """
SELECT c.settlement_month, c.employee_id, e.name AS employee_name, e.role, c.role AS recorded_role, c.gross_salary,
       c.manual_adjustment, c.final_salary, c.status
FROM closed c LEFT JOIN employees e ON e.id = c.employee_id WHERE c.settlement_month = '2025-11'
"""

PAYROLL_TOTALS_SQL = "WITH " + _SETTLEMENT_CTES + """,
nov AS (SELECT * FROM closed WHERE settlement_month = '2025-11')
SELECT role, count(*) AS headcount, sum(base_salary) AS base_salary, sum(piecework_pay) AS piecework_pay,
       sum(total_commission) AS total_commission, sum(total_bonus) AS total_bonus,
       sum(total_penalty) AS total_penalty, sum(final_salary) AS final_salary
FROM nov GROUP BY role
UNION ALL
SELECT NULL, count(*), coalesce(sum(base_salary), 0), coalesce(sum(piecework_pay), 0),
       coalesce(sum(total_commission), 0), coalesce(sum(total_bonus), 0), coalesce(sum(total_penalty), 0),
       coalesce(sum(final_salary), 0)
FROM nov
"""


UPSERT_PAY_CONFIG_SQL = """
WITH chg AS (
  SELECT seq, action, target_id,
         json_extract_string(payload, '$.role') AS role, json_extract_string(payload, '$.config_type') AS config_type,
         json_extract_string(payload, '$.config_value') AS config_value,
         json_extract_string(payload, '$.description') AS description,
         json_extract_string(payload, '$.is_active') AS is_active
  FROM admin_changes
  WHERE entity = 'pay_rate' AND action IN ('insert', 'update')
    AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
valid AS (
  SELECT * FROM chg
  WHERE coalesce(regexp_full_match(trim(config_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)
    AND (action <> 'insert' OR (role IS NOT NULL AND config_type IS NOT NULL))),
fi AS (SELECT target_id, min(seq) AS first_insert FROM valid WHERE action = 'insert' GROUP BY target_id),
eff AS (SELECT v.* FROM valid v LEFT JOIN fi ON fi.target_id = v.target_id
        WHERE v.action = 'insert' OR v.target_id IN (SELECT id FROM salary_config) OR v.seq > fi.first_insert),
last AS (SELECT target_id AS id,
                arg_max({'config_value': config_value, 'description': description,
                         'is_active': CASE WHEN action = 'insert' THEN true ELSE coalesce(is_active = 'true', false) END},
                        seq) AS w
         FROM eff GROUP BY target_id),
ins AS (SELECT target_id AS id, arg_max({'role': role, 'config_type': config_type}, seq) AS k
        FROM eff WHERE action = 'insert' GROUP BY target_id),
base AS (SELECT id, role, config_type FROM salary_config WHERE id NOT IN (SELECT id FROM ins)
         UNION ALL SELECT id, k.role, k.config_type FROM ins)
SELECT id, role, config_type, config_value, description, is_active FROM salary_config
WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT l.id, b.role, b.config_type, l.w.config_value, l.w.description, l.w.is_active
FROM last l JOIN base b ON b.id = l.id
"""
