"""Plain SQL (DuckDB dialect) stating what is returned by :mod:`ledgerwise.plans.central`."""

from ledgerwise.plans.daily_sql import _BASE, BOOTSTRAP, backfill_ctes

_DAYS = """,
midnights AS (
    SELECT CAST(d AS DATE) AS business_date, CAST(d AS TIMESTAMP) AS midnight
    FROM (SELECT unnest(generate_series(DATE '2026-03-10', DATE '2026-04-01', INTERVAL 1 DAY)) AS d)
),
balances AS (
    SELECT business_date, member_id, min(value) AS balance FROM (
        SELECT d.business_date, l.member_id,
               CASE WHEN l.posted_at < d.midnight THEN l.balance_after ELSE l.balance_before END AS value,
               rank() OVER (PARTITION BY d.business_date, l.member_id
                            ORDER BY abs(epoch_us(l.posted_at) - epoch_us(d.midnight))) AS place
        FROM ledger_once l, midnights d)
    WHERE place = 1 GROUP BY business_date, member_id
),
kinds AS (
    SELECT CAST(l.posted_at AS DATE) AS business_date, l.member_id, l.amount,
           CASE WHEN lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit') AND l.amount > 0
                    THEN 'deposit'
                WHEN lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment') AND l.amount < 0 THEN 'withdrawal'
                WHEN lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest') THEN 'bonus'
                WHEN t.entry_id IS NOT NULL THEN 'to_local' ELSE 'other' END AS kind
    FROM ledger_once l LEFT JOIN transfers t USING (entry_id)
),
flows AS (
    SELECT business_date, member_id,
           coalesce(sum(amount) FILTER (kind = 'deposit'), 0) AS deposit,
           coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0) AS withdrawal,
           coalesce(sum(amount) FILTER (kind = 'bonus'), 0) AS bonus,
           coalesce(-sum(amount) FILTER (kind = 'to_local'), 0) AS to_local,
           coalesce(sum(amount) FILTER (kind = 'other'), 0) AS other
    FROM kinds GROUP BY business_date, member_id
)
"""

CENTRAL_WALLET_BACKFILL_SQL = "WITH " + _BASE + _DAYS + """
SELECT o.business_date, o.member_id, o.balance AS opening,
       CAST(coalesce(deposit, 0) AS DECIMAL(18, 2)) AS deposit, CAST(coalesce(withdrawal, 0) AS DECIMAL(18, 2)) AS withdrawal,
       CAST(coalesce(bonus, 0) AS DECIMAL(18, 2)) AS bonus, CAST(coalesce(to_local, 0) AS DECIMAL(18, 2)) AS to_local,
       CAST(coalesce(other, 0) AS DECIMAL(18, 2)) AS other, c.balance AS closing,
       CAST(c.balance - o.balance - coalesce(deposit + withdrawal + bonus + other - to_local, 0) AS DECIMAL(18, 2)) AS gap
FROM balances o
JOIN balances c ON c.member_id = o.member_id AND c.business_date = o.business_date + 1
LEFT JOIN flows f ON f.member_id = o.member_id AND f.business_date = o.business_date
"""

DISCREPANCY_WATCHLIST_SQL = "WITH " + _BASE + "," + BOOTSTRAP + "," + backfill_ctes("2026-03-31") + _DAYS + """,
positive AS (SELECT business_date, member_id, sum(opening) AS local_total FROM filled WHERE opening > 0 GROUP BY ALL),
won AS (SELECT business_date, member_id, sum(house_revenue) AS house_win FROM daily_summary GROUP BY ALL),
lined AS (
    SELECT business_date, member_id, coalesce(local_total, 0) AS local_total, coalesce(balance, 0) AS central_opening,
           coalesce(deposit, 0) + coalesce(withdrawal, 0) - coalesce(house_win, 0) AS discrepancy
    FROM flows FULL JOIN positive USING (business_date, member_id) FULL JOIN won USING (business_date, member_id)
         FULL JOIN balances USING (business_date, member_id)
    WHERE business_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31'
),
listed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY discrepancy, member_id) AS place FROM lined)
    WHERE place <= 100
)
SELECT l.member_id, any_value(m.member_name) AS member_name, count(*) AS days_listed,
       min(business_date) AS first_day, max(business_date) AS last_day,
       CAST(sum(discrepancy) AS DECIMAL(18, 2)) AS total_discrepancy, CAST(min(discrepancy) AS DECIMAL(18, 2)) AS worst_discrepancy,
       CAST(arg_max(local_total, business_date) AS DECIMAL(18, 2)) AS local_total,
       CAST(arg_max(central_opening, business_date) AS DECIMAL(18, 2)) AS central_opening
FROM listed l LEFT JOIN members m USING (member_id) GROUP BY l.member_id
"""
