"""Plain SQL (DuckDB dialect) stating what is returned by the reconciliation of the shipped tables.

Each constant states, as a plain query over the input tables registered as
views under their own names, what one job of :mod:`ledgerwise.plans.daily`
returns for the same dates and rules.  The tests compare the Spark jobs with
them.  They are written for clarity, not speed: row numbering instead of
aggregation tricks, and explicit joins for every rule.
"""

# Catalog, game types and the poll extract, shared by the queries below.
_BASE = """
catalog AS (
    SELECT product_id, name,
           CASE k WHEN 'casino99' THEN 'grandhall' WHEN 'luckykeno8' THEN 'keno8' ELSE k END AS wallet_key
    FROM (SELECT product_id, name,
                 CASE WHEN name = 'QZ' THEN name ELSE lower(name) END AS k
          FROM products WHERE product_id NOT IN (4, 8, 10, 15, 21))
),
games AS (
    SELECT DISTINCT game_type, wallet_key FROM game_map
    UNION ALL
    SELECT name AS game_type, wallet_key FROM catalog
    WHERE wallet_key NOT IN (SELECT wallet_key FROM game_map)
      AND name NOT IN (SELECT game_type FROM game_map)
),
game_product AS (
    SELECT g.game_type, CASE WHEN c.product_id = 12 THEN 11 ELSE c.product_id END AS product_id
    FROM games g LEFT JOIN catalog c USING (wallet_key)
),
in_range AS (
    SELECT * FROM wallet_polls
    WHERE polled_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-06 23:59:59'
),
one_per_poll AS (
    SELECT poll_id, member_id, product_id, polled_at, updated_at, balance FROM (
        SELECT *, row_number() OVER (
            PARTITION BY poll_id ORDER BY updated_at ASC NULLS LAST, balance ASC) AS rn
        FROM in_range)
    WHERE rn = 1
),
corr AS (
    SELECT member_id, product_id, correction_id, mode, amount,
           max(CASE WHEN mode = 'set' THEN correction_id END)
               OVER (PARTITION BY member_id, product_id) AS last_set
    FROM corrections WHERE mode IN ('set', 'add')
),
effect AS (
    SELECT member_id, product_id, max(last_set) AS last_set,
           max(CASE WHEN correction_id = last_set THEN amount END) AS set_amount,
           sum(CASE WHEN mode = 'add' AND (last_set IS NULL OR correction_id > last_set)
                    THEN amount END) AS adds,
           count(*) AS applied
    FROM corr GROUP BY member_id, product_id
),
corrected AS (
    SELECT p.poll_id, p.member_id, p.product_id, p.polled_at, p.updated_at,
           CAST(CASE WHEN e.last_set IS NOT NULL THEN e.set_amount + coalesce(e.adds, 0)
                     ELSE p.balance + coalesce(e.adds, 0) END AS DECIMAL(18, 2)) AS balance,
           CAST(coalesce(e.applied, 0) AS INTEGER) AS corrections_applied
    FROM one_per_poll p LEFT JOIN effect e USING (member_id, product_id)
),
clean AS (
    SELECT poll_id, member_id, product_id, polled_at, updated_at, balance FROM (
        SELECT *, row_number() OVER (
            PARTITION BY member_id, product_id ORDER BY polled_at, poll_id) AS rn
        FROM corrected)
    WHERE rn = 1
),
ledger_once AS (SELECT DISTINCT * FROM ledger),
bets_once AS (SELECT DISTINCT * FROM bets),
transfers AS (
    SELECT t.entry_id, t.member_id, t.posted_at, t.direction, t.wallet_key, c.product_id, t.amount
    FROM (
        SELECT entry_id, member_id, posted_at, amount,
               CASE WHEN starts_with(entry_type, 'main to ') AND length(entry_type) > 8 THEN 'in'
                    WHEN ends_with(entry_type, ' to main') AND length(entry_type) > 8 THEN 'out'
               END AS direction,
               CASE WHEN starts_with(entry_type, 'main to ') AND length(entry_type) > 8
                        THEN substr(entry_type, 9)
                    WHEN ends_with(entry_type, ' to main') AND length(entry_type) > 8
                        THEN substr(entry_type, 1, length(entry_type) - 8)
               END AS wallet_key
        FROM ledger_once) t
    LEFT JOIN catalog c USING (wallet_key)
    WHERE t.direction IS NOT NULL
),
wallet_moves AS (
    SELECT entry_id, member_id, posted_at, direction, amount,
           CASE WHEN product_id = 12 THEN 11 ELSE product_id END AS product_id
    FROM transfers WHERE product_id IS NOT NULL
)
"""

POLL_EXTRACT_SQL = "WITH " + _BASE + "SELECT * FROM clean"

BALANCE_CORRECTIONS_SQL = (
    "WITH " + _BASE.replace("FROM in_range)", "FROM wallet_polls)")
    + "SELECT poll_id, member_id, product_id, balance, corrections_applied FROM corrected"
)


def bootstrap_ctes(cutoff: str, business_date: str, p: str = "") -> str:
    """CTEs of a bootstrap to the midnight ``cutoff``; names carry the prefix ``p``.

    ``{p}wallets`` are the bootstrap wallets and ``{p}snapshot`` the snapshot.
    """
    return f"""
{p}seeds AS (
    SELECT m.member_id, c.product_id, TIMESTAMP '2026-02-25 00:00:00' AS polled_at,
           CAST(0 AS DECIMAL(18, 2)) AS balance
    FROM members m, catalog c
    WHERE c.product_id <> 12
      AND m.registered_at >= TIMESTAMP '2026-02-25 00:00:00'
      AND m.registered_at < TIMESTAMP '{cutoff}'
      AND m.member_id NOT IN (SELECT member_id FROM clean)
),
{p}wallets AS (
    SELECT member_id, product_id, polled_at, balance FROM clean WHERE product_id <> 12
    UNION ALL
    SELECT * FROM {p}seeds
),
{p}refunds AS (
    SELECT w.member_id, w.product_id, sum(t.stake) AS refund, count(*) AS tickets
    FROM (SELECT lower(player_name) AS name, bet_at + INTERVAL 8 HOUR AS bet_at,
                 paid_at + INTERVAL 8 HOUR AS paid_at, stake
          FROM provider_bets WHERE is_settled AND net = 0) t
    JOIN members m ON m.member_name = t.name
    JOIN {p}wallets w ON w.member_id = m.member_id AND w.product_id = 11
    WHERE t.bet_at <= w.polled_at AND w.polled_at < t.paid_at
    GROUP BY w.member_id, w.product_id
),
{p}bet_changes AS (
    SELECT w.member_id, w.product_id,
           CASE WHEN b.bet_at <= w.polled_at AND w.polled_at <= b.paid_at THEN b.net + b.stake
                WHEN b.bet_at > w.polled_at THEN b.net
                ELSE 0 END AS change
    FROM bets_once b
    JOIN members m ON m.member_name = b.player_name
    JOIN game_product g ON g.game_type = b.game_type
    JOIN {p}wallets w ON w.member_id = m.member_id AND w.product_id = g.product_id
    WHERE b.paid_at >= TIMESTAMP '2026-02-25 00:00:00' AND b.paid_at < TIMESTAMP '{cutoff}'
),
{p}transfer_changes AS (
    SELECT w.member_id, w.product_id, -t.amount AS change
    FROM wallet_moves t
    JOIN {p}wallets w ON w.member_id = t.member_id AND w.product_id = t.product_id
    WHERE t.posted_at >= w.polled_at AND t.posted_at < TIMESTAMP '{cutoff}'
),
{p}changes AS (
    SELECT member_id, product_id, sum(change) AS delta
    FROM (SELECT * FROM {p}bet_changes UNION ALL SELECT * FROM {p}transfer_changes)
    GROUP BY member_id, product_id
),
{p}snapshot AS (
    SELECT DATE '{business_date}' AS business_date, w.member_id, w.product_id, c.wallet_key, w.polled_at,
           CAST(w.balance + coalesce(r.refund, 0) AS DECIMAL(18, 2)) AS opening,
           CAST(coalesce(d.delta, 0) AS DECIMAL(18, 2)) AS delta,
           CAST(w.balance + coalesce(r.refund, 0) + coalesce(d.delta, 0) AS DECIMAL(18, 2)) AS closing,
           TIMESTAMP '{business_date} 23:59:59' AS as_of
    FROM {p}wallets w
    LEFT JOIN {p}refunds r USING (member_id, product_id)
    LEFT JOIN {p}changes d USING (member_id, product_id)
    LEFT JOIN catalog c ON c.product_id = w.product_id
)
"""


BOOTSTRAP = bootstrap_ctes("2026-03-10 00:00:00", "2026-03-09")

# The roll-forward of 10 March from the bootstrap snapshot, as CTE ``rolled``.
ROLLED = """
carried AS (
    SELECT member_id, product_id, wallet_key, polled_at, coalesce(closing, 0) AS opening FROM snapshot
),
day_seeds AS (
    SELECT m.member_id, c.product_id, c.wallet_key, TIMESTAMP '2026-03-10 00:00:00' AS polled_at,
           CAST(0 AS DECIMAL(18, 2)) AS opening
    FROM members m, catalog c
    WHERE c.product_id <> 12
      AND m.registered_at >= TIMESTAMP '2026-03-10 00:00:00'
      AND m.registered_at < TIMESTAMP '2026-03-11 00:00:00'
      AND m.member_id NOT IN (SELECT member_id FROM carried)
),
day_wallets AS (SELECT * FROM carried UNION ALL SELECT * FROM day_seeds),
day_changes AS (
    SELECT member_id, product_id, sum(change) AS delta FROM (
        SELECT s.member_id, g.product_id, -s.house_revenue AS change
        FROM daily_summary s JOIN game_product g USING (game_type)
        WHERE s.business_date = DATE '2026-03-10' AND g.product_id IS NOT NULL
        UNION ALL
        SELECT member_id, product_id, -amount AS change FROM wallet_moves
        WHERE posted_at >= TIMESTAMP '2026-03-10 00:00:00' AND posted_at < TIMESTAMP '2026-03-11 00:00:00')
    GROUP BY member_id, product_id
),
rolled AS (
    SELECT DATE '2026-03-10' AS business_date, w.member_id, w.product_id, w.wallet_key, w.polled_at,
           CAST(w.opening AS DECIMAL(18, 2)) AS opening,
           CAST(coalesce(d.delta, 0) AS DECIMAL(18, 2)) AS delta,
           CAST(w.opening + coalesce(d.delta, 0) AS DECIMAL(18, 2)) AS closing,
           TIMESTAMP '2026-03-10 23:59:59' AS as_of
    FROM day_wallets w LEFT JOIN day_changes d USING (member_id, product_id)
)
"""


def backfill_ctes(last_day: str) -> str:
    """CTE ``filled``: snapshots of 10 March through ``last_day`` from the bootstrap snapshot."""
    return f"""
bf_carried AS (
    SELECT member_id, product_id, wallet_key, polled_at, DATE '2026-03-10' AS first_day,
           coalesce(closing, 0) AS opening
    FROM snapshot
),
bf_seeds AS (
    SELECT m.member_id, c.product_id, c.wallet_key,
           CAST(CAST(m.registered_at AS DATE) AS TIMESTAMP) AS polled_at,
           CAST(m.registered_at AS DATE) AS first_day, CAST(0 AS DECIMAL(18, 2)) AS opening
    FROM members m, catalog c
    WHERE c.product_id <> 12
      AND m.registered_at >= TIMESTAMP '2026-03-10 00:00:00'
      AND CAST(m.registered_at AS DATE) <= DATE '{last_day}'
      AND m.member_id NOT IN (SELECT member_id FROM bf_carried)
),
bf_wallets AS (SELECT * FROM bf_carried UNION ALL SELECT * FROM bf_seeds),
bf_grid AS (
    SELECT w.*, CAST(unnest(generate_series(w.first_day, DATE '{last_day}', INTERVAL 1 DAY)) AS DATE)
               AS business_date
    FROM bf_wallets w
),
bf_changes AS (
    SELECT member_id, product_id, business_date, sum(change) AS delta FROM (
        SELECT s.member_id, g.product_id, s.business_date, -s.house_revenue AS change
        FROM daily_summary s JOIN game_product g USING (game_type)
        WHERE g.product_id IS NOT NULL
        UNION ALL
        SELECT member_id, product_id, CAST(posted_at AS DATE) AS business_date, -amount AS change
        FROM wallet_moves)
    GROUP BY member_id, product_id, business_date
),
bf_days AS (
    SELECT g.*, coalesce(c.delta, 0) AS delta,
           g.opening + sum(coalesce(c.delta, 0)) OVER (
               PARTITION BY g.member_id, g.product_id ORDER BY g.business_date) AS closing
    FROM bf_grid g LEFT JOIN bf_changes c USING (member_id, product_id, business_date)
),
filled AS (
    SELECT business_date, member_id, product_id, wallet_key, polled_at,
           CAST(closing - delta AS DECIMAL(18, 2)) AS opening,
           CAST(delta AS DECIMAL(18, 2)) AS delta,
           CAST(closing AS DECIMAL(18, 2)) AS closing,
           CAST(business_date AS TIMESTAMP) + INTERVAL 86399 SECOND AS as_of
    FROM bf_days
)
"""


BOOTSTRAP_SNAPSHOT_SQL = "WITH " + _BASE + "," + BOOTSTRAP + "SELECT * FROM snapshot"

ROLL_FORWARD_SNAPSHOT_SQL = "WITH " + _BASE + "," + BOOTSTRAP + "," + ROLLED + "SELECT * FROM rolled"

BACKFILL_SNAPSHOTS_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + backfill_ctes("2026-03-31") + "SELECT * FROM filled"
)

BOOTSTRAP_ROLL_CONSISTENCY_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + backfill_ctes("2026-03-24") + ","
    + bootstrap_ctes("2026-03-25 00:00:00", "2026-03-24", "direct_")
    + """
SELECT coalesce(a.member_id, b.member_id) AS member_id, coalesce(a.product_id, b.product_id) AS product_id,
       a.closing AS closing_rolled, b.closing AS closing_direct,
       CAST(a.closing - b.closing AS DECIMAL(18, 2)) AS difference
FROM (SELECT * FROM filled WHERE business_date = DATE '2026-03-24') a
FULL OUTER JOIN direct_snapshot b USING (member_id, product_id)
WHERE a.member_id IS NULL OR b.member_id IS NULL OR a.closing <> b.closing
"""
)

# Parts of the 10 March discrepancy report, as CTEs.
REPORT_PARTS = """
day_ledger AS (
    SELECT * FROM ledger_once
    WHERE posted_at >= TIMESTAMP '2026-03-10 00:00:00' AND posted_at < TIMESTAMP '2026-03-11 00:00:00'
),
flows AS (
    SELECT member_id,
           CAST(sum(CASE WHEN lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit')
                          AND amount > 0 THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS deposit,
           CAST(sum(CASE WHEN lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment')
                          AND amount < 0 THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS withdrawal,
           CAST(sum(CASE WHEN lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest')
                    THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS bonus
    FROM day_ledger
    WHERE (lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit') AND amount > 0)
       OR (lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment') AND amount < 0)
       OR lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest')
    GROUP BY member_id
),
win_loss AS (
    SELECT member_id, CAST(sum(house_revenue) AS DECIMAL(18, 2)) AS house_win
    FROM daily_summary WHERE business_date = DATE '2026-03-10' GROUP BY member_id
),
nearest AS (
    SELECT member_id,
           CASE WHEN posted_at < TIMESTAMP '2026-03-10 00:00:00' THEN balance_after ELSE balance_before END AS value,
           abs(epoch_us(posted_at) - epoch_us(TIMESTAMP '2026-03-10 00:00:00')) AS distance
    FROM ledger
),
central AS (
    SELECT member_id, min(value) AS central_opening FROM (
        SELECT *, min(distance) OVER (PARTITION BY member_id) AS best FROM nearest)
    WHERE distance = best GROUP BY member_id
)
"""

POSITIVE_TOTAL = """
positive AS (
    SELECT member_id, CAST(sum(opening) AS DECIMAL(18, 2)) AS local_total
    FROM rolled WHERE opening > 0 GROUP BY member_id
)
"""

def report_ctes(day: str, next_day: str, snapshot: str, p: str) -> str:
    """CTE ``{p}report``: the discrepancy report of ``day`` from the snapshot rows ``snapshot``.

    ``snapshot`` is a query returning that day's snapshot rows.
    """
    return f"""
{p}day_ledger AS (
    SELECT * FROM ledger_once
    WHERE posted_at >= TIMESTAMP '{day} 00:00:00' AND posted_at < TIMESTAMP '{next_day} 00:00:00'
),
{p}flows AS (
    SELECT member_id,
           sum(CASE WHEN lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit')
                     AND amount > 0 THEN amount ELSE 0 END) AS deposit,
           sum(CASE WHEN lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment')
                     AND amount < 0 THEN amount ELSE 0 END) AS withdrawal,
           sum(CASE WHEN lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest')
               THEN amount ELSE 0 END) AS bonus
    FROM {p}day_ledger
    WHERE (lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit') AND amount > 0)
       OR (lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment') AND amount < 0)
       OR lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest')
    GROUP BY member_id
),
{p}positive AS (
    SELECT member_id, sum(opening) AS local_total FROM ({snapshot}) WHERE opening > 0 GROUP BY member_id
),
{p}win_loss AS (
    SELECT member_id, sum(house_revenue) AS house_win
    FROM daily_summary WHERE business_date = DATE '{day}' GROUP BY member_id
),
{p}central AS (
    SELECT member_id, min(value) AS central_opening FROM (
        SELECT member_id, distance, value, min(distance) OVER (PARTITION BY member_id) AS best FROM (
            SELECT member_id,
                   CASE WHEN posted_at < TIMESTAMP '{day} 00:00:00' THEN balance_after
                        ELSE balance_before END AS value,
                   abs(epoch_us(posted_at) - epoch_us(TIMESTAMP '{day} 00:00:00')) AS distance
            FROM ledger))
    WHERE distance = best GROUP BY member_id
),
{p}everyone AS (
    SELECT member_id FROM {p}flows UNION SELECT member_id FROM {p}positive
    UNION SELECT member_id FROM {p}win_loss UNION SELECT member_id FROM {p}central
),
{p}lined AS (
    SELECT e.member_id,
           coalesce(f.deposit, 0) AS deposit, coalesce(f.withdrawal, 0) AS withdrawal,
           coalesce(f.bonus, 0) AS bonus, coalesce(q.local_total, 0) AS local_total,
           coalesce(w.house_win, 0) AS house_win, coalesce(c.central_opening, 0) AS central_opening
    FROM {p}everyone e
    LEFT JOIN {p}flows f USING (member_id) LEFT JOIN {p}positive q USING (member_id)
    LEFT JOIN {p}win_loss w USING (member_id) LEFT JOIN {p}central c USING (member_id)
),
{p}top AS (
    SELECT *, deposit + withdrawal AS net_deposit, deposit + withdrawal - house_win AS discrepancy
    FROM {p}lined ORDER BY discrepancy, member_id LIMIT 100
),
{p}report AS (
    SELECT t.member_id, m.member_name,
           CAST(t.deposit AS DECIMAL(18, 2)) AS deposit, CAST(t.withdrawal AS DECIMAL(18, 2)) AS withdrawal,
           CAST(t.bonus AS DECIMAL(18, 2)) AS bonus, CAST(t.local_total AS DECIMAL(18, 2)) AS local_total,
           CAST(t.house_win AS DECIMAL(18, 2)) AS house_win,
           CAST(t.central_opening AS DECIMAL(18, 2)) AS central_opening,
           CAST(t.net_deposit AS DECIMAL(18, 2)) AS net_deposit,
           CAST(t.discrepancy AS DECIMAL(18, 2)) AS discrepancy,
           DATE '{day}' AS business_date
    FROM {p}top t LEFT JOIN members m USING (member_id)
)
"""


REVENUE_DISCREPANCY_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + ROLLED + ","
    + report_ctes("2026-03-10", "2026-03-11", "SELECT * FROM rolled", "d10_")
    + "SELECT * FROM d10_report"
)

HISTORY_APPEND_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + backfill_ctes("2026-03-11") + ","
    + report_ctes("2026-03-10", "2026-03-11",
                  "SELECT * FROM filled WHERE business_date = DATE '2026-03-10'", "d10_") + ","
    + report_ctes("2026-03-11", "2026-03-12",
                  "SELECT * FROM filled WHERE business_date = DATE '2026-03-11'", "d11_")
    + "SELECT * FROM d10_report UNION SELECT * FROM d11_report"
)

SNAPSHOT_STORE_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + ROLLED
    + "SELECT * FROM snapshot UNION ALL SELECT * FROM rolled"
)

MEMBER_EXPOSURE_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + ROLLED + """,
local AS (SELECT member_id, sum(closing) AS local_closing FROM rolled GROUP BY member_id),
central AS (
    SELECT member_id, min(value) AS central_closing FROM (
        SELECT member_id, distance, value, min(distance) OVER (PARTITION BY member_id) AS best FROM (
            SELECT member_id,
                   CASE WHEN posted_at < TIMESTAMP '2026-03-11 00:00:00' THEN balance_after
                        ELSE balance_before END AS value,
                   abs(epoch_us(posted_at) - epoch_us(TIMESTAMP '2026-03-11 00:00:00')) AS distance
            FROM ledger))
    WHERE distance = best GROUP BY member_id
)
SELECT member_id,
       CAST(coalesce(l.local_closing, 0) AS DECIMAL(18, 2)) AS local_closing,
       CAST(coalesce(c.central_closing, 0) AS DECIMAL(18, 2)) AS central_closing,
       CAST(coalesce(l.local_closing, 0) + coalesce(c.central_closing, 0) AS DECIMAL(18, 2)) AS exposure
FROM local l FULL OUTER JOIN central c USING (member_id)
"""
)

DAILY_WALLET_KPIS_SQL = (
    "WITH " + _BASE + "," + BOOTSTRAP + "," + backfill_ctes("2026-03-31") + """
SELECT business_date, count(*) AS wallets,
       count(*) FILTER (WHERE delta <> 0) AS changed_wallets,
       count(*) FILTER (WHERE closing < 0) AS negative_wallets,
       count(*) FILTER (WHERE opening >= 0 AND closing < 0) AS newly_negative_wallets,
       CAST(sum(opening) AS DECIMAL(18, 2)) AS total_opening,
       CAST(sum(delta) AS DECIMAL(18, 2)) AS total_delta,
       CAST(sum(closing) AS DECIMAL(18, 2)) AS total_closing
FROM filled GROUP BY business_date
"""
)
