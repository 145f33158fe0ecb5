"""Plain SQL (DuckDB dialect) stating what is returned by the single steps of :mod:`ledgerwise.plans.steps`."""

from ledgerwise.plans.daily_sql import _BASE, BOOTSTRAP, REPORT_PARTS, ROLLED, POSITIVE_TOTAL

_W = "WITH " + _BASE

PRODUCT_CATALOG_SQL = _W + "SELECT product_id, name, wallet_key FROM catalog"

GAME_PRODUCT_MAP_SQL = _W + """
SELECT g.game_type, g.wallet_key, c.product_id FROM games g LEFT JOIN catalog c USING (wallet_key)
"""

DEDUP_BY_KEY_SQL = "WITH " + _BASE.replace("FROM in_range)", "FROM wallet_polls)") + """
SELECT * FROM one_per_poll
"""

REPEATED_WALLET_POLLS_SQL = _W + """
SELECT member_id, product_id, count(*) AS poll_count, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at, min(balance) AS min_balance, max(balance) AS max_balance
FROM one_per_poll GROUP BY member_id, product_id HAVING count(*) > 1
"""

_EXTRACT_SEEDS = """
new_seeds AS (
    SELECT m.member_id, c.product_id, TIMESTAMP '2026-02-25 00:00:00' AS polled_at,
           CAST(0 AS DECIMAL(18, 2)) AS balance
    FROM members m, catalog c
    WHERE c.product_id <> 12
      AND m.registered_at >= TIMESTAMP '2026-02-25 00:00:00'
      AND m.registered_at < TIMESTAMP '2026-03-10 00:00:00'
      AND m.member_id NOT IN (SELECT member_id FROM clean)
)
"""

SEED_NEW_WALLETS_SQL = _W + "," + _EXTRACT_SEEDS + """
SELECT member_id, product_id, polled_at, balance, false AS seeded FROM clean
UNION ALL
SELECT member_id, product_id, polled_at, balance, true AS seeded FROM new_seeds
"""

FILL_MISSING_WALLETS_SQL = _W + """
SELECT f.member_id, c.product_id, f.first_poll AS polled_at, CAST(0 AS DECIMAL(18, 2)) AS balance
FROM (SELECT member_id, min(polled_at) AS first_poll FROM clean GROUP BY member_id) f, catalog c
WHERE c.product_id <> 12
  AND NOT EXISTS (SELECT 1 FROM clean w WHERE w.member_id = f.member_id AND w.product_id = c.product_id)
"""

SHARED_WALLET_REMAP_SQL = _W + """
SELECT 'transfer' AS source, entry_id AS id, member_id, product_id FROM wallet_moves
UNION ALL
SELECT 'poll' AS source, poll_id AS id, member_id, product_id FROM wallet_polls
WHERE product_id IS DISTINCT FROM 12
"""

CLASSIFY_TRANSFERS_SQL = _W + "SELECT * FROM transfers"

TRANSFER_DELTAS_SQL = _W + """
SELECT w.member_id, w.product_id,
       CAST(sum(CASE WHEN t.direction = 'in' THEN -t.amount ELSE 0 END) AS DECIMAL(18, 2)) AS transfer_in,
       CAST(sum(CASE WHEN t.direction = 'out' THEN -t.amount ELSE 0 END) AS DECIMAL(18, 2)) AS transfer_out,
       CAST(sum(-t.amount) AS DECIMAL(18, 2)) AS total
FROM wallet_moves t JOIN clean w ON w.member_id = t.member_id AND w.product_id = t.product_id
WHERE t.posted_at >= w.polled_at AND t.posted_at < TIMESTAMP '2026-03-10 00:00:00'
GROUP BY w.member_id, w.product_id
"""

_ATTRIBUTED = """
attributed AS (
    SELECT b.bet_id, m.member_id, g.product_id, b.game_type, w.polled_at,
           b.bet_at, b.paid_at, b.stake, b.net
    FROM bets_once b
    LEFT JOIN members m ON m.member_name = b.player_name
    LEFT JOIN game_product g ON g.game_type = b.game_type
    LEFT JOIN clean w ON w.member_id = m.member_id AND w.product_id = g.product_id
    WHERE b.paid_at >= TIMESTAMP '2026-02-25 00:00:00' AND b.paid_at < TIMESTAMP '2026-03-10 00:00:00'
),
bet_part AS (
    SELECT member_id, product_id,
           CAST(sum(CASE WHEN bet_at <= polled_at AND polled_at <= paid_at THEN net + stake ELSE 0 END)
                AS DECIMAL(18, 2)) AS in_flight,
           CAST(sum(CASE WHEN bet_at > polled_at THEN net ELSE 0 END) AS DECIMAL(18, 2)) AS later
    FROM attributed
    WHERE polled_at IS NOT NULL AND (bet_at <= polled_at AND polled_at <= paid_at OR bet_at > polled_at)
    GROUP BY member_id, product_id
),
transfer_part AS (
    SELECT w.member_id, w.product_id,
           sum(CASE WHEN t.direction = 'in' THEN -t.amount ELSE 0 END) AS transfer_in,
           sum(CASE WHEN t.direction = 'out' THEN -t.amount ELSE 0 END) AS transfer_out
    FROM wallet_moves t JOIN clean w ON w.member_id = t.member_id AND w.product_id = t.product_id
    WHERE t.posted_at >= w.polled_at AND t.posted_at < TIMESTAMP '2026-03-10 00:00:00'
    GROUP BY w.member_id, w.product_id
),
combined AS (
    SELECT member_id, product_id,
           CAST(coalesce(b.in_flight + b.later, 0) AS DECIMAL(18, 2)) AS game,
           CAST(coalesce(t.transfer_in, 0) AS DECIMAL(18, 2)) AS transfer_in,
           CAST(coalesce(t.transfer_out, 0) AS DECIMAL(18, 2)) AS transfer_out,
           CAST(coalesce(b.in_flight + b.later, 0) + coalesce(t.transfer_in, 0)
                + coalesce(t.transfer_out, 0) AS DECIMAL(18, 2)) AS total
    FROM bet_part b FULL OUTER JOIN transfer_part t USING (member_id, product_id)
)
"""

ATTRIBUTE_BETS_SQL = _W + "," + _ATTRIBUTED + "SELECT * FROM attributed"

BET_DELTAS_SQL = _W + "," + _ATTRIBUTED + """
SELECT member_id, product_id, in_flight, later,
       CAST(in_flight + later AS DECIMAL(18, 2)) AS game_delta
FROM bet_part
"""

COMBINE_DELTAS_SQL = _W + "," + _ATTRIBUTED + "SELECT * FROM combined"

APPLY_DELTAS_SQL = _W + "," + _ATTRIBUTED + """
SELECT w.member_id, w.product_id, w.balance AS opening,
       CAST(coalesce(c.total, 0) AS DECIMAL(18, 2)) AS delta,
       CAST(w.balance + coalesce(c.total, 0) AS DECIMAL(18, 2)) AS closing,
       TIMESTAMP '2026-03-09 23:59:59' AS as_of
FROM clean w LEFT JOIN combined c USING (member_id, product_id)
WHERE w.product_id <> 12
"""

SUMMARY_DELTAS_SQL = _W + """
SELECT s.member_id, g.product_id, CAST(sum(-s.house_revenue) AS DECIMAL(18, 2)) AS game_delta
FROM daily_summary s JOIN game_product g USING (game_type)
WHERE s.business_date = DATE '2026-03-10' AND g.product_id IS NOT NULL
GROUP BY s.member_id, g.product_id
"""

_EXTRACT_REFUNDS = """
extract_refunds AS (
    SELECT w.member_id, w.product_id, CAST(sum(t.stake) AS DECIMAL(18, 2)) AS refund, count(*) AS tickets
    FROM (SELECT lower(player_name) AS name, bet_at + INTERVAL 8 HOUR AS bet_at,
                 paid_at + INTERVAL 8 HOUR AS paid_at, stake
          FROM provider_bets WHERE is_settled AND net = 0) t
    JOIN members m ON m.member_name = t.name
    JOIN clean w ON w.member_id = m.member_id AND w.product_id = 11
    WHERE t.bet_at <= w.polled_at AND w.polled_at < t.paid_at
    GROUP BY w.member_id, w.product_id
)
"""

VOID_BET_REFUNDS_SQL = _W + "," + _EXTRACT_REFUNDS + "SELECT * FROM extract_refunds"

JOIN_UPDATE_FROM_SQL = _W + "," + _EXTRACT_REFUNDS + """
SELECT w.member_id, w.product_id, CAST(w.balance + coalesce(r.refund, 0) AS DECIMAL(18, 2)) AS balance
FROM clean w LEFT JOIN extract_refunds r USING (member_id, product_id)
"""

CARRY_FORWARD_SQL = _W + "," + BOOTSTRAP + """
SELECT member_id, product_id, wallet_key, polled_at,
       CAST(coalesce(closing, 0) AS DECIMAL(18, 2)) AS opening
FROM snapshot
"""

CASH_FLOWS_SQL = _W + "," + REPORT_PARTS + "SELECT * FROM flows"

DAILY_WIN_LOSS_SQL = _W + "," + REPORT_PARTS + "SELECT * FROM win_loss"

OPENING_CENTRAL_BALANCE_SQL = _W + "," + REPORT_PARTS + "SELECT * FROM central"

POSITIVE_WALLET_TOTAL_SQL = (
    _W + "," + BOOTSTRAP + "," + ROLLED + "," + POSITIVE_TOTAL + "SELECT * FROM positive"
)

JOIN_FULL_OUTER_SQL = _W + "," + REPORT_PARTS + """
SELECT member_id, f.deposit, f.withdrawal, f.bonus, w.house_win, c.central_opening
FROM flows f FULL OUTER JOIN win_loss w USING (member_id) FULL OUTER JOIN central c USING (member_id)
"""
