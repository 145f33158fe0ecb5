"""Plain SQL (DuckDB dialect) stating what is returned by the audits of :mod:`ledgerwise.plans.audits`."""

from ledgerwise.plans.daily_sql import _BASE, BOOTSTRAP, ROLLED

_W = "WITH " + _BASE

LEDGER_GAP_AUDIT_SQL = _W + """
SELECT entry_id, member_id, posted_at, balance_before, prev_entry_id, prev_balance_after FROM (
    SELECT *, lag(entry_id) OVER w AS prev_entry_id, lag(balance_after) OVER w AS prev_balance_after
    FROM ledger_once
    WINDOW w AS (PARTITION BY member_id ORDER BY posted_at, entry_id))
WHERE prev_entry_id IS NOT NULL AND balance_before <> prev_balance_after
"""

DUPLICATE_PAYOUT_AUDIT_SQL = _W + """
SELECT m.member_id, b.game_type, b.paid_at, count(DISTINCT b.bet_id) AS bet_count,
       CAST(sum(b.net) AS DECIMAL(18, 2)) AS total_net
FROM bets_once b JOIN members m ON m.member_name = b.player_name
WHERE b.paid_at >= TIMESTAMP '2026-02-25 00:00:00' AND b.paid_at < TIMESTAMP '2026-04-01 00:00:00'
GROUP BY m.member_id, b.game_type, b.paid_at
HAVING count(DISTINCT b.bet_id) > 1
"""

WALLET_STATEMENT_SQL = _W + """,
events AS (
    SELECT w.member_id, w.product_id, b.paid_at AS event_at, 'bet' AS source, b.bet_id AS source_id,
           b.net + CASE WHEN b.bet_at <= w.polled_at THEN b.stake ELSE 0 END AS change
    FROM bets_once b
    JOIN members m ON m.member_name = b.player_name
    JOIN game_product g ON g.game_type = b.game_type
    JOIN clean w ON w.member_id = m.member_id AND w.product_id = g.product_id
    WHERE b.paid_at >= w.polled_at AND b.paid_at < TIMESTAMP '2026-03-10 00:00:00'
      AND b.paid_at >= TIMESTAMP '2026-02-25 00:00:00'
    UNION ALL
    SELECT w.member_id, w.product_id, t.posted_at, 'transfer', t.entry_id, -t.amount
    FROM wallet_moves t JOIN clean w ON w.member_id = t.member_id AND w.product_id = t.product_id
    WHERE t.posted_at >= w.polled_at AND t.posted_at < TIMESTAMP '2026-03-10 00:00:00'
)
SELECT e.member_id, e.product_id, e.event_at, e.source, e.source_id,
       CAST(e.change AS DECIMAL(18, 2)) AS change,
       CAST(sum(e.change) OVER (PARTITION BY e.member_id, e.product_id, e.source
                                ORDER BY e.event_at, e.source, e.source_id) AS DECIMAL(18, 2)) AS running_source,
       CAST(sum(e.change) OVER (PARTITION BY e.member_id, e.product_id
                                ORDER BY e.event_at, e.source, e.source_id) AS DECIMAL(18, 2)) AS running_total,
       CAST(w.balance + sum(e.change) OVER (PARTITION BY e.member_id, e.product_id
                                ORDER BY e.event_at, e.source, e.source_id) AS DECIMAL(18, 2)) AS balance
FROM events e JOIN clean w USING (member_id, product_id)
"""

BET_AUDIT_EXTRACT_SQL = _W + """,
named AS (
    SELECT b.*, m.member_id FROM bets_once b JOIN members m ON m.member_name = b.player_name
),
busiest AS (
    SELECT member_id FROM named GROUP BY member_id ORDER BY count(*) DESC, member_id LIMIT 1
),
picked AS (
    SELECT bet_id, member_id, game_type, bet_at - INTERVAL 8 HOUR AS bet_at,
           paid_at - INTERVAL 8 HOUR AS paid_at, stake, net
    FROM named
    WHERE member_id = (SELECT member_id FROM busiest)
      AND game_type IN ('JadeSport', 'JadeESport')
      AND paid_at >= TIMESTAMP '2026-03-01 00:00:00' AND paid_at < TIMESTAMP '2026-03-10 00:00:00'
)
SELECT *, CAST(sum(net) OVER () AS DECIMAL(18, 2)) AS total_net FROM picked
"""

_ROLLED = _W + "," + BOOTSTRAP + "," + ROLLED

NEWLY_NEGATIVE_WALLETS_SQL = _ROLLED + """
SELECT member_id, product_id, opening, delta, closing FROM rolled
WHERE opening >= 0 AND closing < 0
"""

NEGATIVE_ACTIVE_WALLETS_SQL = _ROLLED + """
SELECT member_id, product_id, opening, delta, closing FROM rolled
WHERE delta <> 0 AND closing < 0 AND product_id NOT IN (12, 19)
ORDER BY closing, member_id, product_id LIMIT 100
"""

ORPHAN_ACTIVITY_SQL = "WITH " + _BASE + "," + BOOTSTRAP + """,
resolved AS (
    SELECT m.member_id, g.product_id, 'bet' AS source, b.net AS change
    FROM bets_once b
    JOIN members m ON m.member_name = b.player_name
    JOIN game_product g ON g.game_type = b.game_type
    WHERE g.product_id IS NOT NULL
      AND b.paid_at >= TIMESTAMP '2026-02-25 00:00:00' AND b.paid_at < TIMESTAMP '2026-03-10 00:00:00'
    UNION ALL
    SELECT member_id, product_id, 'transfer', -amount FROM wallet_moves
    WHERE posted_at < TIMESTAMP '2026-03-10 00:00:00'
)
SELECT member_id, product_id, source, count(*) AS row_count,
       CAST(sum(change) AS DECIMAL(18, 2)) AS total_change
FROM resolved r
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.member_id = r.member_id AND s.product_id = r.product_id)
GROUP BY member_id, product_id, source
"""

UNRESOLVED_ACTIVITY_SQL = _W + """,
bet_side AS (
    SELECT 'bet' AS source, b.game_type AS label,
           CASE WHEN m.member_id IS NULL THEN 'member' WHEN g.product_id IS NULL THEN 'product' END AS reason,
           b.net AS amount
    FROM bets_once b
    LEFT JOIN members m ON m.member_name = b.player_name
    LEFT JOIN game_product g ON g.game_type = b.game_type
    WHERE b.paid_at >= TIMESTAMP '2026-02-25 00:00:00' AND b.paid_at < TIMESTAMP '2026-04-01 00:00:00'
),
entry_side AS (
    SELECT 'transfer' AS source, l.entry_type AS label,
           CASE WHEN l.member_id IS NULL THEN 'member' WHEN t.product_id IS NULL THEN 'product' END AS reason,
           l.amount
    FROM ledger_once l LEFT JOIN transfers t USING (entry_id)
    WHERE contains(l.entry_type, 'main to') OR contains(l.entry_type, ' to main')
)
SELECT source, label, reason, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount
FROM (SELECT * FROM bet_side UNION ALL SELECT * FROM entry_side)
WHERE reason IS NOT NULL
GROUP BY source, label, reason
"""

CORRECTION_PROPOSALS_SQL = "WITH " + _BASE + "," + BOOTSTRAP + ", statement AS (" + WALLET_STATEMENT_SQL + """),
balances AS (
    SELECT s.member_id, s.product_id, s.opening AS balance, s.polled_at AS reached, 0 AS later, '' AS source, 0 AS id
    FROM snapshot s JOIN clean c USING (member_id, product_id)
    UNION ALL
    SELECT member_id, product_id, s.opening + t.running_total, t.event_at, 1, t.source, t.source_id
    FROM statement t JOIN snapshot s USING (member_id, product_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, product_id ORDER BY balance, later, reached, source, id) AS place
    FROM balances
    WHERE product_id IN (SELECT product_id FROM catalog WHERE product_id <> 12)
)
SELECT member_id, product_id, 'add' AS mode, CAST(-balance AS DECIMAL(18, 2)) AS amount, reached AS lowest_at
FROM ranked WHERE place = 1 AND balance < 0
"""
