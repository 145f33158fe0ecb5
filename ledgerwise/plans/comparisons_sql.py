"""Plain SQL (DuckDB dialect) stating what is returned by :mod:`ledgerwise.plans.comparisons`."""

from ledgerwise.plans.daily_sql import _BASE, BOOTSTRAP, backfill_ctes

WALLET_DRIFT_SQL = "WITH " + _BASE + "," + BOOTSTRAP + "," + backfill_ctes("2026-03-31") + """,
closings AS (
    SELECT business_date, member_id, product_id, closing FROM snapshot
    UNION ALL
    SELECT business_date, member_id, product_id, closing FROM filled
),
repolls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY poll_id ORDER BY updated_at ASC NULLS LAST, balance ASC) AS rn
        FROM wallet_repolls)
    WHERE rn = 1
),
ranked AS (
    SELECT c.*, p.polled_at, p.balance AS polled_balance,
           row_number() OVER (PARTITION BY c.business_date, c.member_id, c.product_id
                              ORDER BY p.polled_at, p.poll_id) AS place
    FROM closings c JOIN repolls p USING (member_id, product_id)
    WHERE p.polled_at >= c.business_date + INTERVAL 1 DAY
      AND c.product_id IN (SELECT product_id FROM catalog WHERE product_id <> 12)
)
SELECT business_date, member_id, product_id, closing, polled_at, polled_balance,
       CAST(polled_balance - closing AS DECIMAL(18, 2)) AS drift
FROM ranked WHERE place = 1
"""

PROVIDER_FEED_GAP_SQL = """
WITH tickets AS (
    SELECT m.member_id, p.bet_at + INTERVAL 8 HOUR AS bet_at, p.paid_at + INTERVAL 8 HOUR AS paid_at,
           p.stake, p.net, p.is_settled, p.ticket_id
    FROM provider_bets p JOIN members m ON m.member_name = lower(p.player_name)
    WHERE NOT (p.is_settled AND coalesce(p.net, 1) = 0)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, bet_at, paid_at, stake, net
                                 ORDER BY is_settled DESC, ticket_id) AS place
    FROM tickets
),
feed AS (
    SELECT m.member_id, b.bet_at, b.paid_at, b.stake, b.net,
           row_number() OVER (PARTITION BY m.member_id, b.bet_at, b.paid_at, b.stake, b.net
                              ORDER BY b.bet_id) AS place
    FROM (SELECT DISTINCT * FROM bets) b JOIN members m ON m.member_name = b.player_name
    WHERE b.game_type IN ('JadeSport', 'JadeESport')
)
SELECT CAST(bet_at AS DATE) AS business_date, member_id,
       count(*) FILTER (is_settled) AS settled_tickets,
       CAST(coalesce(sum(stake) FILTER (is_settled), 0) AS DECIMAL(18, 2)) AS settled_stake,
       CAST(coalesce(sum(net) FILTER (is_settled), 0) AS DECIMAL(18, 2)) AS settled_net,
       count(*) FILTER (NOT is_settled) AS open_tickets,
       CAST(coalesce(sum(stake) FILTER (NOT is_settled), 0) AS DECIMAL(18, 2)) AS open_stake
FROM numbered ANTI JOIN feed USING (member_id, bet_at, paid_at, stake, net, place)
GROUP BY 1, 2
"""

SUMMARY_FEED_AUDIT_SQL = """
WITH feed AS (
    SELECT CAST(b.paid_at AS DATE) AS business_date, m.member_id, b.game_type, -sum(b.net) AS revenue
    FROM (SELECT DISTINCT * FROM bets) b JOIN members m ON m.member_name = b.player_name
    GROUP BY ALL
),
summed AS (
    SELECT business_date, member_id, game_type, sum(house_revenue) AS revenue FROM daily_summary GROUP BY ALL
)
SELECT business_date, member_id, game_type,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18, 2)) AS summary_revenue,
       CAST(coalesce(f.revenue, 0) AS DECIMAL(18, 2)) AS feed_revenue,
       CAST(coalesce(s.revenue, 0) - coalesce(f.revenue, 0) AS DECIMAL(18, 2)) AS difference
FROM summed s FULL JOIN feed f USING (business_date, member_id, game_type)
WHERE coalesce(s.revenue, 0) <> coalesce(f.revenue, 0)
"""

SNAPSHOT_STATEMENT_SQL = "WITH " + _BASE + "," + BOOTSTRAP + """,
events AS (
    SELECT w.member_id, w.product_id, b.paid_at AS event_at, 'bet' AS source, b.bet_id AS source_id,
           b.net + CASE WHEN b.bet_at <= w.polled_at THEN b.stake ELSE 0 END AS change
    FROM bets_once b
    JOIN members m ON m.member_name = b.player_name
    JOIN game_product g ON g.game_type = b.game_type
    JOIN snapshot w ON w.member_id = m.member_id AND w.product_id = g.product_id
    WHERE b.paid_at >= TIMESTAMP '2026-03-10 00:00:00' AND b.paid_at < TIMESTAMP '2026-04-01 00:00:00'
    UNION ALL
    SELECT w.member_id, w.product_id, t.posted_at, 'transfer', t.entry_id, -t.amount
    FROM wallet_moves t JOIN snapshot w ON w.member_id = t.member_id AND w.product_id = t.product_id
    WHERE t.posted_at >= TIMESTAMP '2026-03-10 00:00:00' AND t.posted_at < TIMESTAMP '2026-04-01 00:00:00'
)
SELECT e.member_id, e.product_id, e.event_at, e.source, e.source_id,
       CAST(e.change AS DECIMAL(18, 2)) AS change,
       CAST(sum(e.change) OVER (PARTITION BY e.member_id, e.product_id, e.source
                                ORDER BY e.event_at, e.source_id) AS DECIMAL(18, 2)) AS running_source,
       CAST(sum(e.change) OVER so_far AS DECIMAL(18, 2)) AS running_total,
       CAST(w.closing + sum(e.change) OVER so_far AS DECIMAL(18, 2)) AS balance
FROM events e JOIN snapshot w USING (member_id, product_id)
WINDOW so_far AS (PARTITION BY e.member_id, e.product_id ORDER BY e.event_at, e.source, e.source_id)
"""

POLL_TO_POLL_PROOF_SQL = "WITH " + _BASE + """,
repolls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY poll_id ORDER BY updated_at ASC NULLS LAST, balance ASC) AS rn
        FROM wallet_repolls)
    WHERE rn = 1
),
polls AS (
    SELECT poll_id, member_id, product_id, polled_at, balance FROM clean
    UNION ALL
    SELECT poll_id, member_id, product_id, polled_at, balance FROM repolls
),
pairs AS (
    SELECT * FROM (
        SELECT member_id, product_id, lag(poll_id) OVER w AS from_poll_id, poll_id AS to_poll_id,
               lag(polled_at) OVER w AS p1, polled_at AS p2, lag(balance) OVER w AS from_balance, balance AS to_balance
        FROM polls WHERE product_id IN (SELECT product_id FROM catalog WHERE product_id <> 12)
        WINDOW w AS (PARTITION BY member_id, product_id ORDER BY polled_at, poll_id))
    WHERE from_poll_id IS NOT NULL
),
game AS (
    SELECT p.to_poll_id, sum(CASE WHEN p1 <= b.paid_at AND b.paid_at < p2 THEN b.stake + b.net ELSE 0 END)
                       - sum(CASE WHEN p1 < b.bet_at AND b.bet_at <= p2 THEN b.stake ELSE 0 END) AS change
    FROM pairs p JOIN members m USING (member_id)
    JOIN game_product g ON g.product_id = p.product_id
    JOIN bets_once b ON b.player_name = m.member_name AND b.game_type = g.game_type
    GROUP BY 1
),
tickets AS (
    SELECT lower(player_name) AS name, bet_at + INTERVAL 8 HOUR AS bet_at, paid_at + INTERVAL 8 HOUR AS paid_at, stake
    FROM provider_bets WHERE is_settled AND net = 0
),
refund AS (
    SELECT p.to_poll_id, sum(CASE WHEN p1 < t.paid_at AND t.paid_at <= p2 THEN t.stake ELSE 0 END)
                       - sum(CASE WHEN p1 < t.bet_at AND t.bet_at <= p2 THEN t.stake ELSE 0 END) AS change
    FROM pairs p JOIN members m USING (member_id) JOIN tickets t ON t.name = m.member_name
    WHERE p.product_id = 11
    GROUP BY 1
),
moved AS (
    SELECT p.to_poll_id, -sum(t.amount) AS change
    FROM pairs p JOIN wallet_moves t USING (member_id, product_id)
    WHERE p1 <= t.posted_at AND t.posted_at < p2
    GROUP BY 1
)
SELECT p.member_id, p.product_id, p.from_poll_id, p.to_poll_id, p1 AS from_at, p2 AS to_at, from_balance, to_balance,
       CAST(coalesce(g.change, 0) AS DECIMAL(18, 2)) AS game_change,
       CAST(coalesce(r.change, 0) AS DECIMAL(18, 2)) AS refund_change,
       CAST(coalesce(v.change, 0) AS DECIMAL(18, 2)) AS transfer_change,
       CAST(to_balance - from_balance - coalesce(g.change, 0) - coalesce(r.change, 0) - coalesce(v.change, 0)
            AS DECIMAL(18, 2)) AS unexplained
FROM pairs p LEFT JOIN game g USING (to_poll_id) LEFT JOIN refund r USING (to_poll_id) LEFT JOIN moved v USING (to_poll_id)
"""

WITHDRAWAL_REVIEW_SQL = """
WITH flows AS (
    SELECT entry_id, member_id, posted_at, amount,
           CASE WHEN lower(entry_type) IN ('thirdpayment', 'payment-adjustment', 'payment to deposit') AND amount > 0 THEN 'deposit'
                WHEN lower(entry_type) IN ('payment-withdrawal', 'payment-adjustment') AND amount < 0 THEN 'withdrawal'
                WHEN lower(entry_type) IN ('affiliatewallettrans', 'payment-batchadjuest') THEN 'bonus' END AS kind
    FROM (SELECT DISTINCT * FROM ledger)
),
numbered AS (
    SELECT *, count(*) FILTER (kind = 'withdrawal') OVER (
        PARTITION BY member_id ORDER BY posted_at, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM flows WHERE kind IS NOT NULL
),
between_them AS (
    SELECT member_id, stretch, sum(amount) FILTER (kind = 'deposit') AS deposit, sum(amount) FILTER (kind = 'bonus') AS bonus
    FROM numbered GROUP BY ALL
),
withdrawals AS (
    SELECT *, lag(posted_at) OVER (PARTITION BY member_id ORDER BY posted_at, entry_id) AS previous_at
    FROM numbered WHERE kind = 'withdrawal'
),
played AS (
    SELECT w.entry_id, sum(b.stake) AS staked, sum(b.net) AS net
    FROM withdrawals w JOIN members m USING (member_id)
    JOIN (SELECT DISTINCT * FROM bets) b ON b.player_name = m.member_name
    WHERE b.paid_at < w.posted_at AND (w.previous_at IS NULL OR b.paid_at >= w.previous_at)
    GROUP BY 1
)
SELECT w.entry_id, w.member_id, w.posted_at, w.amount, w.previous_at,
       CAST(coalesce(s.deposit, 0) AS DECIMAL(18, 2)) AS deposit, CAST(coalesce(s.bonus, 0) AS DECIMAL(18, 2)) AS bonus,
       CAST(coalesce(p.staked, 0) AS DECIMAL(18, 2)) AS staked, CAST(coalesce(p.net, 0) AS DECIMAL(18, 2)) AS net
FROM withdrawals w LEFT JOIN between_them s USING (member_id, stretch) LEFT JOIN played p USING (entry_id)
WHERE w.posted_at >= TIMESTAMP '2026-02-25 00:00:00' AND w.posted_at < TIMESTAMP '2026-04-01 00:00:00'
"""
