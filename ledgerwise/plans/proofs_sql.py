"""Plain SQL (DuckDB dialect) stating what is returned by :mod:`ledgerwise.plans.proofs`."""

from ledgerwise.plans.audits_sql import DUPLICATE_PAYOUT_AUDIT_SQL, LEDGER_GAP_AUDIT_SQL
from ledgerwise.plans.daily_sql import _BASE, BOOTSTRAP, backfill_ctes, bootstrap_ctes

_BACKFILL = "WITH " + _BASE + "," + BOOTSTRAP + ","

ACTIVITY_STORE_LOAD_SQL = """
WITH given AS (
    SELECT 'ledger' AS source, CAST(posted_at AS DATE) AS business_date, entry_id AS id, amount FROM ledger
    UNION ALL
    SELECT 'bets', CAST(paid_at AS DATE), bet_id, net FROM bets
    UNION ALL
    SELECT 'daily_summary', business_date, row_number() OVER (), house_revenue FROM daily_summary
),
once AS (SELECT source, business_date, id, any_value(amount) AS amount, count(*) AS copies FROM given GROUP BY ALL)
SELECT source, business_date, count(*) AS row_count, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS total
FROM once GROUP BY source, business_date
"""

MEMBER_MONEY_PROOF_SQL = _BACKFILL + backfill_ctes("2026-03-31") + """,
entries AS (
    SELECT l.*, t.entry_id IS NOT NULL AS is_transfer
    FROM ledger_once l LEFT JOIN transfers t USING (entry_id)
    WHERE l.posted_at >= TIMESTAMP '2026-03-10 00:00:00' AND l.posted_at < TIMESTAMP '2026-04-01 00:00:00'
),
central AS (
    SELECT member_id, arg_min(balance_before, (posted_at, entry_id)) AS central_opening,
           coalesce(sum(amount) FILTER (NOT is_transfer), 0) AS external,
           coalesce(-sum(amount) FILTER (is_transfer), 0) AS to_local,
           arg_max(balance_after, (posted_at, entry_id)) AS central_closing
    FROM entries GROUP BY member_id
),
local_side AS (
    SELECT member_id, coalesce(sum(opening) FILTER (business_date = DATE '2026-03-10'), 0) AS local_opening,
           coalesce(sum(closing) FILTER (business_date = DATE '2026-03-31'), 0) AS local_closing
    FROM filled WHERE product_id IN (SELECT product_id FROM catalog WHERE product_id <> 12)
    GROUP BY member_id
),
results AS (
    SELECT member_id, -sum(house_revenue) AS game_result FROM daily_summary
    WHERE business_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31' GROUP BY member_id
),
lined AS (
    SELECT member_id, central_opening, coalesce(external, 0) AS external, coalesce(to_local, 0) AS to_local,
           central_closing, coalesce(local_opening, 0) AS local_opening, coalesce(game_result, 0) AS game_result,
           coalesce(local_closing, 0) AS local_closing
    FROM central FULL JOIN local_side USING (member_id) FULL JOIN results USING (member_id)
)
SELECT member_id, central_opening, CAST(external AS DECIMAL(18, 2)) AS external,
       CAST(to_local AS DECIMAL(18, 2)) AS to_local, central_closing,
       CAST(coalesce(central_closing - central_opening - external + to_local, 0) AS DECIMAL(18, 2)) AS central_gap,
       CAST(local_opening AS DECIMAL(18, 2)) AS local_opening, CAST(game_result AS DECIMAL(18, 2)) AS game_result,
       CAST(local_closing AS DECIMAL(18, 2)) AS local_closing,
       CAST(local_closing - local_opening - to_local - game_result AS DECIMAL(18, 2)) AS local_gap
FROM lined
"""

NEGATIVE_WALLET_CAUSES_SQL = (
    _BACKFILL + backfill_ctes("2026-03-31")
    + ", gaps AS (" + LEDGER_GAP_AUDIT_SQL + "), payouts AS (" + DUPLICATE_PAYOUT_AUDIT_SQL + """),
days AS (
    SELECT business_date, member_id, product_id, polled_at, closing FROM snapshot
    UNION ALL
    SELECT business_date, member_id, product_id, polled_at, closing FROM filled
),
negative AS (
    SELECT l.member_id, l.product_id, l.polled_at, l.closing,
           (SELECT min(d.business_date) FROM days d
            WHERE d.member_id = l.member_id AND d.product_id = l.product_id
              AND d.business_date > coalesce((
                  SELECT max(e.business_date) FROM days e
                  WHERE e.member_id = l.member_id AND e.product_id = l.product_id AND e.closing >= 0),
                  DATE '2000-01-01')) AS negative_since
    FROM days l
    WHERE l.business_date = DATE '2026-03-31' AND l.closing < 0
      AND l.product_id IN (SELECT product_id FROM catalog WHERE product_id <> 12)
)
SELECT n.member_id, n.product_id, n.closing, n.negative_since,
       CAST(coalesce((
           SELECT sum(b.stake) FROM bets_once b JOIN members m ON m.member_name = b.player_name
           JOIN game_product g ON g.game_type = b.game_type
           WHERE m.member_id = n.member_id AND g.product_id = n.product_id AND b.bet_at <= n.polled_at
             AND b.paid_at >= TIMESTAMP '2026-03-10 00:00:00' AND b.paid_at < TIMESTAMP '2026-04-01 00:00:00'), 0)
           AS DECIMAL(18, 2)) AS unreturned_stake,
       coalesce((SELECT count(*) FROM gaps g WHERE g.member_id = n.member_id AND g.posted_at >= n.polled_at), 0)
           AS ledger_gaps,
       coalesce((
           SELECT count(*) FROM payouts p JOIN game_product g ON g.game_type = p.game_type
           WHERE p.member_id = n.member_id AND g.product_id = n.product_id AND p.paid_at >= n.polled_at), 0)
           AS repeated_payouts
FROM negative n
"""
)

# The bootstrap rules applied to the first new poll of every wallet, without zero wallets for newcomers.
_REPOLLED = """,
new_polls AS (
    SELECT member_id, product_id, polled_at, balance FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, product_id ORDER BY polled_at, poll_id) AS place
        FROM (SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY updated_at ASC NULLS LAST, balance) AS rn
              FROM wallet_repolls
              WHERE polled_at >= TIMESTAMP '2026-03-17 00:00:00' AND polled_at < TIMESTAMP '2026-03-20 00:00:00')
        WHERE rn = 1)
    WHERE place = 1
),
""" + bootstrap_ctes("2026-03-24 00:00:00", "2026-03-23", "new_").replace("FROM clean WHERE product_id <> 12", "FROM new_polls WHERE product_id <> 12").replace(
    "SELECT * FROM new_seeds", "SELECT * FROM new_seeds WHERE false")

WALLET_REANCHOR_SQL = _BACKFILL + backfill_ctes("2026-03-23") + _REPOLLED + """,
old AS (SELECT member_id, product_id, polled_at, closing FROM filled WHERE business_date = DATE '2026-03-23')
SELECT DATE '2026-03-23' AS business_date, member_id, product_id, coalesce(n.polled_at, o.polled_at) AS polled_at,
       o.closing AS rolled, n.closing AS repolled, CAST(n.closing - o.closing AS DECIMAL(18, 2)) AS correction,
       coalesce(n.closing, o.closing) AS closing
FROM old o FULL JOIN new_snapshot n USING (member_id, product_id)
WHERE product_id IN (SELECT product_id FROM catalog WHERE product_id <> 12)
"""
