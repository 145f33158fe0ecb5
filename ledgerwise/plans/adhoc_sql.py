"""Plain SQL (DuckDB dialect) stating what is returned by the ad-hoc queries of :mod:`ledgerwise.plans.adhoc`."""

from ledgerwise.plans.daily_sql import _BASE
from ledgerwise.plans.steps_sql import _EXTRACT_SEEDS

_W = "WITH " + _BASE
_MIDNIGHT = "TIMESTAMP '2026-03-10 00:00:00'"

AGG_COLLECT_DISTINCT_SQL = """
SELECT member_id, list_sort(list(DISTINCT product_id)) AS products,
       CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
FROM wallet_polls GROUP BY member_id
"""

AGG_CONDITIONAL_SQL = """
SELECT member_id,
       CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS credits,
       CAST(sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS debits,
       CAST(sum(CASE WHEN starts_with(entry_type, 'main to ') THEN amount ELSE 0 END) AS DECIMAL(18, 2))
           AS transfers_in,
       CAST(sum(CASE WHEN ends_with(entry_type, ' to main') THEN amount ELSE 0 END) AS DECIMAL(18, 2))
           AS transfers_out
FROM (SELECT DISTINCT * FROM ledger) GROUP BY member_id
"""

AGG_COUNT_HAVING_SQL = """
SELECT player_name, game_type, paid_at, count(bet_id) AS rows
FROM bets WHERE player_name IS NOT NULL
GROUP BY player_name, game_type, paid_at HAVING count(bet_id) > 1
"""

AGG_DISTINCT_SQL = "SELECT DISTINCT member_id, product_id FROM wallet_polls"

AGG_GLOBAL_SUM_SQL = """
SELECT CAST(coalesce(sum(net), 0) AS DECIMAL(18, 2)) AS total_net, count(*) AS bets
FROM (SELECT DISTINCT * FROM bets)
WHERE game_type = 'MysteryDice'
  AND paid_at >= TIMESTAMP '2026-03-01 00:00:00' AND paid_at < TIMESTAMP '2026-03-10 00:00:00'
"""

AGG_GROUP_MIN_SQL = f"""
SELECT member_id, min(abs(epoch_us(posted_at) - epoch_us({_MIDNIGHT}))) AS min_distance_us,
       min(amount) AS min_amount
FROM ledger GROUP BY member_id
"""

AGG_GROUP_SUM_SQL = """
SELECT player_name, game_type, CAST(sum(stake) AS DECIMAL(18, 2)) AS total_stake,
       CAST(sum(net) AS DECIMAL(18, 2)) AS total_net
FROM (SELECT DISTINCT * FROM bets) WHERE player_name IS NOT NULL
GROUP BY player_name, game_type
"""

AGG_MULTI_SQL = _W + """
SELECT member_id, product_id, CAST(sum(-amount) AS DECIMAL(18, 2)) AS total,
       min(posted_at) AS first_posted_at, min(amount) AS smallest, count(*) AS entries
FROM wallet_moves GROUP BY member_id, product_id
"""

WINDOW_LAG_SQL = """
SELECT entry_id, member_id, posted_at, balance_before,
       lag(balance_after) OVER (PARTITION BY member_id ORDER BY posted_at, entry_id) AS prev_balance_after
FROM (SELECT DISTINCT * FROM ledger)
"""

WINDOW_RUNNING_SUM_SQL = """
SELECT entry_id, member_id, posted_at, amount,
       CAST(sum(amount) OVER (PARTITION BY member_id ORDER BY posted_at, entry_id) AS DECIMAL(18, 2))
           AS running_amount
FROM (SELECT DISTINCT * FROM ledger)
"""

SORT_ASCENDING_SQL = """
SELECT row_number() OVER (ORDER BY updated_at ASC NULLS LAST, poll_id, balance) AS position,
       poll_id, updated_at, balance
FROM wallet_polls
"""

TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stake DESC, bet_id) AS INTEGER) AS rank, bet_id, player_name, stake
FROM (SELECT DISTINCT * FROM bets) WHERE game_type IN ('JadeSport', 'JadeESport')
ORDER BY stake DESC, bet_id LIMIT 100
"""

FILTER_COMPOUND_SQL = """
SELECT * FROM bets
WHERE player_name IS NOT NULL
  AND paid_at >= TIMESTAMP '2026-03-01 00:00:00' AND paid_at < TIMESTAMP '2026-03-10 00:00:00'
  AND (net > stake OR stake = 0 OR paid_at < bet_at)
"""

FILTER_IN_LIST_SQL = "SELECT * FROM wallet_polls WHERE product_id NOT IN (4, 8, 10, 15, 21)"

FILTER_NOT_NULL_SQL = """
SELECT b.bet_id, m.member_id, b.game_type FROM bets b JOIN members m ON m.member_name = b.player_name
"""

FILTER_TIME_WINDOW_SQL = """
SELECT * FROM ledger
WHERE posted_at >= TIMESTAMP '2026-03-10 00:00:00' AND posted_at < TIMESTAMP '2026-03-11 00:00:00'
"""

PROJECT_RENAME_SQL = """
SELECT member_id, product_id, polled_at, balance AS opening, 'poll' AS source FROM wallet_polls
"""

CONDITIONAL_UPDATE_SQL = f"""
SELECT entry_id, member_id, posted_at,
       CASE WHEN posted_at < {_MIDNIGHT} THEN balance_after ELSE balance_before END AS central_balance
FROM ledger
"""

FILL_NULLS_SQL = """
SELECT poll_id, member_id, product_id, polled_at, coalesce(updated_at, polled_at) AS updated_at, balance
FROM wallet_polls
"""

JOIN_ANTI_SQL = """
SELECT member_id, registered_at FROM members
WHERE member_id NOT IN (SELECT member_id FROM wallet_polls)
"""

JOIN_ASOF_NEAREST_SQL = f"""
SELECT entry_id, member_id, posted_at, distance_us FROM (
    SELECT entry_id, member_id, posted_at,
           abs(epoch_us(posted_at) - epoch_us({_MIDNIGHT})) AS distance_us,
           min(abs(epoch_us(posted_at) - epoch_us({_MIDNIGHT}))) OVER (PARTITION BY member_id) AS best
    FROM (SELECT DISTINCT * FROM ledger))
WHERE distance_us = best
"""

JOIN_CASE_FOLDED_SQL = """
SELECT t.ticket_id, t.player_name, m.member_id
FROM provider_bets t LEFT JOIN members m ON m.member_name = lower(t.player_name)
"""

JOIN_CROSS_SQL = _W + """
SELECT m.member_id, c.product_id FROM members m, catalog c
WHERE c.product_id <> 12
  AND m.registered_at >= TIMESTAMP '2026-03-01 00:00:00' AND m.registered_at < TIMESTAMP '2026-04-01 00:00:00'
"""

JOIN_INTERVAL_SQL = _W + """
SELECT b.bet_id, m.member_id, g.product_id, w.polled_at, b.bet_at, b.paid_at, b.stake, b.net
FROM bets_once b
JOIN members m ON m.member_name = b.player_name
JOIN game_product g ON g.game_type = b.game_type
JOIN clean w ON w.member_id = m.member_id AND w.product_id = g.product_id
WHERE b.bet_at <= w.polled_at AND w.polled_at <= b.paid_at
"""

JOIN_LEFT_COMPOSITE_SQL = _W + """
SELECT t.entry_id, t.member_id, CASE WHEN t.product_id = 12 THEN 11 ELSE t.product_id END AS product_id,
       w.polled_at
FROM transfers t
LEFT JOIN clean w ON w.member_id = t.member_id
                 AND w.product_id = CASE WHEN t.product_id = 12 THEN 11 ELSE t.product_id END
"""

JOIN_LEFT_LOOKUP_SQL = """
SELECT b.bet_id, b.game_type, g.wallet_key FROM bets b LEFT JOIN game_map g USING (game_type)
"""

JOIN_RANGE_SINCE_SQL = _W + """
SELECT t.entry_id, t.member_id, t.product_id, t.posted_at, w.polled_at, t.amount
FROM wallet_moves t JOIN clean w USING (member_id, product_id)
WHERE t.posted_at >= w.polled_at
"""

UNION_BY_NAME_SQL = _W + "," + _EXTRACT_SEEDS + """
SELECT poll_id, member_id, product_id, polled_at, updated_at, balance FROM clean
UNION ALL
SELECT NULL, member_id, product_id, polled_at, NULL, balance FROM new_seeds
"""

UNION_DISTINCT_SQL = """
SELECT * FROM ledger
WHERE posted_at >= TIMESTAMP '2026-03-09 00:00:00' AND posted_at < TIMESTAMP '2026-03-11 00:00:00'
UNION
SELECT * FROM ledger
WHERE posted_at >= TIMESTAMP '2026-03-10 00:00:00' AND posted_at < TIMESTAMP '2026-03-12 00:00:00'
"""

SET_EXCEPT_SQL = """
SELECT game_type FROM bets EXCEPT SELECT game_type FROM game_map EXCEPT SELECT name FROM products
"""

FN_DATE_ARITHMETIC_SQL = """
SELECT bet_id, CAST(paid_at AS DATE) AS business_date,
       CAST(CAST(paid_at AS DATE) AS TIMESTAMP) AS day_start,
       CAST(CAST(paid_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS day_end,
       CAST(CAST(paid_at AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS as_of,
       CAST(CAST(paid_at AS DATE) - INTERVAL 1 DAY AS DATE) AS prev_day,
       paid_at - INTERVAL 8 HOUR AS provider_paid_at
FROM bets
"""

FN_DATE_PARSE_FORMAT_SQL = """
SELECT d AS posted_date, strftime(d, '%Y%m') AS month_key,
       strftime(d + INTERVAL 1 DAY, '%Y%m%d') AS day_key,
       CAST(date_trunc('month', d) AS DATE) AS month_first
FROM (SELECT DISTINCT CAST(posted_at AS DATE) AS d FROM ledger)
"""

FN_FIRST_PRESENT_SQL = """
SELECT entry_id, into_key, out_key, coalesce(nullif(into_key, ''), nullif(out_key, '')) AS chosen_key
FROM (
    SELECT entry_id,
           CASE WHEN starts_with(entry_type, 'main to ') AND length(entry_type) > 8
                THEN substr(entry_type, 9) END AS into_key,
           CASE WHEN ends_with(entry_type, ' to main') AND length(entry_type) > 8
                THEN substr(entry_type, 1, length(entry_type) - 8) END AS out_key
    FROM (SELECT DISTINCT entry_id, entry_type FROM ledger))
WHERE into_key IS NOT NULL OR out_key IS NOT NULL
"""

FN_MAP_LOOKUP_SQL = """
SELECT b.game_type, g.wallet_key, CAST(s.n AS INTEGER) AS key_game_count
FROM (SELECT DISTINCT game_type FROM bets) b
LEFT JOIN (SELECT game_type, min(wallet_key) AS wallet_key FROM game_map GROUP BY game_type) g USING (game_type)
LEFT JOIN (SELECT wallet_key, count(DISTINCT game_type) AS n FROM game_map GROUP BY wallet_key) s USING (wallet_key)
"""

FN_MONEY_ARITHMETIC_SQL = """
SELECT bet_id, CAST(-net AS DECIMAL(18, 2)) AS house, CAST(stake + net AS DECIMAL(18, 2)) AS payout,
       CAST(stake - (stake + net) AS DECIMAL(18, 2)) AS loss_share
FROM bets
"""

FN_STRING_SQL = """
SELECT entry_type, lower(entry_type) AS lowered,
       contains(entry_type, 'main to') AS has_main_to,
       CASE WHEN contains(entry_type, 'main to') THEN replace(entry_type, 'main to ', '') END AS key_main_to,
       contains(entry_type, ' to main') AS has_to_main,
       CASE WHEN contains(entry_type, ' to main') THEN replace(entry_type, ' to main', '') END AS key_to_main
FROM (SELECT DISTINCT entry_type FROM ledger)
"""

FN_TIME_DISTANCE_SQL = """
SELECT bet_id, abs(epoch_us(paid_at) - epoch_us(bet_at)) AS open_us, paid_at < bet_at AS reversed
FROM bets
"""
