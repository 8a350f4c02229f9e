-- Rows, fraud rows and distinct transactions per snapshot, plus a total row.
SELECT snapshot, count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS fraud_rows, count(DISTINCT txn_id) AS distinct_txns
FROM card_txns GROUP BY ROLLUP (snapshot)
