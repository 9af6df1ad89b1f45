-- Each account with its root node's name, kind and details (DuckDB dialect).
SELECT a.account_id, a.domain, a.node_id, n.node_name, n.node_kind, n.details
FROM meter_accounts a
LEFT JOIN meter_nodes n ON a.node_id = n.node_id
