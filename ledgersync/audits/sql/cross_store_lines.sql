SELECT h.store_id AS header_store_id, l.store_id AS line_store_id, count(*) AS pair_count,
       count(DISTINCT l.txn_id) AS txn_count, coalesce(sum(qty_milli), 0)::BIGINT AS qty_milli,
       count(*) FILTER (EXISTS (FROM sale_header own WHERE own.txn_id = l.txn_id
                                AND own.store_id = l.store_id)) AS own_header_pairs
FROM sale_header h JOIN sale_line l ON h.txn_id = l.txn_id AND h.store_id <> l.store_id
GROUP BY 1, 2
